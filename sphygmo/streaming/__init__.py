"""Structured Streaming jobs: keyed state across micro-batches, file and
broker sources, idempotent per-batch sinks."""
