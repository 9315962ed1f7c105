"""Readers for landed tables and broker streams, and writers for the sinks."""
