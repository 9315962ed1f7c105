"""Operators for preparing text corpora: tokenising, filtering, near-duplicates, mixing and scoring."""
