"""Operators that prepare text corpora: extraction, filtering, deduplication and encoding."""
