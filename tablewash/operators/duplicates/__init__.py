"""Deduplication: exact duplicates, multiple versions per key, fuzzy matches, and clusters of matching records."""
