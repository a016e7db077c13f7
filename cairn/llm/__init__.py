"""Operators for preparing text corpora: counting, deduplicating, scoring and sharding documents."""
