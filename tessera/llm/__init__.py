"""Operators for preparing text corpora: counting, filtering, de-duplicating, mixing, encoding, scoring and archiving."""
