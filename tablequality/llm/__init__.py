"""Operators for preparing language-model training data: filtering, deduplication, formatting, encoding and packing."""
