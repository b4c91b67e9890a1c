"""Operators for preparing language-model training data: scans, deduplication, mixing, packing and search."""
