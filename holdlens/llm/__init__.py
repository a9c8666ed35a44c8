"""Operators for preparing training data: search, deduplication, scoring,
tokenisation, packing and web archives."""
