"""Structured Streaming versions of the feed scans and the intraday jobs."""
