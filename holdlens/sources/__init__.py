"""Declared schemas, readers, ingestion with quarantine, and writers."""
