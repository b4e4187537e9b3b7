"""Incremental ingest jobs built on Structured Streaming."""
