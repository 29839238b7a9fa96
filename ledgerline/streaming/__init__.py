"""Structured Streaming jobs over the transaction topic: ingest, event load and bounded deduplication."""
