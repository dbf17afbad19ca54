"""Structured Streaming jobs: running counts and sales, de-duplication and file ingest."""
