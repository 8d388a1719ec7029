"""Structured Streaming jobs: ingest and continuously updated marts."""
