"""Structured Streaming jobs: running aggregates and an exactly-once ride ingest."""
