"""Structured Streaming jobs: ingest, validation, de-duplication and
continuously maintained metrics and alerts."""
