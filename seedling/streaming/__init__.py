"""Structured Streaming jobs: exactly-once snapshot ingest and early-window activity counts."""
