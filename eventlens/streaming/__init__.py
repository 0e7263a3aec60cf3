"""Structured Streaming jobs: ingest, live counts, enrichment and detection."""
