"""Continuous ingest of sheet lines with Structured Streaming."""
