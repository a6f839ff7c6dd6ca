"""Structured Streaming jobs: the ingest stream, CSV landing and live analytics."""
