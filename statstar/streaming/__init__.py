"""Structured Streaming ingest of delivered feed files."""
