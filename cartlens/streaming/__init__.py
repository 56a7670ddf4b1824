"""Structured Streaming versions of the reports and of landed ingest."""
