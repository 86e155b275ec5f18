"""Structured Streaming jobs over the raw table and the landing log."""
