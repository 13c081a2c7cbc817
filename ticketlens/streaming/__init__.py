"""Structured Streaming jobs over the change extracts."""
