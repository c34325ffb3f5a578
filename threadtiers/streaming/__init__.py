"""Structured Streaming jobs that update stored results with exactly-once semantics."""
