"""Structured Streaming jobs over landed events, raw log files and requests."""
