"""Structured Streaming jobs over a live feed of log lines."""
