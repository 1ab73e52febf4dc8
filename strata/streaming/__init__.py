"""Structured Streaming jobs over the snapshot history and the landing zone."""
