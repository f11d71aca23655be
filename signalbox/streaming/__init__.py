"""Structured Streaming jobs that keep topics and stored tables up to date."""
