"""Idempotent batch jobs that update stored tables. Each job takes its input and destination as arguments."""
