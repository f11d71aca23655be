"""Data sources and sinks: input tables, topics, mutable tables and object storage."""
