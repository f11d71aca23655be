"""Spark jobs for live train positions and timetables."""
