"""Spark jobs that turn captured job-board pages into a normalized job store."""
