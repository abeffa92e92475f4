"""Structured Streaming forms of the transform and load jobs."""
