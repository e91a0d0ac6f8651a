"""Structured Streaming versions of the cumulative loads."""
