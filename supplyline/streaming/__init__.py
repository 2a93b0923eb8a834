"""Structured Streaming versions of the supply jobs."""
