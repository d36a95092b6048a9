"""Structured Streaming versions of the loads and the hourly statistics."""
