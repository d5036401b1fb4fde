"""Structured Streaming jobs over the live record stream."""
