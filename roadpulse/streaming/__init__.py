"""Structured Streaming jobs over newly landed feed files."""
