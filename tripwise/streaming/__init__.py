"""Structured Streaming jobs over arriving trip files."""
