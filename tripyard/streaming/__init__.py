"""Structured Streaming jobs over trip files landing in a folder."""
