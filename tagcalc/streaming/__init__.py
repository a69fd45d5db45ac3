"""Structured Streaming jobs over the readings feed and landed files."""
