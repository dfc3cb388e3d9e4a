"""Structured Streaming jobs over arriving export, statistics and spend files."""
