"""Structured Streaming jobs over arriving monthly performance records."""
