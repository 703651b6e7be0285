"""Structured Streaming jobs over arriving sales rows."""
