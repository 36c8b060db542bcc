"""Structured Streaming jobs over arriving observations and activity rows."""
