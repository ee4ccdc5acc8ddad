"""Structured Streaming jobs over live session messages and their outcomes."""
