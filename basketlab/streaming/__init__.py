"""Structured Streaming jobs over arriving query logs and basket lines."""
