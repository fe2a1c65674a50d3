"""Structured Streaming jobs over arriving trip deliveries."""
