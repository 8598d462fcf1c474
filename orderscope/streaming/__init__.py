"""Structured Streaming jobs over arriving clickstream and tracking events."""
