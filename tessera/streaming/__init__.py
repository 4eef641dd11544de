"""Structured Streaming jobs over the booking feed."""
