"""Structured Streaming jobs over the review inbox."""
