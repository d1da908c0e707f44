"""Structured Streaming jobs over payment events."""
