"""Structured Streaming jobs over the topic message stream."""
