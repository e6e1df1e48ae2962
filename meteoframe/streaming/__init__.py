"""Structured Streaming jobs that keep the weather results current."""
