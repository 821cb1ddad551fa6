"""Structured Streaming jobs that process feed entries."""
