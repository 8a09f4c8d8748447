"""Structured Streaming jobs: keyed smoothing, scoring and run tracking."""
