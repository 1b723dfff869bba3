"""Structured Streaming jobs that keep the indicator store and the panel current."""
