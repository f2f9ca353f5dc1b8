"""Structured Streaming jobs over landing folders of hourly file drops."""
