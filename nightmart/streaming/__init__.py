"""Structured Streaming jobs that keep tables exact under arbitrarily late data."""
