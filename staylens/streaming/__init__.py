"""Structured Streaming jobs over calendar scrape files."""
