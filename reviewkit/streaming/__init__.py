"""Structured Streaming jobs over the landed scraper feeds."""
