"""Readers and writers: raw exports, scraper feeds and stored tables."""
