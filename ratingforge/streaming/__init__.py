"""Structured Streaming jobs over the growing crawl tables."""
