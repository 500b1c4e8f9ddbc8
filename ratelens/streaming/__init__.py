"""Structured Streaming jobs that keep offer tables current as crawl data lands."""
