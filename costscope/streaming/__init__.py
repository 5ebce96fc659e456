"""Structured Streaming jobs over the billing and event tables."""
