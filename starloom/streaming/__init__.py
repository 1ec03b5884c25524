"""Structured Streaming jobs over the product topics and the sales CDC log."""
