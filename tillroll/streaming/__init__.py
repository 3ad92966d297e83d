"""Structured Streaming jobs over the sales feed arriving as files."""
