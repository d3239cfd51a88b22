"""Structured Streaming jobs over an arriving post feed."""
