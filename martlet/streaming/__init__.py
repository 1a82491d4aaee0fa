"""Structured Streaming jobs: arriving order and item rows kept current in published tables."""
