"""Structured Streaming jobs over the landed claim feed."""
