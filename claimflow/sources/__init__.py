"""Typed sources, text-feed typing and sinks."""
