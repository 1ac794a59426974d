"""Structured Streaming jobs over export documents as they land."""
