"""Structured Streaming jobs over the case and death feed."""
