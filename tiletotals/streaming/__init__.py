"""Structured Streaming jobs. Each keeps a stored table current and can be restarted at any time."""
