"""Structured Streaming jobs over landed sales files as they arrive."""
