"""Structured Streaming jobs over the award update feed and page responses."""
