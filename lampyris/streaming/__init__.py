"""Structured Streaming and incremental jobs over the live feed and new uploads."""
