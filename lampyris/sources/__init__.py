"""Readers and writers for documents, the feed, towns and the results table."""
