"""Queries that replay saved topics through the streaming jobs."""
