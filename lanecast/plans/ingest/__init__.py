"""Ingestion of the road list, API responses and topic messages."""
