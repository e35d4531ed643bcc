"""Structured Streaming jobs over the traffic and weather topics."""
