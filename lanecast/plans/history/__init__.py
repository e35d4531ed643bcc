"""Minute-level speed history and the time series derived from it."""
