"""Forecasting queries, from individual components to end-to-end runs."""
