"""Evaluation of forecast accuracy and model assumptions."""
