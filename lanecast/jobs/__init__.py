"""Batch jobs that read from input paths, apply operators and write the results."""
