"""Data sources and sinks: files, stored tables and message topics."""
