"""Health checks for the feeds, road list and sinks."""
