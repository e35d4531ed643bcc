"""Reports and feeds on the state of the road network."""
