"""Weather and its effect on traffic."""
