"""Models of demand, travel time and rider behavior."""
