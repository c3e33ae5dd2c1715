"""Column expressions for text parsing, distances, projections and planar geometry."""
