"""Reusable DataFrame-to-DataFrame operators: spatial joins, geometry operations, ordering, graphs and clustering."""
