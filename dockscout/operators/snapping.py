"""Snap points just outside a layer to the nearest zone, using planar distance in the layer's coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockscout.functions.grid import Grid
from dockscout.operators.boxes import with_segment_bbox
from dockscout.operators.edges import ring_edges, rms_edge_length
from dockscout.operators.frames import materialize_lookup


def find_nearest_ring(
    points: DataFrame,
    ring_rows: DataFrame,
    zone_id: str,
    max_distance: float,
    tie: float = 0.0,
) -> DataFrame:
    """Return the nearest zone and its ``distance`` for each distinct ``x``, ``y`` within ``max_distance`` of a ``ring``.

    Zones within ``tie`` of the minimum distance are treated as tied, and ties are broken by the lowest id.
    """
    edges = ring_edges(ring_rows).where("ax != bx OR ay != by")
    grid = Grid.near(max(2 * max_distance, rms_edge_length(edges)))
    boxes = with_segment_bbox(edges, ("ax", "ay"), ("bx", "by"), max_distance + tie)
    edges_by_cell = materialize_lookup(
        grid.cover(boxes).selectExpr(
            "cell", zone_id, "ax", "ay", "bx - ax AS dx", "by - ay AS dy"
        )
    )
    return (
        points.select("x", "y")
        .distinct()
        .join(edges_by_cell, grid.cell_of("x", "y") == F.col("cell"))
        .selectExpr(
            "*",
            "greatest(0d, least(1d, ((x - ax) * dx + (y - ay) * dy) / (dx * dx + dy * dy))) AS along",
        )
        .selectExpr(
            "x",
            "y",
            zone_id,
            "hypot(x - ax - along * dx, y - ay - along * dy) AS distance",
        )
        .where(f"distance <= {max_distance + tie}d")
        .selectExpr("*", "min(distance) OVER (PARTITION BY x, y) AS least")
        .where(f"least <= {max_distance}d AND distance <= least + {tie}d")
        .groupBy("x", "y")
        .agg(F.min(zone_id).alias(zone_id), F.min("distance").alias("distance"))
    )
