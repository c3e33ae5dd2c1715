"""Polygon intersection areas, computed without constructing the intersection geometries.

A polygon is the signed sum of the trapezoids under its edges, so the overlap of two polygons is the signed sum of the
overlaps of their trapezoids. This reduces to a join of edges with overlapping x-ranges, followed by a ``sum``. Shared
boundaries, touching corners and holes need no special handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockscout.functions.grid import Grid
from dockscout.operators.boxes import (
    BBOX_COLUMNS,
    build_grid_for_boxes,
    join_overlapping_boxes,
    with_zone_bounds,
)
from dockscout.operators.edges import boundary_edges

_STRIPS_PER_ZONE = 16


def overlap_areas(
    zones: DataFrame, zone_id: str, other_zones: DataFrame, other_id: str
) -> DataFrame:
    """Compute the ``overlap_area`` of each zone with each of the (larger) ``other_zones`` whose bounding box it meets."""
    zone_boxes = with_zone_bounds(zones).select(zone_id, *BBOX_COLUMNS)
    other_boxes = with_zone_bounds(other_zones).select(other_id, *BBOX_COLUMNS)
    grid = build_grid_for_boxes(other_boxes, boxes_per_side=1)
    candidate_pairs = join_overlapping_boxes(zone_boxes, other_boxes, grid).selectExpr(
        f"a.{zone_id}", f"b.{other_id}", "a.min_y AS base"
    )
    pairs_with_geometry = candidate_pairs.join(
        zones.select(zone_id, "coordinates"), zone_id
    )
    return overlap_area_from_edges(
        boundary_edges(pairs_with_geometry, [zone_id, other_id, "base"]),
        boundary_edges(other_zones, [other_id]),
        on=other_id,
        per=[zone_id, other_id],
        strips=Grid(grid.side / _STRIPS_PER_ZONE),
    )


def overlap_area_from_edges(
    edges: DataFrame, other_edges: DataFrame, on: str, per: Sequence[str], strips: Grid
) -> DataFrame:
    """Compute the ``overlap_area`` of polygons from their boundary edges, using ``on`` as the join key.

    ``edges`` must also have the grouping columns ``per`` and a ``base`` column with any y value near the polygon. The
    sum does not depend on ``base``, but it keeps the terms small. Edges are joined within vertical ``strips``, and
    each pair is counted only in the first strip it shares.
    """
    edge_pairs = (
        _explode_to_strips(edges, "a", strips)
        .join(
            _explode_to_strips(other_edges, "b", strips).select(on, "strip", "b"),
            [on, "strip"],
        )
        .selectExpr(
            "*", "greatest(a.west, b.west) AS west", "least(a.east, b.east) AS east"
        )
        .where(f"west < east AND {strips.index('west')} = strip")
    )
    height_exprs = [
        f"{e}.y - base + {e}.slope * ({x} - {e}.x) AS {e}_{x}"
        for e in "ab"
        for x in ("west", "east")
    ]
    trapezoids = edge_pairs.selectExpr(
        *per, "a.sign * b.sign * (east - west) AS width", *height_exprs
    ).selectExpr("*", "a_west - b_west AS p", "a_east - b_east AS q")
    # min(a, b) = (a + b) / 2 - |a - b| / 2, where the gap |a - b| drops to zero if the two lines cross.
    mean_gap_sql = "if(p * q < 0, (p * p + q * q) / abs(p - q), abs(p + q)) / 2"
    mean_min_height_sql = (
        f"(a_west + a_east + b_west + b_east) / 4 - {mean_gap_sql} / 2"
    )
    return trapezoids.groupBy(*per).agg(
        F.expr(f"greatest(0d, sum(width * ({mean_min_height_sql}))) AS overlap_area")
    )


def _explode_to_strips(edges: DataFrame, edge_col: str, strips: Grid) -> DataFrame:
    edge_struct = F.expr("""
        struct(least(x1, x2) AS west, greatest(x1, x2) AS east, x1 AS x, y1 AS y,
               try_divide(y2 - y1, x2 - x1) AS slope, signum(x1 - x2) AS sign)""")
    non_vertical_edges = edges.where("x1 != x2").withColumn(edge_col, edge_struct)
    return non_vertical_edges.withColumn(
        "strip", strips.span(f"{edge_col}.west", f"{edge_col}.east")
    )
