"""Explode zones into edge tables and find the borders that zones share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockscout.functions import shapes

EDGE_COLUMNS = ("x1", "y1", "x2", "y2")


def rings(
    zones: DataFrame, keep_cols: Sequence[str], shape: str = "coordinates"
) -> DataFrame:
    """Return one row per ring, with ``keep_cols``, ``polygon_no``, ``ring_no`` (0 is the outer ring) and ``ring``."""
    polygons = zones.selectExpr(
        *keep_cols, f"posexplode({shape}) AS (polygon_no, polygon)"
    )
    return polygons.selectExpr(
        *keep_cols, "polygon_no", "posexplode(polygon) AS (ring_no, ring)"
    )


def ring_edges(rings_df: DataFrame) -> DataFrame:
    """Return one row per edge of each ``ring``, from ``(ax, ay)`` to vertex number ``vertex_no`` at ``(bx, by)``."""
    return rings_df.selectExpr(
        "*", "explode(sequence(1, size(ring) - 1)) AS vertex_no"
    ).selectExpr(
        "*",
        "ring[vertex_no - 1][0] AS ax",
        "ring[vertex_no - 1][1] AS ay",
        "ring[vertex_no][0] AS bx",
        "ring[vertex_no][1] AS by",
    )


def rms_edge_length(edges: DataFrame) -> float:
    """Return the root mean square length of ``ring_edges``. At that cell size, their bounding boxes cover O(n) cells."""
    return (
        edges.selectExpr("sqrt(avg(pow(bx - ax, 2) + pow(by - ay, 2)))").first()[0]
        or 0.0
    )


def directed_endpoints_sql(
    is_forward: str, endpoint_cols: Sequence[str] = ("ax", "ay", "bx", "by")
) -> list[str]:
    """Build SQL for ``x1, y1, x2, y2``: ``endpoint_cols`` in order where ``is_forward`` is true, otherwise swapped."""
    swapped_cols = [*endpoint_cols[2:], *endpoint_cols[:2]]
    return [
        f"if({is_forward}, {original}, {swapped}) AS {name}"
        for name, original, swapped in zip(EDGE_COLUMNS, endpoint_cols, swapped_cols)
    ]


# Canonical endpoint order (smaller first), so that both zones sharing an edge produce the same key.
UNDIRECTED_ENDPOINTS_SQL = directed_endpoints_sql("ax < bx OR (ax = bx AND ay < by)")


def boundary_edges(
    zones: DataFrame, keep_cols: Sequence[str], shape: str = "coordinates"
) -> DataFrame:
    """Return the edges ``x1, y1, x2, y2`` of each zone, directed so that the zone lies on their left."""
    oriented_rings = rings(zones, keep_cols, shape).withColumn(
        "forward", (shapes.signed_ring_area("ring") > 0) == (F.col("ring_no") == 0)
    )
    return (
        ring_edges(oriented_rings)
        .where("ax != bx OR ay != by")
        .selectExpr(*keep_cols, *directed_endpoints_sql("forward"))
    )


def shared_borders(
    zones: DataFrame, zone_id: str, attributes: Sequence[str] = ()
) -> DataFrame:
    """Find pairs of zones that have edges with identical endpoints, and the total length of those edges.

    Returns the structs ``a`` and ``b`` (``zone_id`` and ``attributes``; the lower ID is ``a``) and ``border_length``.
    Zones are matched by edge rather than by a spatial join, so a single shuffle of the edges finds every pair. An
    edge belongs to at most two zones unless zones overlap.
    """
    keep_cols = [zone_id, *attributes]
    edges = (
        ring_edges(rings(zones, keep_cols))
        .where("ax != bx OR ay != by")
        .selectExpr(
            f"struct({', '.join(keep_cols)}) AS zone", *UNDIRECTED_ENDPOINTS_SQL
        )
    )
    shared_edges = (
        edges.groupBy(*EDGE_COLUMNS)
        .agg(F.collect_set("zone").alias("zones"))
        .where("size(zones) > 1")
    )
    return (
        shared_edges.selectExpr(
            "hypot(x2 - x1, y2 - y1) AS length", "zones", "explode(zones) AS a"
        )
        .selectExpr("length", "a", "explode(zones) AS b")
        .where(f"a.{zone_id} < b.{zone_id}")
        .groupBy("a", "b")
        .agg(F.sum("length").alias("border_length"))
    )


def neighbor_links(zones: DataFrame, zone_id: str) -> DataFrame:
    """Return the ``source`` and ``target`` IDs of adjacent zones, once in each direction."""
    a_id, b_id = f"a.{zone_id}", f"b.{zone_id}"
    return shared_borders(zones, zone_id).selectExpr(
        f"stack(2, {a_id}, {b_id}, {b_id}, {a_id}) AS (source, target)"
    )
