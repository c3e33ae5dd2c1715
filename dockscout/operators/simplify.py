"""Topology-preserving simplification of a polygon layer, without gaps or overlaps between adjacent zones.

Rings are split into arcs at junction vertices. Both zones that share an arc simplify it with the same algorithm and
inputs, so their borders stay identical. A simplified segment may not skip over any other vertex of the layer, which
prevents edges from crossing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockscout.functions import shapes
from dockscout.functions.grid import Grid
from dockscout.kernels.arcs import simplify_arcs
from dockscout.operators.boxes import with_segment_bbox
from dockscout.operators.edges import (
    UNDIRECTED_ENDPOINTS_SQL,
    ring_edges,
    rings,
    rms_edge_length,
)
from dockscout.operators.frames import spread
from dockscout.storage import materialize


def simplify_layer(zones: DataFrame, zone_id: str, tolerance: float) -> DataFrame:
    """Return each zone's simplified ``outline``, dropping vertices within ``tolerance`` but keeping every ring."""
    ring_key = [zone_id, "polygon_no", "ring_no"]
    deduplicated_ring = F.expr(
        "filter(ring, (vertex, i) -> i = 0 OR vertex != ring[i - 1])"
    )
    raw_rings = rings(spread(zones.select(zone_id, "coordinates")), [zone_id])
    ring_rows = materialize(raw_rings.withColumn("ring", deduplicated_ring))
    edges = ring_edges(ring_rows)
    annotated_rings = (
        ring_rows.unionByName(
            _find_junctions(edges, ring_key), allowMissingColumns=True
        )
        .unionByName(
            _find_nearby_vertices(edges, ring_key, tolerance), allowMissingColumns=True
        )
        .transform(spread, zone_id)
        .groupBy(*ring_key)
        .agg(
            F.expr("flatten(collect_list(ring)) AS ring"),
            F.expr("array_prepend(sort_array(collect_list(junction_no)), 0) AS cuts"),
            F.expr("collect_list(obstacle) AS obstacles"),
        )
    )
    simplify_udf = F.arrow_udf(
        lambda arc, obstacles, splits: simplify_arcs(arc, obstacles, splits, tolerance),
        shapes.RING_TYPE,
    )
    simplified_arcs = _split_into_arcs(annotated_rings, ring_key).withColumn(
        "kept", simplify_udf("arc", "obstacles", "forced_splits")
    )
    trim_shared_vertex_sql = "if(arc_no = 1, kept, slice(kept, 2, size(kept))) AS part"
    parts = spread(
        simplified_arcs.selectExpr(*ring_key, "arc_no", trim_shared_vertex_sql), zone_id
    )
    parts = _collect_sorted_parts(parts, ring_key, "arc_no").withColumn(
        "part", F.flatten("part")
    )
    polygons = _collect_sorted_parts(parts, [zone_id, "polygon_no"], "ring_no")
    return _collect_sorted_parts(polygons, [zone_id], "polygon_no").withColumnRenamed(
        "part", "outline"
    )


def _collect_sorted_parts(
    parts: DataFrame, keys: list[str], order_col: str
) -> DataFrame:
    return parts.groupBy(*keys).agg(
        F.expr(f"sort_array(collect_list(struct({order_col}, part))).part AS part")
    )


def _find_junctions(edges: DataFrame, ring_key: list[str]) -> DataFrame:
    """Find each ring's junctions: vertices where any ring starts, or whose neighbors differ between rings."""
    vertices = edges.selectExpr(
        "*", "ring[vertex_no % (size(ring) - 1) + 1] AS next"
    ).selectExpr(
        *ring_key,
        "vertex_no",
        "bx",
        "by",
        "vertex_no = size(ring) - 1 AS starts_ring",
        "xxhash64(ax, ay) ^ xxhash64(next[0], next[1]) AS neighbors",
    )
    window = "OVER (PARTITION BY bx, by)"
    is_junction = f"max(starts_ring) {window} OR min(neighbors) {window} != max(neighbors) {window} AS is_junction"
    return (
        vertices.selectExpr("*", is_junction)
        .where("is_junction")
        .selectExpr(*ring_key, "vertex_no AS junction_no")
    )


def _find_nearby_vertices(
    edges: DataFrame, ring_key: list[str], tolerance: float
) -> DataFrame:
    """For each edge, find the layer's other vertices that are close enough for a simplified segment to skip over."""
    grid = Grid.near(4 * max(rms_edge_length(edges), tolerance))
    buffer_sql = f"{1.01 * tolerance}d"
    # Put the endpoints in canonical order so that both zones sharing an edge find the same obstacles.
    segments = edges.selectExpr(
        *ring_key,
        "vertex_no",
        f"inline(array(struct({', '.join(UNDIRECTED_ENDPOINTS_SQL)})))",
    )
    boxes = with_segment_bbox(segments, ("x1", "y1"), ("x2", "y2"), 1.01 * tolerance)
    vertices = spread(
        edges.select(grid.cell_of("bx", "by").alias("cell"), "bx", "by"), "cell"
    ).distinct()
    return (
        grid.cover(boxes)
        .join(vertices.toDF("cell", "x", "y").hint("merge"), "cell")
        .where(
            f"""
            x BETWEEN x1 - {buffer_sql} AND x2 + {buffer_sql} AND abs(2 * y - y1 - y2) <= abs(y2 - y1) + 2 * {buffer_sql}
            AND (x != x1 OR y != y1) AND (x != x2 OR y != y2)
            AND abs((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)) <= {buffer_sql} * hypot(x2 - x1, y2 - y1)"""
        )
        .selectExpr(*ring_key, "struct(vertex_no, array(x, y) AS vertex) AS obstacle")
    )


def _split_into_arcs(annotated_rings: DataFrame, ring_key: list[str]) -> DataFrame:
    """Split rings at their junctions.

    Closed loops and distinct arcs with the same endpoints get ``forced_splits`` so that they do not collapse.
    """
    arc_obstacles_sql = """
        transform(filter(obstacles, near -> near.vertex_no > first AND near.vertex_no <= last),
                  near -> struct(near.vertex_no - first - 1 AS segment_no, near.vertex AS vertex))"""
    arcs = (
        annotated_rings.selectExpr(
            "*", "explode(sequence(1, size(cuts) - 1)) AS arc_no"
        )
        .selectExpr("*", "cuts[arc_no - 1] AS first", "cuts[arc_no] AS last")
        .selectExpr(
            *ring_key,
            "arc_no",
            "slice(ring, first + 1, last - first + 1) AS arc",
            f"{arc_obstacles_sql} AS obstacles",
            "xxhash64(least(ring[first], ring[last]), greatest(ring[first], ring[last])) AS ends",
            "xxhash64(least(ring[first + 1], ring[last - 1])) AS course",
        )
    )
    has_parallel_arc = (
        "min(course) OVER (PARTITION BY ends) != max(course) OVER (PARTITION BY ends)"
    )
    forced_splits = (
        f"if(arc[0] = element_at(arc, -1), 2, int({has_parallel_arc})) AS forced_splits"
    )
    return spread(arcs, "ends").selectExpr("*", forced_splits)
