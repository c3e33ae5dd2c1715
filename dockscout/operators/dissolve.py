"""Geometric unions of the zones in a group.

The boundary of a union is computed in parallel, per edge or per tile. It is then stitched into rings, either per group
when the outline is needed as a single value, or per connected component when each polygon can be its own row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockscout.functions import shapes
from dockscout.kernels.arrays import apply_in_chunks
from dockscout.kernels.boundaries import tile_boundaries
from dockscout.kernels.outlines import MAX_GAP, outline_per_row
from dockscout.operators.boxes import (
    BBOX_COLUMNS,
    build_grid_for_boxes,
    with_zone_bounds,
)
from dockscout.operators.edges import (
    EDGE_COLUMNS,
    boundary_edges,
    directed_endpoints_sql,
)
from dockscout.operators.frames import materialize_lookup, spread
from dockscout.operators.geocoding import join_within
from dockscout.operators.graphs import find_component_representatives
from dockscout.storage import materialize

ZONES_PER_TILE = 2000
_ZONES_PER_TILE_SIDE = 8
_MAX_TILE_SPLITS = 6
_TILE_BATCH_SIZE = 16
# Offset the tile grid from the origin by this fraction of a tile, so that tile borders do not coincide with zone edges.
_FRAME_OFFSET = 0.3819660112501051


def dissolve(
    zones: DataFrame, by: str, zones_per_tile: int = ZONES_PER_TILE
) -> DataFrame:
    """Return the union of the zones for each value of ``by`` as an ``outline``. Zones may overlap arbitrarily."""
    return stitch_outlines(union_edges(zones, by, zones_per_tile=zones_per_tile), by)


def union_polygons(
    zones: DataFrame, weight: str = "1", zones_per_tile: int = ZONES_PER_TILE
) -> DataFrame:
    """Return the union of a whole layer as one ``polygon`` per row, with a ``polygon_id``.

    Each connected component of the boundary is stitched independently. Each hole is then assigned to the smallest
    shell that contains it. See ``union_edges`` for the meaning of ``weight``.
    """
    edges = materialize(
        union_edges(
            zones.withColumn("layer", F.lit(0)), "layer", weight, zones_per_tile
        )
    )
    rings = stitch_outlines(_label_edge_components(edges), "piece").selectExpr(
        "explode(flatten(outline)) AS ring"
    )
    rings = materialize(rings.withColumn("area", shapes.signed_ring_area("ring")))
    shells = rings.where("area > 0").selectExpr(
        "*", "xxhash64(ring) AS zone_pos", "array(array(ring)) AS coordinates"
    )
    midpoint_exprs = (
        "(ring[0][0] + ring[1][0]) / 2 AS longitude",
        "(ring[0][1] + ring[1][1]) / 2 AS latitude",
    )
    holes = (
        join_within(
            rings.where("area < 0").selectExpr("ring", *midpoint_exprs),
            shells,
            ["area"],
        )
        .groupBy("ring")
        .agg(
            F.expr(
                "nvl(min_by(zone_pos, area), raise_error('A hole lies in no polygon.')) AS zone_pos"
            )
        )
        .groupBy("zone_pos")
        .agg(F.sort_array(F.collect_list("ring")).alias("holes"))
    )
    polygon_sql = "array_prepend(nvl(holes, array()), ring) AS polygon"
    return shells.join(holes, "zone_pos", "left").selectExpr(
        "zone_pos AS polygon_id", polygon_sql
    )


def union_area(zones: DataFrame) -> DataFrame:
    """Return one row with the ``area`` of the union of all zones. It is summed over edges, so needs no stitching."""
    edges = union_edges(zones.withColumn("layer", F.lit(0)), "layer")
    # Shoelace formula, centered on the mean x to preserve precision far from the origin.
    return edges.selectExpr("count(*) * covar_pop((x1 + x2) / 2, y2 - y1) AS area")


def dissolve_adjoining(zones: DataFrame, by: str) -> DataFrame:
    """Dissolve non-overlapping zones, at a much lower cost than ``dissolve``.

    An internal border appears once in each direction, so its edges cancel out.
    """
    is_forward = "x1 < x2 OR (x1 = x2 AND y1 < y2)"
    signed_edges = boundary_edges(zones, [by]).selectExpr(
        by,
        *directed_endpoints_sql(is_forward, EDGE_COLUMNS),
        f"if({is_forward}, 1, -1) AS way",
    )
    unmatched_edges = (
        signed_edges.groupBy(by, *EDGE_COLUMNS)
        .agg(F.sum("way").alias("net"))
        .where("net != 0")
    )
    return stitch_outlines(
        unmatched_edges.selectExpr(
            by, *directed_endpoints_sql("net > 0", EDGE_COLUMNS)
        ),
        by,
    )


def union_edges(
    zones: DataFrame, by: str, weight: str = "1", zones_per_tile: int = ZONES_PER_TILE
) -> DataFrame:
    """Return the boundary edges ``x1, y1, x2, y2`` of each group's union, directed with the interior on their left.

    A point is inside the union if the integer ``weight`` of the zones covering it sums to more than zero, so zones
    with large negative weights are subtracted.
    """
    weighted_zones = zones.selectExpr(
        by, "coordinates AS shape", f"bigint({weight}) AS weight"
    )
    boxes = materialize(with_zone_bounds(weighted_zones, "shape"))
    bounds_cols = ("west", "south", "east", "north")
    tiles = (
        spread(_assign_tiles(boxes, by, zones_per_tile), by, *bounds_cols)
        .groupBy(by, *bounds_cols)
        .agg(F.expr("collect_list(struct(shape, weight)) AS members"))
    )
    boundary_udf = F.arrow_udf(
        lambda batch: apply_in_chunks(batch, _TILE_BATCH_SIZE, tile_boundaries),
        "array<array<double>>",
    )
    edges = tiles.select(
        by, F.explode(boundary_udf(F.struct(*bounds_cols, "members"))).alias("edge")
    )
    return edges.selectExpr(
        by, "edge[0] AS x1", "edge[1] AS y1", "edge[2] AS x2", "edge[3] AS y2"
    )


def stitch_outlines(edges: DataFrame, by: str) -> DataFrame:
    """Assemble each group's boundary edges into its ``outline``."""
    grouped_edges = (
        spread(edges, by)
        .groupBy(by)
        .agg(F.expr("collect_list(array(x1, y1, x2, y2)) AS edges"))
    )
    return grouped_edges.select(
        by, F.arrow_udf(outline_per_row, shapes.SHAPE_TYPE)("edges").alias("outline")
    )


def _label_edge_components(edges: DataFrame) -> DataFrame:
    """Label each edge with its connected component (``piece``).

    Endpoints are matched on a fine grid, because adjacent tiles may round the same vertex differently.
    """
    tolerance = MAX_GAP * (edges.selectExpr("max(hypot(x1, y1))").first()[0] or 1.0)

    def cell_id_sql(x: str, y: str) -> str:
        return f"xxhash64(floor(({x}) / {64 * tolerance}d), floor(({y}) / {64 * tolerance}d))"

    end_cells_sql = ", ".join(
        cell_id_sql(f"x2 {x_sign} {tolerance}d", f"y2 {y_sign} {tolerance}d")
        for x_sign in "+-"
        for y_sign in "+-"
    )
    keyed_edges = edges.selectExpr("*", f"{cell_id_sql('x1', 'y1')} AS node")
    links = keyed_edges.selectExpr(
        "node AS source", f"explode(array_distinct(array({end_cells_sql}))) AS target"
    )
    return keyed_edges.join(
        find_component_representatives(links), "node"
    ).withColumnRenamed("leader", "piece")


def _assign_tiles(boxes: DataFrame, by: str, zones_per_tile: int) -> DataFrame:
    """Replicate each zone to every tile that its bounding box intersects, splitting oversized tiles into 16 subtiles.

    Smaller tiles cannot separate duplicate shapes, so in an oversized tile they are deduplicated and their weights
    summed.
    """
    tile_size = build_grid_for_boxes(boxes, _ZONES_PER_TILE_SIDE).side
    origin = f"{tile_size * _FRAME_OFFSET}d"

    def tile_indices_sql(
        axis: str, min_index: str = "NULL", max_index: str = "NULL"
    ) -> str:
        low, high = (
            f"floor(({bound}_{axis} - {origin}) / side)" for bound in ("min", "max")
        )
        return f"explode(sequence(greatest({low}, {min_index}), least({high}, {max_index})))"

    tiled = boxes.withColumn("side", F.lit(tile_size))
    for axis in "xy":
        tiled = tiled.withColumn(f"tile_{axis}", F.expr(tile_indices_sql(axis)))
    tile_key = F.struct(by, "side", "tile_x", "tile_y").alias("tile")
    for _ in range(_MAX_TILE_SPLITS):
        oversized_tiles = (
            tiled.groupBy(tile_key)
            .count()
            .where(f"count > {zones_per_tile}")
            .select("tile")
        )
        if oversized_tiles.isEmpty():
            break
        oversized_tiles = materialize_lookup(oversized_tiles)
        keyed = tiled.select("*", tile_key)
        subdivided = (
            keyed.join(oversized_tiles, "tile", "left_semi")
            .groupBy(by, "shape", *BBOX_COLUMNS, "side", "tile_x", "tile_y")
            .agg(F.sum("weight").alias("weight"))
            .withColumn("side", F.col("side") / 4)
        )
        for axis in "xy":
            subdivided = subdivided.withColumn(
                f"tile_{axis}",
                F.expr(
                    tile_indices_sql(axis, f"4 * tile_{axis}", f"4 * tile_{axis} + 3")
                ),
            )
        tiled = materialize(
            keyed.join(oversized_tiles, "tile", "left_anti")
            .drop("tile")
            .unionByName(subdivided)
        )

    return tiled.selectExpr(
        by,
        "shape",
        "weight",
        f"{origin} + tile_x * side AS west",
        f"{origin} + tile_y * side AS south",
        f"{origin} + (tile_x + 1) * side AS east",
        f"{origin} + (tile_y + 1) * side AS north",
    )
