"""Reconcile three independently drawn, slightly inconsistent layers into one zone hierarchy.

Blocks do not overlap, so they are the base units from which the other layers are rebuilt:

1. A gap (land covered by a borough but by no block) is merged into the block with the longest shared boundary. An
   island with no blocks becomes a new block with a negative id.
2. Each block is assigned to the borough and the neighborhood with the largest overlap. A neighborhood with only a
   small share of its area in a second borough loses its blocks there.
3. A block with no borough, such as one in the water, inherits the borough of the nearest block by hops in the
   adjacency graph. Neighborhoods then propagate the same way within each borough. Unreachable blocks are
   ``UNASSIGNED``.
4. Neighborhoods and boroughs are the unions of their blocks, so point lookups are consistent across all three levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscout.operators.dissolve import dissolve_adjoining, union_polygons
from dockscout.operators.edges import boundary_edges, neighbor_links, rings
from dockscout.operators.graphs import shortest_paths
from dockscout.operators.measures import with_zone_areas
from dockscout.operators.ordering import with_row_numbers
from dockscout.operators.snapping import find_nearest_ring
from dockscout.plans.layers import compute_block_overlaps
from dockscout.session import run_in_parallel
from dockscout.sources.tables import read_tables
from dockscout.storage import materialize

UNASSIGNED = "Unassigned"
# A neighborhood keeps its blocks in a borough only if they account for at least this share of its area.
MIN_SHARE_IN_BOROUGH = 0.1
_ADJACENCY_TOLERANCE_DEGREES = 1e-9
_SUBTRACT_WEIGHT = -(2**20)


def build_zone_hierarchy(
    blocks: DataFrame, neighborhoods: DataFrame, boroughs: DataFrame
) -> DataFrame:
    """Return one row per zone at each ``zone_level``, with its parent zones, ``n_blocks``, ``area`` and ``outline``."""
    spark, blocks = blocks.sparkSession, blocks.select("objectid", "coordinates")
    gaps = materialize(_assign_gaps_to_blocks(blocks, boroughs))
    all_blocks = blocks.unionByName(gaps.where("is_island").drop("is_island"))
    edges, borough_matches, neighborhood_matches = run_in_parallel(
        spark,
        lambda: materialize(neighbor_links(blocks, "objectid")),
        lambda: materialize(
            _assign_by_largest_overlap(all_blocks, boroughs, "boroname")
        ),
        lambda: materialize(
            _assign_by_largest_overlap(all_blocks, neighborhoods, "neighborhood")
        ),
    )
    with_borough = materialize(
        _propagate_labels(
            all_blocks.selectExpr("objectid AS node"), borough_matches, edges, "borough"
        )
    )
    intra_borough_edges = edges.join(
        with_borough.toDF("source", "borough"), "source"
    ).join(with_borough.toDF("target", "borough"), ["target", "borough"])
    area_in_borough, total_area = (
        f"sum(overlap_area) OVER (PARTITION BY {keys})"
        for keys in ("zone_pos, borough", "zone_pos")
    )
    shares = neighborhood_matches.join(with_borough, "node").selectExpr(
        "node", "name", f"{area_in_borough} / {total_area} AS share"
    )
    neighborhood_seeds = materialize(
        shares.where(F.col("share") >= MIN_SHARE_IN_BOROUGH)
    )
    labeled_blocks = _propagate_labels(
        with_borough, neighborhood_seeds, intra_borough_edges, "neighborhood"
    )

    levels_expr = """
        stack(3, 'block', neighborhood, node, 'neighborhood', neighborhood, NULL, 'borough', NULL, NULL)
        AS (zone_level, neighborhood, block_id)"""
    zone_members = materialize(
        labeled_blocks.selectExpr("node AS objectid", "borough", levels_expr).select(
            "objectid",
            F.struct("zone_level", "borough", "neighborhood", "block_id").alias("zone"),
        )
    )
    outlines = dissolve_adjoining(
        blocks.unionByName(gaps.drop("is_island")).join(zone_members, "objectid"),
        "zone",
    )
    block_counts = zone_members.groupBy("zone").agg(F.count("*").alias("n_blocks"))
    return (
        with_zone_areas(outlines, "outline")
        .join(block_counts, "zone")
        .select("zone.*", "n_blocks", "area", "outline")
    )


def _assign_gaps_to_blocks(blocks: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Return the borough land not covered by any block, with the ``objectid`` assigned to each gap polygon."""
    weighted_polygons = boroughs.selectExpr("coordinates", "1 AS weight").union(
        blocks.selectExpr("coordinates", f"{_SUBTRACT_WEIGHT}")
    )
    gap_polygons = materialize(union_polygons(weighted_polygons, "weight"))
    westmost_vertices = gap_polygons.selectExpr(
        "polygon_id", "array_min(polygon[0]) AS corner"
    )
    gap_numbers = with_row_numbers(
        westmost_vertices, ["corner", "polygon_id"], "gap_no"
    )
    gaps = materialize(
        gap_polygons.join(gap_numbers, "polygon_id").selectExpr(
            "gap_no", "array(polygon) AS coordinates"
        )
    )
    edge_midpoints = boundary_edges(gaps, ["gap_no"]).selectExpr(
        "gap_no",
        "(x1 + x2) / 2 AS x",
        "(y1 + y2) / 2 AS y",
        "hypot(x2 - x1, y2 - y1) AS length",
    )
    gap_assignments = (
        edge_midpoints.join(
            find_nearest_ring(
                edge_midpoints,
                rings(blocks, ["objectid"]),
                "objectid",
                _ADJACENCY_TOLERANCE_DEGREES,
            ),
            ["x", "y"],
        )
        .groupBy("gap_no", "objectid")
        .agg(F.sum("length").alias("length"))
        .groupBy("gap_no")
        .agg(F.expr("max_by(objectid, struct(length, -objectid)) AS adopter"))
    )
    return gaps.join(gap_assignments, "gap_no", "left").selectExpr(
        "coalesce(adopter, -2 - gap_no) AS objectid",
        "coordinates",
        "adopter IS NULL AS is_island",
    )


def _assign_by_largest_overlap(
    blocks: DataFrame, zones: DataFrame, name_column: str
) -> DataFrame:
    """Match each overlapped block (``node``) to the zone with the largest overlap. Ties go to the first zone."""
    largest_overlap = F.expr(
        "max_by(struct(zone_pos, overlap_area), struct(round(block_share, 6), -zone_pos)) AS best"
    )
    matches = (
        compute_block_overlaps(blocks, zones)
        .groupBy("block_id")
        .agg(largest_overlap)
        .selectExpr("block_id AS node", "best.*")
    )
    return matches.join(
        zones.selectExpr("zone_pos", f"{name_column} AS name"), "zone_pos"
    )


def _propagate_labels(
    nodes: DataFrame, seeds: DataFrame, edges: DataFrame, label_column: str
) -> DataFrame:
    paths = shortest_paths(edges.withColumn("cost", F.lit(1)), seeds)
    labels = paths.join(
        seeds.selectExpr("node AS origin", "name"), "origin"
    ).selectExpr("node", f"name AS {label_column}")
    return nodes.join(labels, "node", "left").fillna(UNASSIGNED, [label_column])


def reconcile_zone_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile blocks, neighborhoods and boroughs into one zone hierarchy without gaps, overlaps or slivers."""
    return build_zone_hierarchy(
        *read_tables(spark, data_dir, "block_outlines", "neighborhoods", "boroughs")
    )
