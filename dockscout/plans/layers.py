"""Plans that measure, project, dissolve, buffer, simplify and overlay whole zone layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscout.functions import shapes
from dockscout.functions.census import COUNTY_FIPS_SQL, TRACT_GEOID_SQL
from dockscout.operators.boxes import BBOX_COLUMNS, with_zone_bounds
from dockscout.operators.dissolve import (
    dissolve,
    dissolve_adjoining,
    union_area,
    union_polygons,
)
from dockscout.operators.edges import shared_borders
from dockscout.operators.graphs import connected_components
from dockscout.operators.measures import (
    buffer_layer,
    hull_layer,
    layer_hull,
    total_area,
    with_hulls,
    with_zone_areas,
    with_zone_centroids,
)
from dockscout.operators.overlay import overlap_areas
from dockscout.operators.projection import project_layer
from dockscout.operators.simplify import simplify_layer
from dockscout.sources.tables import read_table
from dockscout.storage import materialize

# Buffer distance, and simplification tolerance (the maximum deviation from the original outline).
BUFFER_DEGREES = 0.01
SIMPLIFY_DEGREES = 0.0001
# Overlaps below this fraction of a block's area are dropped as slivers.
MIN_OVERLAP_SHARE = 0.001

_BOUNDS_EXPRS = (
    "min_x AS min_lon",
    "min_y AS min_lat",
    "max_x AS max_lon",
    "max_y AS max_lat",
)
_CENTROID_EXPRS = ("centroid_x AS centroid_lon", "centroid_y AS centroid_lat")
_HULL_AS_SHAPE = "array(array(hull))"


def summarize_layer(zones: DataFrame) -> DataFrame:
    """Summarize a layer in one row.

    Reports the zone count, the total area, the area of the union of the zones' convex hulls, and the area and
    centroid of that union's convex hull.
    """
    hulls = materialize(hull_layer(zones.select("coordinates")))
    layer_hull_metrics = with_zone_centroids(
        layer_hull(hulls), _HULL_AS_SHAPE
    ).selectExpr("area AS layer_hull_area", *_CENTROID_EXPRS)
    metrics = (
        total_area(zones)
        .withColumnRenamed("n_zones", "n_blocks")
        .unionByName(
            union_area(hulls).toDF("hull_union_area"), allowMissingColumns=True
        )
        .unionByName(layer_hull_metrics, allowMissingColumns=True)
    )
    summary = metrics.agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in metrics.columns)
    )
    return summary.fillna(0.0, ["hull_union_area", "layer_hull_area"])


def summary_shapes(zones: DataFrame) -> DataFrame:
    """Return the ``coordinates`` of each polygon the summary measures; ``shape`` is ``hull_union`` or ``layer_hull``."""
    hulls = materialize(hull_layer(zones.select("coordinates")))
    hull_union = union_polygons(hulls).selectExpr(
        "'hull_union' AS shape", "array(polygon) AS coordinates"
    )
    return hull_union.union(
        layer_hull(hulls).selectExpr("'layer_hull'", _HULL_AS_SHAPE)
    )


def compute_block_overlaps(
    blocks: DataFrame, zones: DataFrame, min_share: float = MIN_OVERLAP_SHARE
) -> DataFrame:
    """Compute ``overlap_area`` and ``block_share`` per block and zone (keyed by ``zone_pos``), excluding slivers."""
    blocks = blocks.selectExpr("objectid AS block_id", "coordinates")
    return (
        overlap_areas(blocks, "block_id", zones, "zone_pos")
        .join(with_zone_areas(blocks), "block_id")
        .selectExpr(
            "block_id", "zone_pos", "overlap_area", "overlap_area / area AS block_share"
        )
        .where(F.col("block_share") >= min_share)
    )


def _read_region_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "region_blocks").selectExpr(
        "objectid AS block_id",
        "geoid",
        f"{COUNTY_FIPS_SQL} AS county",
        f"{TRACT_GEOID_SQL} AS tract",
        "coordinates",
    )


def _count_blocks(blocks: DataFrame, group_col: str) -> DataFrame:
    return blocks.groupBy(group_col).agg(F.count("*").alias("n_blocks"))


def block_layer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the block layer: total area, area of the union of block hulls, and layer hull area and centroid.

    The job of the same name in ``jobs.layers`` runs this from raw files and writes its output.
    """
    return summarize_layer(read_table(spark, data_dir, "blocks"))


def block_layer_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the city blocks' convex hulls and that union's hull, one polygon per row for rendering."""
    return with_zone_areas(
        summary_shapes(read_table(spark, data_dir, "blocks"))
    ).withColumnRenamed("coordinates", "outline")


def zone_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounds, area, perimeter and centroid of every block in the region, treating degrees as planar."""
    metrics = with_zone_centroids(
        with_zone_bounds(_read_region_blocks(spark, data_dir))
    ).withColumns(
        {
            "perimeter": shapes.perimeter("coordinates"),
            "n_polygons": F.size("coordinates"),
            "n_holes": shapes.hole_count("coordinates"),
        }
    )
    return metrics.selectExpr(
        "block_id",
        *_BOUNDS_EXPRS,
        "area",
        "perimeter",
        *_CENTROID_EXPRS,
        "n_polygons",
        "n_holes",
    )


def project_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the region's blocks to state-plane feet and compute their projected bounds and areas."""
    projected = with_zone_areas(
        with_zone_bounds(project_layer(_read_region_blocks(spark, data_dir))),
        name="area_sqft",
    )
    return projected.selectExpr(
        "block_id", "coordinates AS outline_ft", *BBOX_COLUMNS, "area_sqft"
    )


def zone_hulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each block's convex hull and solidity (block area divided by hull area)."""
    hulls = with_zone_areas(
        with_hulls(_read_region_blocks(spark, data_dir))
    ).withColumns(
        {
            "hull_area": shapes.area(_HULL_AS_SHAPE),
            "hull_perimeter": shapes.perimeter(_HULL_AS_SHAPE),
        }
    )
    return hulls.selectExpr(
        "block_id",
        "hull",
        "hull_area",
        "hull_perimeter",
        "area / hull_area AS solidity",
    )


def county_hulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the convex hull of each county's blocks, with its area, perimeter and centroid."""
    blocks = _read_region_blocks(spark, data_dir)
    return (
        with_zone_centroids(layer_hull(blocks, "county"), _HULL_AS_SHAPE)
        .withColumn("hull_perimeter", shapes.perimeter(_HULL_AS_SHAPE))
        .join(_count_blocks(blocks, "county"), "county")
        .selectExpr(
            "county",
            "n_blocks",
            "hull",
            "area AS hull_area",
            "hull_perimeter",
            *_CENTROID_EXPRS,
        )
    )


def dissolve_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve blocks into census tract outlines, removing internal boundaries."""
    blocks = _read_region_blocks(spark, data_dir)
    tracts = dissolve_adjoining(blocks, "tract").join(
        _count_blocks(blocks, "tract"), "tract"
    )
    return tracts.select(
        "tract",
        "n_blocks",
        "outline",
        F.size("outline").alias("n_polygons"),
        shapes.hole_count("outline").alias("n_holes"),
        shapes.area("outline").alias("area"),
        shapes.perimeter("outline").alias("perimeter"),
    )


def dissolve_county_hulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve the overlapping convex hulls of each county's blocks into one footprint."""
    hulls = materialize(
        hull_layer(_read_region_blocks(spark, data_dir).select("county", "coordinates"))
    )
    totals = (
        with_zone_areas(hulls)
        .groupBy("county")
        .agg(F.count("*").alias("n_blocks"), F.sum("area").alias("summed_area"))
    )
    footprints = with_zone_areas(dissolve(hulls, "county"), "outline", "union_area")
    return totals.join(footprints.select("county", "union_area", "outline"), "county")


def buffer_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer every block by 0.01 degrees."""
    buffered = buffer_layer(_read_region_blocks(spark, data_dir), BUFFER_DEGREES)
    return with_zone_areas(with_zone_bounds(buffered)).selectExpr(
        "block_id", "geoid", "coordinates AS outline", "area", *_BOUNDS_EXPRS
    )


def simplify_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify the region's blocks for faster geocoding, without introducing gaps between neighbors."""
    blocks = _read_region_blocks(spark, data_dir)
    vertex_counts = blocks.select(
        "block_id", shapes.vertex_count("coordinates").alias("vertices_before")
    )
    simplified = simplify_layer(blocks, "block_id", SIMPLIFY_DEGREES)
    return simplified.join(vertex_counts, "block_id").withColumn(
        "vertices_after", shapes.vertex_count("outline")
    )


def block_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair of adjacent blocks in the region with the length of their shared border."""
    return shared_borders(
        _read_region_blocks(spark, data_dir), "block_id", ["tract"]
    ).selectExpr(
        "a.block_id AS block_a",
        "b.block_id AS block_b",
        "border_length",
        "a.tract = b.tract AS same_tract",
    )


def contiguous_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each block with its contiguous land mass, i.e. its connected component in the adjacency graph."""
    blocks = _read_region_blocks(spark, data_dir)
    edges = shared_borders(blocks, "block_id").selectExpr(
        "a.block_id AS source", "b.block_id AS target"
    )
    components = connected_components(blocks.selectExpr("block_id AS node"), edges)
    return components.selectExpr(
        "node AS block_id", "component AS area_id", "component_size AS area_blocks"
    )


def block_neighborhood_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each block in each neighborhood, for areal interpolation between the two layers."""
    neighborhoods = read_table(spark, data_dir, "neighborhoods")
    shares = compute_block_overlaps(
        read_table(spark, data_dir, "blocks"), neighborhoods
    ).join(neighborhoods, "zone_pos")
    return shares.select(
        "block_id", "zone_pos", "neighborhood", "overlap_area", "block_share"
    )
