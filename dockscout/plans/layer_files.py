"""Analyze user-supplied GeoJSON zone layers, and export zone tables as a single map or as tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscout.functions import shapes
from dockscout.operators.frames import spread
from dockscout.operators.measures import (
    buffer_layer,
    layer_hull,
    with_hulls,
    with_zone_centroids,
)
from dockscout.operators.ordering import with_row_numbers
from dockscout.operators.tiling import clip_to_tiles
from dockscout.plans.layers import BUFFER_DEGREES
from dockscout.sinks.geojson import serialize_collection_lines, write_lines
from dockscout.sources.geojson import parse_collections, explode_zones
from dockscout.sources.tables import read_table
from dockscout.storage import materialize, make_scratch_path

# Zoom levels at county, town and neighborhood scale.
ZOOM_LEVELS = (10, 12, 14)


def extract_polygon_zones(collections: DataFrame) -> DataFrame:
    """Return the polygon features of the parseable files, with ``file_name`` and ``zone_pos`` (position in the file)."""
    return materialize(explode_zones(collections, {})).where(
        shapes.area("coordinates") > 0
    )


def analyze_layers(zones: DataFrame, distance: float = BUFFER_DEGREES) -> DataFrame:
    """Compute hull and buffer metrics for each file.

    Returns one row per zone that contains the centroid of the file's convex hull, or a single row with a null
    ``zone_pos`` if no zone does.
    """
    hull_expr = "array(array(hull))"
    totals = (
        buffer_layer(with_hulls(zones.select("file_name", "coordinates")), distance)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_zones"),
            F.sum(shapes.area(hull_expr)).alias("summed_hull_area"),
            F.sum(shapes.area("coordinates")).alias("summed_buffer_area"),
        )
    )
    centroids = materialize(
        with_zone_centroids(layer_hull(zones, "file_name"), hull_expr).selectExpr(
            "file_name",
            "area AS layer_hull_area",
            "centroid_x AS center_lon",
            "centroid_y AS center_lat",
        )
    )
    central_zones = zones.join(centroids, "file_name").where(
        shapes.strictly_contains("coordinates", "center_lon", "center_lat")
    )
    layer_metrics = totals.join(centroids, "file_name")
    return central_zones.select("file_name", "zone_pos").join(
        layer_metrics, "file_name", "right"
    )


def to_geojson_lines(blocks: DataFrame) -> DataFrame:
    """Serialize a block layer as the numbered lines of one FeatureCollection."""
    features = blocks.join(
        with_row_numbers(blocks.select("zone_pos"), ["zone_pos"], "feature_id"),
        "zone_pos",
    )
    return materialize(
        serialize_collection_lines(
            features, keep=["feature_id", "objectid AS block_id"]
        )
    )


def export_layer(blocks: DataFrame, output_dir: str) -> DataFrame:
    """Write a block layer as ordered part files that concatenate into one FeatureCollection, and return the lines."""
    lines = to_geojson_lines(blocks)
    write_lines(lines, output_dir)
    return lines


def geojson_layer_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hull and buffer metrics and find the central zone of each downloaded layer.

    The jobs in ``jobs.layers`` write the geometries.
    """
    return analyze_layers(
        extract_polygon_zones(
            parse_collections(read_table(spark, data_dir, "layer_files"))
        )
    )


def export_layer_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the region's blocks to a scratch directory as one GeoJSON map, and return its lines.

    The job of the same name in ``jobs.layers`` writes the map to a caller-specified directory.
    """
    return export_layer(
        read_table(spark, data_dir, "region_blocks"),
        make_scratch_path(spark, "layer-map"),
    )


def zone_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the region's blocks to web-map tiles at three zoom levels, for layers too large to view as one map.

    The job of the same name in ``jobs.layers`` writes each tile of a GeoJSON layer as a separate map.
    """
    blocks = read_table(spark, data_dir, "region_blocks").selectExpr(
        "objectid AS block_id", "coordinates"
    )
    return clip_to_tiles(spread(blocks), ["block_id"], ZOOM_LEVELS).withColumnRenamed(
        "share", "block_share"
    )
