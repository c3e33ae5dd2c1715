"""GeoJSON zone layer readers, and jobs that measure, transform and spatially join the layers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from dockscout.functions import shapes
from dockscout.functions.geodesy import WGS84_SRID
from dockscout.jobs import Report
from dockscout.operators.geocoding import CityLayers, join_within
from dockscout.operators.measures import buffer_layer, hull_layer, with_zone_areas
from dockscout.operators.ordering import with_row_numbers
from dockscout.operators.tiling import TILE_COLUMNS, clip_to_tiles
from dockscout.plans.layer_files import ZOOM_LEVELS, export_layer
from dockscout.plans.layers import BUFFER_DEGREES, summarize_layer, summary_shapes
from dockscout.sinks.geojson import (
    with_properties,
    write_feature_lines,
    write_geojson,
    write_tiles,
)
from dockscout.sinks.outputs import overwrite_output
from dockscout.sources import geojson
from dockscout.sources.maps import MapReadResult, read_maps, read_zones
from dockscout.sources.tables import read_table
from dockscout.storage import materialize

# Paths with these suffixes are read as newline-delimited GeoJSON; all others as FeatureCollections.
LINE_DELIMITED_SUFFIXES = (".geojsonl", ".ndjson")


def read_layer(
    spark: SparkSession, path: str, properties: Mapping[str, str]
) -> DataFrame:
    """Read a layer from FeatureCollections or newline-delimited GeoJSON, depending on the path suffix."""
    reader = (
        geojson.read_zone_lines
        if path.endswith(LINE_DELIMITED_SUFFIXES)
        else read_zones
    )
    return reader(spark, [path], properties)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return read_layer(spark, path, geojson.BLOCK_PROPERTIES)


def read_boroughs(spark: SparkSession, path: str) -> DataFrame:
    return read_layer(spark, path, geojson.BOROUGH_PROPERTIES)


def read_neighborhoods(spark: SparkSession, path: str) -> DataFrame:
    return read_layer(spark, path, geojson.NEIGHBORHOOD_PROPERTIES)


def read_city_layers(
    spark: SparkSession, blocks: str, boroughs: str, srid: int = WGS84_SRID
) -> CityLayers:
    """Read the block and borough layers and prepare them for geocoding trips."""
    return CityLayers.build(
        read_blocks(spark, blocks), read_boroughs(spark, boroughs), srid
    )


def block_layer_summary(
    spark: SparkSession, blocks: str, out: str, *, layout: str = "parts"
) -> Report:
    """Summarize a block layer, and write the union of the blocks' convex hulls and that union's hull to OUT/shapes."""
    layer = read_blocks(spark, blocks)
    polygons = materialize(
        with_zone_areas(summary_shapes(layer)).selectExpr(
            "*", "xxhash64(shape, coordinates) AS id"
        )
    )
    feature_ids = with_row_numbers(
        polygons.select("shape", "id"), ["shape", "id"], "feature_id"
    ).drop("shape")
    features = polygons.join(feature_ids, "id").selectExpr(
        "*", "'Polygon' AS geom_type"
    )
    files = write_geojson(
        with_properties(features, ["shape", "area"]), f"{out}/shapes", layout
    )
    return {**summarize_layer(layer).first().asDict(), "files": files}


def load_large_layer(spark: SparkSession, maps: Sequence[str], out: str) -> Report:
    """Load maps of any size, each a GeoJSON file or a directory of ordered part files, into the table OUT/zones."""
    read_result = read_maps(spark, maps, parts_of=maps)
    report = _quarantine_invalid_maps(read_result, out)
    overwrite_output(read_result.zones(geojson.BLOCK_PROPERTIES), f"{out}/zones")
    return {"zones": spark.read.parquet(f"{out}/zones").count(), **report}


def zone_hulls(spark: SparkSession, zones: str, out: str) -> Report:
    """Replace each zone of a layer by its convex hull, one feature per line, in OUT/hulls.geojsonl."""
    layer, report = _load_custom_zones(spark, zones, out)
    hulls = hull_layer(layer).withColumn(
        "geom_type", shapes.geometry_type("coordinates")
    )
    write_feature_lines(hulls, "zone_pos", f"{out}/hulls.geojsonl")
    return {"folder": f"{out}/hulls.geojsonl", **report}


def buffer_zones(
    spark: SparkSession, zones: str, out: str, *, distance: float = BUFFER_DEGREES
) -> Report:
    """Buffer each zone by a distance and write the result to OUT/buffers.geojsonl as newline-delimited GeoJSON."""
    layer, report = _load_custom_zones(spark, zones, out)
    write_feature_lines(
        buffer_layer(layer, distance), "zone_pos", f"{out}/buffers.geojsonl"
    )
    return {"folder": f"{out}/buffers.geojsonl", **report}


def points_within_zones(
    spark: SparkSession, points: str, zones: str, out: str
) -> Report:
    """Join each point to the position and properties of any zones containing it, and write Parquet to OUT/points."""
    layer, report = _load_custom_zones(spark, zones, out)
    overwrite_output(
        join_within(spark.read.parquet(points), layer, ["props"]), f"{out}/points"
    )
    return {"folder": f"{out}/points", **report}


def zone_map_tiles(
    spark: SparkSession, zones: str, out: str, *, zooms: Sequence[int] = ZOOM_LEVELS
) -> Report:
    """Clip a layer to web map tiles and write one FeatureCollection per tile to OUT/tiles/zoom=Z/tile_x=X/tile_y=Y."""
    layer, report = _load_custom_zones(spark, zones, out)
    clipped = clip_to_tiles(layer, ["zone_pos", "props"], zooms).withColumnRenamed(
        "outline", "coordinates"
    )
    write_tiles(
        clipped.withColumn("geom_type", shapes.geometry_type("coordinates")),
        TILE_COLUMNS,
        "zone_pos",
        f"{out}/tiles",
    )
    return {
        "folder": f"{out}/tiles",
        "tiles": clipped.select(*TILE_COLUMNS).distinct().count(),
        **report,
    }


def export_layer_geojson(spark: SparkSession, data_dir: str, out: str) -> Report:
    """Write the region's blocks to OUT/map as ordered part files that concatenate into one FeatureCollection."""
    return {
        "lines": export_layer(
            read_table(spark, data_dir, "region_blocks"), f"{out}/map"
        ).count()
    }


def _load_custom_zones(
    spark: SparkSession, path: str, out: str
) -> tuple[DataFrame, Report]:
    """Return the zones with positive area from a file, directory or glob pattern, and the quarantined map count."""
    if path.endswith(LINE_DELIMITED_SUFFIXES):
        return read_layer(spark, path, {}), {"quarantined": 0}
    read_result = read_maps(spark, [path])
    report = _quarantine_invalid_maps(read_result, out)
    return (
        geojson.merge_into_layer(read_result.zones({}), {}, "map_name").where(
            shapes.area("coordinates") > 0
        ),
        report,
    )


def _quarantine_invalid_maps(read_result: MapReadResult, out: str) -> Report:
    """Record unreadable maps and their failure reasons in OUT/quarantine. Raise ValueError if no map is readable."""
    overwrite_output(read_result.unreadable(), f"{out}/quarantine")
    total_count, quarantined_count = read_result.report.selectExpr(
        "count(*)", "count(reason)"
    ).first()
    if total_count == quarantined_count:
        raise ValueError(
            f"No map is readable; {out}/quarantine has the reasons for the {total_count} that were found."
        )
    return {"quarantined": quarantined_count}
