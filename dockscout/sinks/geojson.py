"""GeoJSON writers for zones. The input has ``props`` (a JSON object string), ``geom_type`` and ``coordinates``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockscout.sinks.outputs import overwrite_output
from dockscout.sinks.part_lists import write_parts_manifest
from dockscout.storage import Folder

LAYOUTS = ("document", "parts", "lines")
DOCUMENT_NAME = "map.geojson"

_OPENING = '{"type": "FeatureCollection", "features": ['
_CLOSING = "]}"


def with_properties(zones: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Append columns to ``props``, preserving the JSON text of existing properties."""
    new_props = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    if "props" not in zones.columns:
        return zones.withColumn("props", new_props)
    members = [
        F.nullif(F.regexp_extract(obj, r"(?s)\{\s*(.*)\}", 1), F.lit(""))
        for obj in (F.col("props"), new_props)
    ]
    return zones.withColumn(
        "props", F.format_string("{%s}", F.concat_ws(", ", *members))
    )


def serialize_feature(id_col: str) -> Column:
    """Serialize a feature to one line. Properties pass through as text, preserving key order and number formats."""
    coordinates = F.expr(
        "if(geom_type = 'Polygon', to_json(coordinates[0]), to_json(coordinates))"
    )
    properties = F.translate(F.coalesce("props", F.lit("null")), "\r\n", "  ")
    template = '{"type": "Feature", "id": %s, "properties": %s, "geometry": {"type": "%s", "coordinates": %s}}'
    return F.format_string(template, id_col, properties, "geom_type", coordinates)


def write_geojson(
    features: DataFrame, folder: str, layout: str = "document"
) -> list[str]:
    """Write a map sorted by ``feature_id``, overwriting existing output, and return its file paths in order.

    The layout is chosen by the caller and does not depend on data size:

    - ``document``: a single-file FeatureCollection written by one task. For maps that do not grow with the data.
    - ``parts``: the same text in ordered part files written in parallel. Concatenating them yields the document.
    - ``lines``: one feature per line, with no enclosing FeatureCollection.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {', '.join(LAYOUTS)}, not {layout!r}")
    if layout == "lines":
        lines = features.select("feature_id", serialize_feature("feature_id")).toDF(
            "line_no", "line_text"
        )
        return write_lines(lines, folder)
    return write_lines(
        serialize_collection_lines(features), folder, as_document=layout == "document"
    )


def serialize_collection_lines(
    features: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Serialize a FeatureCollection to rows of ``line_no`` (1-based) and ``line_text``.

    ``feature_id`` must be consecutive, starting at 0.
    """
    count = features.count()
    text = F.concat(
        serialize_feature("feature_id"),
        F.when(F.col("feature_id") < count - 1, ",").otherwise(""),
    )
    body = features.withColumn("line_text", text).selectExpr(
        "feature_id + 2 AS line_no", *keep, "line_text"
    )
    envelope_sql = f"stack(2, 1L, '{_OPENING}', {count + 2}L, '{_CLOSING}')"
    envelope = features.sparkSession.range(1).selectExpr(
        f"{envelope_sql} AS (line_no, line_text)"
    )
    return body.unionByName(envelope, allowMissingColumns=True)


def write_lines(lines: DataFrame, folder: str, as_document: bool = False) -> list[str]:
    """Write ``line_text`` sorted by ``line_no``, as ordered part files or a single file, and return the paths."""
    sorted_lines = (
        lines.repartition(1).sortWithinPartitions("line_no")
        if as_document
        else lines.sort("line_no")
    )
    overwrite_output(sorted_lines.select("line_text"), folder, "text")
    output_folder = Folder(lines.sparkSession, folder)
    if as_document:
        output_folder.rename(*output_folder.names("part-*"), DOCUMENT_NAME)
    else:
        write_parts_manifest(output_folder)
    return [f"{output_folder.path}/{name}" for name in output_folder.names("[!._]*")]


def write_feature_lines(zones: DataFrame, id_col: str, folder: str) -> None:
    """Write one feature per line, keyed by ``id_col``, overwriting existing output. Requires no shuffle."""
    overwrite_output(zones.select(serialize_feature(id_col)), folder, "text")


def write_tiles(
    clipped_zones: DataFrame, tile_cols: Sequence[str], id_col: str, folder: str
) -> None:
    """Write one FeatureCollection per tile, partitioned by ``tile_cols``, overwriting all existing tiles.

    Features are streamed to each tile's file in ``id_col`` order, so a tile is never collected into a single value.
    """
    tile_window = Window.partitionBy(*tile_cols).orderBy(id_col)
    prefix = F.when(
        F.lag(id_col).over(tile_window).isNull(), f"{_OPENING}\n"
    ).otherwise("")
    suffix = F.when(
        F.lead(id_col).over(tile_window).isNull(), f"\n{_CLOSING}"
    ).otherwise(",")
    lines = clipped_zones.select(
        *tile_cols,
        F.concat(prefix, serialize_feature(id_col), suffix).alias("line_text"),
    )
    overwrite_output(lines, folder, "text", divided_by=tile_cols, maxRecordsPerFile=0)
