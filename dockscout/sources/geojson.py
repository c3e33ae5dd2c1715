"""Parse GeoJSON into a zone table: ``zone_pos``, ``props``, ``geom_type``, ``coordinates`` and selected properties."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscout.functions.shapes import SHAPE_TYPE
from dockscout.operators.frames import materialize_lookup, with_columns_evaluated_once
from dockscout.sources.lines import read_lines
from dockscout.storage import materialize

# Identifying properties of each layer type, with their data types. Column names are the lowercased property names.
BLOCK_PROPERTIES = {"OBJECTID": "bigint", "GEOID": "string"}
BOROUGH_PROPERTIES = {"boroname": "string"}
NEIGHBORHOOD_PROPERTIES = {"neighborhood": "string", "borough": "string"}

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# Matches through the first comma that is outside any string literal and directly precedes a closing bracket.
_TRAILING_COMMA_PATTERN = r'^((?:[^",]++|"(?:[^"\\]++|\\.)*+"|,(?!\s*+\]))*+,)'
_TRAILING_COMMA_PLACEHOLDER = "after a stray comma"


def read_zone_lines(
    spark: SparkSession, paths: Sequence[str], properties: Mapping[str, str]
) -> DataFrame:
    """Read a layer from newline-delimited GeoJSON. These files are splittable, so they can be of any size."""
    lines = read_lines(spark, paths).selectExpr(
        "file_name", "line_no AS zone_pos", "line_text AS feature"
    )
    zones = parse_features(
        lines.where("trim(feature) != ''"), properties, mode="FAILFAST"
    )
    return merge_into_layer(zones, properties)


def parse_collections(files: DataFrame) -> DataFrame:
    """Add each file's ``features`` as JSON strings, a ``repaired`` flag, and a ``reason`` if parsing fails.

    Map exports leave a trailing comma after the last feature. A placeholder is inserted after the first trailing
    comma, and the repair is accepted if the result is valid JSON with the placeholder as its last feature.
    """
    patched = F.regexp_replace(
        "file_text", _TRAILING_COMMA_PATTERN, f'$1"{_TRAILING_COMMA_PLACEHOLDER}"'
    )
    # The parser stops after the first value, so wrap the document in an object to make trailing content an error.
    wrapped = F.concat(
        F.lit('{"document":'), F.col("patched"), F.lit(',"complete":true}')
    )
    schema = "document struct<features: array<string>>, complete boolean, error string"
    parsed = with_columns_evaluated_once(
        files.withColumn("patched", patched),
        json=F.from_json(wrapped, schema, STRICT_JSON_OPTIONS),
        repaired=F.expr("patched != file_text"),
    ).withColumn("items", F.col("json.document.features"))
    reason_sql = f"""
        CASE WHEN json.error IS NOT NULL OR json.complete IS NULL THEN 'malformed'
             WHEN items IS NULL THEN 'no_features_array'
             WHEN repaired AND NOT try_element_at(items, -1) <=> '{_TRAILING_COMMA_PLACEHOLDER}' THEN 'malformed' END"""
    features_sql = "if(reason IS NULL, slice(items, 1, size(items) - int(repaired)), NULL) AS features"
    return parsed.withColumn("reason", F.expr(reason_sql)).selectExpr(
        *files.columns, features_sql, "repaired", "reason"
    )


def explode_zones(collections: DataFrame, properties: Mapping[str, str]) -> DataFrame:
    """Explode successfully parsed files into one row per feature. ``zone_pos`` is the 0-based index within a file."""
    features = collections.selectExpr(
        "file_name", "repaired", "posexplode(features) AS (zone_pos, feature)"
    )
    zones = parse_features(features, properties, mode="PERMISSIVE")
    return zones.withColumn("zone_pos", F.col("zone_pos").cast("bigint"))


def parse_features(
    features: DataFrame, properties: Mapping[str, str], mode: str
) -> DataFrame:
    """Parse the ``feature`` JSON column into properties and geometry.

    Coordinates are first read as a string because their nesting depth depends on the geometry type.
    """
    schema = "properties string, geometry struct<type: string, coordinates: string>"
    parsed = with_columns_evaluated_once(
        features, parts=F.from_json("feature", schema, {"mode": mode})
    ).drop("feature")
    polygons_sql = """
        CASE parts.geometry.type WHEN 'Polygon' THEN concat('[', parts.geometry.coordinates, ']')
                                 WHEN 'MultiPolygon' THEN parts.geometry.coordinates END"""
    property_exprs = [
        f"try_cast(named['{name}'] AS {data_type}) AS `{name.lower()}`"
        for name, data_type in properties.items()
    ]
    return parsed.selectExpr(
        "*", "from_json(parts.properties, 'map<string, string>') AS named"
    ).selectExpr(
        "* EXCEPT (parts, named)",
        *property_exprs,
        "parts.properties AS props",
        "parts.geometry.type AS geom_type",
        f"from_json({polygons_sql}, '{SHAPE_TYPE}') AS coordinates",
    )


def merge_into_layer(
    zones: DataFrame, properties: Mapping[str, str], source_col: str = "file_name"
) -> DataFrame:
    """Combine zones into one layer, offsetting each source's ``zone_pos`` by the position ranges of preceding sources.

    The zones are not shuffled.
    """
    zones = materialize(zones)
    offset_sql = f"sum(max(zone_pos) - min(zone_pos) + 1) OVER (ORDER BY {source_col}) - max(zone_pos) - 1 AS shift"
    with_offsets = zones.join(
        materialize_lookup(zones.groupBy(source_col).agg(F.expr(offset_sql))),
        source_col,
    )
    renumbered = with_offsets.selectExpr(
        "* EXCEPT (zone_pos, shift)", "zone_pos + shift AS zone_pos"
    )
    layer = renumbered.where("coordinates IS NOT NULL").drop(source_col)
    key_property = next(iter(properties), None)
    if (
        key_property
        and layer.where(F.col(key_property.lower()).isNotNull()).isEmpty()
        and not layer.isEmpty()
    ):
        raise ValueError(f"No zone of the layer has the property {key_property}.")
    return layer
