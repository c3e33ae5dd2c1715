"""Readers for bike ride and station CSV files: one header line, then optionally quoted fields parsed by position."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscout.functions.geodesy import is_valid_coordinate
from dockscout.functions.text import split_csv_line, is_blank, parse_as_type, unquote
from dockscout.operators.frames import add_codegen_barrier, with_columns_evaluated_once
from dockscout.sources.lines import read_lines
from dockscout.sources.tables import BIKE_FIELDS, STATION_FIELDS

POSITION_FIELDS = ("start_latitude", "start_longitude", "end_latitude", "end_longitude")
# Null markers used by the source feeds.
MISSING_VALUES = ("", "\\N", "NULL")

_MIN_FIELDS = 1 + list(BIKE_FIELDS).index("end_longitude")


def read_bike_trips(
    spark: SparkSession,
    paths: Sequence[str],
    fields: Sequence[str] = tuple(BIKE_FIELDS),
) -> DataFrame:
    """Read CSV files into a single DataFrame of rides, ignoring their headers."""
    return parse_rides(read_lines(spark, paths), fields)


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    """Read the station list from a CSV file."""
    return read_station_lines(spark, path).select(*STATION_FIELDS)


def read_station_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each station's raw ``line_text``, its parsed fields, and a ``usable`` flag for valid coordinates.

    Empty fields and unparseable numbers become null. The string NULL is preserved, as it may be a station name.
    """
    stations = _with_typed_fields(
        _parse_records(read_lines(spark, [path])),
        STATION_FIELDS,
        STATION_FIELDS,
        missing=[""],
    )
    is_usable = F.coalesce(is_valid_coordinate("longitude", "latitude"), F.lit(False))
    return stations.select("line_text", *STATION_FIELDS, is_usable.alias("usable"))


def extract_ride_fields(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Extract the given fields as unquoted strings, dropping lines truncated before the end coordinates."""
    raw_df = _parse_complete_records(lines).withColumns(_texts(BIKE_FIELDS, fields))
    return raw_df.selectExpr(*(f"{name}_text AS {name}" for name in fields))


def parse_rides(
    lines: DataFrame, fields: Sequence[str] = tuple(BIKE_FIELDS)
) -> DataFrame:
    """Parse the given fields into typed columns, dropping truncated lines. Missing and invalid values become null."""
    return _with_typed_fields(_parse_complete_records(lines), BIKE_FIELDS, fields).drop(
        "fields"
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines truncated before the end coordinates, with a rejection ``reason``."""
    truncated = _parse_records(lines).where(F.size("fields") < _MIN_FIELDS)
    return truncated.selectExpr(
        "file_name", "line_no", "file_month", "'too_few_fields' AS reason", "line_text"
    )


def _parse_records(lines: DataFrame) -> DataFrame:
    text = F.col("line_text")
    return with_columns_evaluated_once(
        lines.where("line_no > 1").where(~is_blank(text)), fields=split_csv_line(text)
    )


def _parse_complete_records(lines: DataFrame) -> DataFrame:
    return (
        _parse_records(lines).where(F.size("fields") >= _MIN_FIELDS).drop("line_text")
    )


def _texts(schema: Mapping[str, str], fields: Iterable[str]) -> dict[str, Column]:
    field_names = list(schema)
    return {
        f"{name}_text": unquote(F.expr(f"get(fields, {field_names.index(name)})"))
        for name in fields
    }


def _with_typed_fields(
    records: DataFrame,
    schema: Mapping[str, str],
    fields: Iterable[str],
    missing: Sequence[str] = MISSING_VALUES,
) -> DataFrame:
    """Cast fields in small batches so that the generated code stays small enough for the JVM to compile."""
    for batch in batched(fields, 4):
        raw_df = records.withColumns(_texts(schema, batch))
        typed_df = with_columns_evaluated_once(
            raw_df, **{name: _cast_field(name, schema[name], missing) for name in batch}
        )
        records = add_codegen_barrier(typed_df.select(*records.columns, *batch))
    return records


def _cast_field(name: str, data_type: str, missing: Sequence[str]) -> Column:
    text = F.col(f"{name}_text")
    if data_type == "string":
        return F.when(~text.isin(*missing), text)
    return parse_as_type(text, data_type, month_first_too=True)
