"""Parse taxi CSV lines: unquoted positional fields, longitude first, with header and blank lines allowed anywhere."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscout.functions.text import is_blank, parse_as_type
from dockscout.operators.frames import add_codegen_barrier, with_columns_evaluated_once
from dockscout.sources.lines import read_lines
from dockscout.sources.tables import TAXI_FIELDS

# Prefix that identifies a header line.
HEADER_PREFIX = "vendor_id"
POSITION_FIELDS = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)
RANKING_FIELDS = ("trip_distance", *POSITION_FIELDS)
# Line classes that are rejected as unparseable.
REJECTED_CLASSES = ("too_few_fields", "bad_number")

_FIELD_INDEX = {name: index for index, name in enumerate(TAXI_FIELDS)}
_MIN_FIELDS = 1 + max(_FIELD_INDEX[name] for name in RANKING_FIELDS)


def read_taxi_trips(
    spark: SparkSession,
    paths: Sequence[str],
    required_fields: Sequence[str] = RANKING_FIELDS,
    yearly_too: bool = False,
) -> DataFrame:
    """Read taxi CSV files into one DataFrame, keeping the trips that have all ``required_fields``."""
    return parse_complete_trips(
        read_lines(spark, paths, numbered=False, yearly_too=yearly_too), required_fields
    )


def drop_header_rows(lines: DataFrame, prefix: str = HEADER_PREFIX) -> DataFrame:
    """Drop header lines and blank lines, wherever they appear in a file."""
    text = F.col("line_text")
    return lines.where(~text.startswith(prefix) & ~is_blank(text))


def parse_complete_trips(
    lines: DataFrame, required_fields: Sequence[str] = RANKING_FIELDS
) -> DataFrame:
    """Parse only the ``required_fields``, dropping lines where any of them is missing or invalid.

    Fields are parsed one at a time, so a downstream filter on distance avoids parsing coordinates for dropped rows.
    """
    leading_fields = F.split(
        "line_text", ",", 2 + max(_FIELD_INDEX[name] for name in required_fields)
    )
    trips = drop_header_rows(lines).withColumn("fields", leading_fields)
    for name in required_fields:
        trips = with_columns_evaluated_once(trips, **{name: _parse_field(name)}).where(
            f"{name} IS NOT NULL"
        )
    return trips.drop("fields", "line_text")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add the split ``fields``, the parsed distance and coordinates, and a ``line_class`` to every line.

    The class is the first match among ``header``, ``blank``, ``too_few_fields``, ``bad_number`` (the distance or a
    coordinate is neither blank nor a number), ``incomplete`` (one of them is blank) and ``complete``.
    """
    has_bad_number = " OR ".join(
        f"({name} IS NULL AND trim(fields[{_FIELD_INDEX[name]}]) != '')"
        for name in RANKING_FIELDS
    )
    has_missing_field = " OR ".join(f"{name} IS NULL" for name in RANKING_FIELDS)
    line_class = F.expr(f"""
        CASE WHEN startswith(line_text, '{HEADER_PREFIX}') THEN 'header'
             WHEN trim(line_text) = '' THEN 'blank'
             WHEN size(fields) < {_MIN_FIELDS} THEN 'too_few_fields'
             WHEN {has_bad_number} THEN 'bad_number'
             WHEN {has_missing_field} THEN 'incomplete'
             ELSE 'complete' END""")
    split_lines = lines.withColumn("fields", F.split("line_text", ","))
    return with_columns_evaluated_once(
        split_lines, **{name: _parse_field(name) for name in RANKING_FIELDS}
    ).withColumn("line_class", line_class)


def parse_trips(lines: DataFrame) -> DataFrame:
    """Parse all 18 fields of every line that is neither skipped nor rejected. Blank and invalid fields become null."""
    accepted_lines = add_codegen_barrier(
        classify_lines(lines).where("line_class IN ('complete', 'incomplete')")
    )
    fields = [
        name if name in RANKING_FIELDS else _parse_field(name).alias(name)
        for name in TAXI_FIELDS
    ]
    return accepted_lines.select("file_name", "line_no", "file_month", *fields)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that cannot be parsed as trips, each with its rejection ``reason``.

    A regex prefilter skips the many lines whose distance and coordinates are plain decimals; only the rest are parsed.
    """
    field_patterns = (
        r"-?\d{1,9}(?:\.\d++)?" if name in RANKING_FIELDS else "[^,]*+"
        for name in TAXI_FIELDS
    )
    valid_line_pattern = rf"^{','.join(islice(field_patterns, _MIN_FIELDS))}(?:,|\z)"
    unmatched_lines = lines.where(~F.col("line_text").rlike(valid_line_pattern))
    rejected = classify_lines(unmatched_lines).where(
        F.col("line_class").isin(*REJECTED_CLASSES)
    )
    return rejected.selectExpr(
        "file_name", "line_no", "file_month", "line_class AS reason", "line_text"
    )


def _parse_field(name: str) -> Column:
    text = F.expr(f"get(fields, {_FIELD_INDEX[name]})")
    if TAXI_FIELDS[name] == "string":
        return F.when(~is_blank(text), text)
    return parse_as_type(text, TAXI_FIELDS[name])
