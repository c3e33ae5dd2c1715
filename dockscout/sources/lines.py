"""Read text files into a DataFrame of lines: ``file_name``, ``line_no``, ``file_month`` and ``line_text``."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Sequence
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscout.operators.frames import materialize_lookup

# Matches the last yyyy-MM, yyyy_MM or yyyyMM in a path.
_PATH_MONTH_PATTERN = r"^.*(?<!\d)((?:19|20)\d\d)[-_]?(0[1-9]|1[0-2])(?!\d).*"
_PATH_YEAR_PATTERN = r"^.*(?<!\d)((?:19|20)\d\d)(?!\d)"


def read_lines(
    spark: SparkSession,
    paths: Sequence[str],
    numbered: bool = True,
    yearly_too: bool = False,
) -> DataFrame:
    """Read lines from files, folders or glob patterns. Numbering costs a second scan, so disable it if not needed.

    ``file_name`` is the path relative to the files' common parent folder, and ``file_month`` is parsed from the path.
    A path without a month raises an error, but only in jobs that use that column. With ``yearly_too``, the year in a
    name such as ``taxi_2009.csv`` is used as a fallback for the month.
    """
    text_df = spark.read.text(list(paths))
    folders = [
        posixpath.dirname(unquote(urlparse(file).path)) for file in text_df.inputFiles()
    ]
    root = posixpath.commonpath(folders) if folders else None
    lines = (
        number_lines(with_split_metadata(text_df), root)
        if numbered
        else _with_file_metadata(with_split_metadata(text_df), root)
    )
    if yearly_too:
        year = F.nullif(F.regexp_extract("file_name", _PATH_YEAR_PATTERN, 1), F.lit(""))
        lines = lines.withColumn("file_month", F.coalesce("file_month", year))
    missing_month_error = F.raise_error(
        F.format_string(
            "The path of a monthly file must contain yyyy-MM: %s", "file_name"
        )
    )
    return lines.withColumn(
        "file_month", F.coalesce("file_month", missing_month_error)
    ).drop("file_url", "split_start")


def with_split_metadata(text_df: DataFrame) -> DataFrame:
    """Add the source file URL and input split offset to each row of a batch or streaming text source."""
    return text_df.selectExpr(
        "_metadata.file_path AS file_url",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def number_lines(split_lines: DataFrame, root: str | None = None) -> DataFrame:
    """Assign 1-based line numbers per file, without shuffling the lines or reading a whole file in one task.

    The first scan counts the lines in each input split, which gives the second scan each split's line offset.
    """
    indexed_lines = split_lines.withColumn(
        "scan_order", F.monotonically_increasing_id()
    )
    split_stats = indexed_lines.groupBy("file_url", "split_start").agg(
        F.count("*").alias("lines"), F.max("scan_order").alias("last_order")
    )
    last_line_sql = "sum(lines) OVER (PARTITION BY file_url ORDER BY split_start)"
    offsets = split_stats.selectExpr(
        "file_url", "split_start", f"{last_line_sql} - last_order AS shift"
    )
    return indexed_lines.join(
        materialize_lookup(_with_file_metadata(offsets, root)),
        ["file_url", "split_start"],
        "left",
    ).selectExpr(
        "file_name", "scan_order + shift AS line_no", "file_month", "line_text"
    )


def list_files_by_month(
    spark: SparkSession, paths: Sequence[str]
) -> dict[str, list[str]]:
    """List the files matching ``paths``, grouped by the month in their path. File contents are not read."""
    files_by_month: dict[str, list[str]] = {}
    for file in sorted(map(unquote, spark.read.text(list(paths)).inputFiles())):
        month_match = re.match(_PATH_MONTH_PATTERN, file)
        if not month_match:
            raise ValueError(f"The path of a monthly file must contain yyyy-MM: {file}")
        files_by_month.setdefault("-".join(month_match.groups()), []).append(file)
    return files_by_month


def decoded(url: str) -> Column:
    """Percent-decode a column of file names or paths reported by Spark."""
    return F.url_decode(F.replace(url, F.lit("+"), F.lit("%2B")))


def _with_file_metadata(df: DataFrame, root: str | None) -> DataFrame:
    """Add ``file_name`` (relative to ``root`` if given, else the base name) and ``file_month`` (null if absent)."""
    path = decoded("file_url")
    prefix_pattern = (
        "^.*/" if root is None else f"^[^/]*(//[^/]*)?{re.escape(root.rstrip('/'))}/"
    )
    month = F.when(
        path.rlike(_PATH_MONTH_PATTERN),
        F.regexp_replace(path, _PATH_MONTH_PATTERN, "$1-$2"),
    )
    return df.withColumns(
        {"file_name": F.regexp_replace(path, prefix_pattern, ""), "file_month": month}
    )
