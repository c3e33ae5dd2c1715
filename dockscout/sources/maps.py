"""Parallel reader for GeoJSON FeatureCollections of any size and formatting, in one file or in ordered part files.

Spark splits the files on opening braces instead of newlines, so even a single-line map is splittable. Each chunk is
summarized by its quote and bracket counts, and cumulative sums give the parser state at the start of every chunk.
Chunks are then split into features, and only features that cross a chunk boundary are shuffled. The document without
its features, called its *frame*, is small and is validated like any small GeoJSON file.
"""

from __future__ import annotations

import posixpath
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dockscout.kernels import json_chunks
from dockscout.operators.frames import materialize_lookup
from dockscout.sinks.part_lists import PART_PREFIX, differs_from_manifest
from dockscout.sources.geojson import (
    STRICT_JSON_OPTIONS,
    merge_into_layer,
    parse_features,
    parse_collections,
)
from dockscout.sources.lines import decoded, with_split_metadata
from dockscout.storage import (
    LARGE_ROW_PARQUET_OPTIONS,
    Folder,
    IterationStore,
    materialize,
    materialize_as_parquet,
)

CHUNK_BYTES = 1 << 20
# Each feature and frame must fit in one task. A file that is not a FeatureCollection may parse as one huge
# feature or frame.
MAX_FEATURE_BYTES = 512 << 20
MAX_FRAME_BYTES = 16 << 20

_URL_SCHEME = "^[^/]*(//)?"


class MapReadResult(NamedTuple):
    """The features and validation report returned by ``read_maps``.

    ``features`` has ``map_name``, the 0-based ``zone_pos`` and the JSON text ``feature``, for readable maps only.
    ``report`` has one row per ``map_name``, with either ``n_features`` and a ``repaired`` flag or the ``reason`` it is
    unreadable: ``empty``, ``cut_off``, ``incomplete``, ``malformed``, ``no_features_array`` or ``oversized``.
    """

    features: DataFrame
    report: DataFrame

    def zones(self, properties: Mapping[str, str]) -> DataFrame:
        """Parse each feature into the selected ``properties``, all properties as ``props``, and its geometry."""
        return parse_features(self.features, properties, mode="PERMISSIVE")

    def unreadable(self) -> DataFrame:
        return self.report.where("reason IS NOT NULL").select("map_name", "reason")


def read_maps(
    spark: SparkSession,
    paths: Sequence[str],
    parts_of: Sequence[str] = (),
    chunk_bytes: int = CHUNK_BYTES,
) -> MapReadResult:
    """Read maps from files, folders or glob patterns. Each map is accepted or rejected as a whole.

    One trailing comma is repaired. A folder's ``part-*`` files form one map, split on line boundaries and ordered by
    name and number, as do all files in a folder listed in ``parts_of``. Any other file is a separate map. A map is
    named after its folder or file. If the part files have a manifest, as ``write_geojson`` output does, they must
    match it.
    """
    records = spark.read.text(list(paths), lineSep=json_chunks.RECORD_SEPARATOR)
    multipart_folders = {
        re.sub(_URL_SCHEME, "", Folder(spark, folder).full_path) for folder in parts_of
    }
    urls = records.inputFiles()
    files = spark.createDataFrame(
        _build_part_index(
            urls, multipart_folders, _find_incomplete_folders(spark, urls)
        )
    )
    raw_records = with_split_metadata(records).selectExpr(
        "file_url", "split_start", "binary(line_text) AS text"
    )
    summarize = partial(json_chunks.summarize_chunks, chunk_bytes=chunk_bytes)
    chunks = raw_records.mapInArrow(
        summarize, from_arrow_schema(json_chunks.CHUNK_SCHEMA)
    )
    with IterationStore(spark) as temp_tables:
        chunks = temp_tables.store(
            chunks.withColumn("chunk_id", F.monotonically_increasing_id()),
            **LARGE_ROW_PARQUET_OPTIONS,
        )
        start_states = materialize_lookup(_compute_chunk_start_states(chunks, files))
        chunks_with_state = chunks.select("chunk_id", "text").join(
            start_states, "chunk_id"
        )
        pieces = chunks_with_state.mapInArrow(
            json_chunks.cut_at_marks, from_arrow_schema(json_chunks.PIECE_SCHEMA)
        )
        pieces = materialize_as_parquet(
            pieces, "map-pieces", **LARGE_ROW_PARQUET_OPTIONS
        )

    rejected_maps = materialize_lookup(
        _find_early_rejections(files, start_states, pieces)
    )
    segments = _assemble_segments(pieces.join(rejected_maps, "map_name", "left_anti"))
    map_status = (
        files.select("map_name").distinct().join(rejected_maps, "map_name", "left")
    )
    map_status = map_status.join(_validate_maps(segments), "map_name", "left")
    reason = F.expr("coalesce(refusal, if(is_judged, reason, 'empty'))")
    map_status = materialize(map_status.withColumn("reason", reason))

    valid_maps = materialize_lookup(
        map_status.where("reason IS NULL").select("map_name", "first", "n_features")
    )
    features = segments.join(valid_maps, "map_name").where(
        "segment - first BETWEEN 0 AND n_features - 1"
    )
    report_exprs = (
        f"if(reason IS NULL, {name}, NULL) AS {name}"
        for name in ("n_features", "repaired")
    )
    return MapReadResult(
        features.selectExpr(
            "map_name", "segment - first AS zone_pos", "body AS feature"
        ),
        map_status.selectExpr("map_name", *report_exprs, "reason"),
    )


def read_zones(
    spark: SparkSession, paths: Sequence[str], properties: Mapping[str, str]
) -> DataFrame:
    """Read maps into a single layer, numbering zones in map name order. Features without polygons are dropped.

    An unreadable map fails the job, since a partial layer would silently geocode trips incorrectly. The job also fails
    if no zone has the first of the ``properties``, which indicates the wrong input file.
    """
    maps = read_maps(spark, paths)
    if unreadable_map := maps.unreadable().first():
        raise ValueError(
            f"Cannot read the layer {unreadable_map.map_name}: {unreadable_map.reason}"
        )
    return merge_into_layer(maps.zones(properties), properties, "map_name")


def _find_incomplete_folders(spark: SparkSession, urls: Sequence[str]) -> set[str]:
    """Return the folders whose input part files do not match their manifest."""
    parts_by_folder = defaultdict(set)
    for folder, name in (posixpath.split(unquote(url)) for url in urls):
        if name.startswith(PART_PREFIX):
            parts_by_folder[folder].add(name)
    mismatched_folders = (
        folder
        for folder, names in parts_by_folder.items()
        if differs_from_manifest(Folder(spark, folder), names)
    )
    return {re.sub(_URL_SCHEME, "", folder) for folder in mismatched_folders}


def _build_part_index(
    urls: Sequence[str], multipart_folders: set[str], incomplete_folders: set[str]
) -> pa.Table:
    """Build a table of each file's ``path``, ``map_name``, map-level ``is_incomplete`` flag and ``part_no``.

    Parts are numbered in natural sort order, so ``part-2`` comes before ``part-10``.
    """
    paths = [unquote(re.sub(_URL_SCHEME, "", url)) for url in urls]
    paths.sort(
        key=lambda path: (
            re.sub(r"\d+", lambda digits: digits[0].zfill(20), path),
            path,
        )
    )
    map_paths = [
        (
            folder
            if folder in multipart_folders or name.startswith(PART_PREFIX)
            else posixpath.join(folder, name)
        )
        for folder, name in map(posixpath.split, paths)
    ]
    root = posixpath.commonpath(map(posixpath.dirname, map_paths)) if map_paths else ""
    map_names = [map_path.removeprefix(root).lstrip("/") for map_path in map_paths]
    column_types = {
        "path": pa.string(),
        "map_name": pa.string(),
        "is_incomplete": pa.bool_(),
        "part_no": pa.int32(),
    }
    return pa.table(
        [
            paths,
            map_names,
            [map_path in incomplete_folders for map_path in map_paths],
            range(len(paths)),
        ],
        schema=pa.schema(column_types),
    )


def _compute_chunk_start_states(chunks: DataFrame, files: DataFrame) -> DataFrame:
    """Compute each chunk's initial parser state (``quoted``, ``depth``, ``segment``) without reading its text."""
    chunk_window = Window.partitionBy("map_name").orderBy(
        "part_no", "split_start", "chunk_id"
    )

    def sum_preceding(value_sql: str) -> Column:
        return F.sum(F.expr(value_sql)).over(chunk_window) - F.expr(value_sql)

    marker_count_sql = f"nvl(try_element_at(readings[quoted].signs_by_depth, {json_chunks.MARKER_DEPTH} - depth), 0)"
    return (
        chunks.withColumn(
            "path", F.regexp_replace(decoded("file_url"), _URL_SCHEME, "")
        )
        .join(files, "path")
        .withColumns(
            {
                "chunk_no": F.row_number().over(chunk_window),
                "quoted": (sum_preceding("quotes") % 2).cast("int"),
            }
        )
        .withColumn("rise", F.expr("readings[quoted].rise"))
        .withColumn("depth", sum_preceding("rise"))
        .withColumn("segment", sum_preceding(marker_count_sql))
        .select(
            "chunk_id",
            "map_name",
            "chunk_no",
            "quoted",
            "depth",
            "segment",
            "quotes",
            "rise",
        )
    )


def _find_early_rejections(
    files: DataFrame, start_states: DataFrame, pieces: DataFrame
) -> DataFrame:
    """Find maps to reject from file listings or totals alone, with the reason in ``refusal``. These skip assembly."""
    truncated_maps = (
        start_states.groupBy("map_name")
        .agg(F.expr("sum(rise) > 0 OR sum(quotes) % 2 = 1 AS is_open"))
        .where("is_open")
    )
    pieces_to_merge = pieces.where("in_frame OR NOT is_whole").withColumn(
        "segment", F.expr("if(in_frame, -1, segment)")
    )
    segment_sizes = pieces_to_merge.groupBy("map_name", "segment").agg(
        F.sum("bytes").alias("bytes")
    )
    oversized = segment_sizes.where(
        f"bytes > if(segment < 0, {MAX_FRAME_BYTES}, {MAX_FEATURE_BYTES})"
    )
    rejections = truncated_maps.selectExpr("map_name", "'cut_off' AS refusal")
    rejections = rejections.union(oversized.selectExpr("map_name", "'oversized'"))
    rejections = rejections.union(
        files.where("is_incomplete").selectExpr("map_name", "'incomplete'")
    )
    return rejections.groupBy("map_name").agg(F.min("refusal").alias("refusal"))


def _assemble_segments(pieces: DataFrame) -> DataFrame:
    """Reassemble each ``segment`` and split it into its leading ``mark`` (empty for the first) and its ``body``."""
    concatenated_text = F.expr(
        "binary(array_join(sort_array(collect_list(struct(chunk_no, string(text) AS text))).text, ''))"
    )
    multi_chunk_segments = (
        pieces.where("NOT is_whole")
        .groupBy("map_name", "segment")
        .agg(concatenated_text)
    )
    segments = (
        pieces.where("is_whole")
        .select("map_name", "segment", "text")
        .union(multi_chunk_segments)
    )
    mark_sql = "string(left(text, int(segment > 0))) AS mark"
    body_sql = "string(substr(text, 1 + int(segment > 0))) AS body"
    return segments.selectExpr("map_name", "segment", mark_sql, body_sql)


def _validate_maps(segments: DataFrame) -> DataFrame:
    """Validate each map and return its ``first`` feature segment, ``n_features``, ``repaired`` and ``reason``.

    In the frame, each array is reduced to its first and last segment numbers: ``{"bbox": [1, 4], "features": [6, 9]}``.
    """
    fragment_sql = """CASE mark WHEN '[' THEN concat('[', segment, ',') WHEN '{' THEN mark
                           WHEN ']' THEN concat(segment - 1, mark, body) ELSE mark || body END"""
    frame_text = F.expr(
        f"array_join(sort_array(collect_list(struct(segment, {fragment_sql} AS text))).text, '') AS file_text"
    )
    frames = parse_collections(
        segments.where("mark != ','").groupBy("map_name").agg(frame_text)
    )
    bounds = ("bigint(get(features, 0)) AS first", "bigint(get(features, 1)) AS last")
    frames = materialize(frames.selectExpr("map_name", *bounds, "reason"))

    body = F.col("body")
    is_feature = F.expr("segment BETWEEN first AND last")
    is_blank = body.rlike(r"\A[ \t\r\n]*+\z")
    follows_comma = F.col("mark") == ","
    is_blank_allowed = F.when(is_feature, F.expr("segment = last")).otherwise(
        ~follows_comma
    )
    is_allowed = F.when(is_blank, is_blank_allowed).otherwise(
        ~is_feature & _is_json_member(body)
    )
    items = segments.where("mark IN ('[', '{', ',')")
    non_value_items = items.where(
        ~_is_json_member(F.concat(F.lit('"item":'), body))
    ).join(frames, "map_name")
    error_summary = non_value_items.groupBy("map_name").agg(
        F.bool_or(~is_allowed).alias("is_broken"),
        F.count_if(is_feature).alias("blanks"),
        F.bool_or(is_feature & follows_comma).alias("repaired"),
    )
    return frames.join(error_summary, "map_name", "left").selectExpr(
        "map_name",
        "true AS is_judged",
        "first",
        "last - first + 1 - nvl(blanks, 0) AS n_features",
        "repaired IS TRUE AS repaired",
        "if(is_broken, 'malformed', reason) AS reason",
    )


def _is_json_member(text: Column) -> Column:
    """Check whether ``text`` is a valid key-value pair of a JSON object."""
    wrapped = F.concat(F.lit('{"members":{'), text, F.lit('},"complete":true}'))
    return F.from_json(wrapped, "complete boolean, error string", STRICT_JSON_OPTIONS)[
        "complete"
    ].isNotNull()
