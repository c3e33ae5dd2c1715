"""Candidate sites: high-demand blocks, excluding those already served by a bike station.

Trips are geocoded against the simplified block layer. Station geocoding and map output use the full-resolution outlines.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscout.functions.geodesy import WGS84_SRID
from dockscout.operators.geocoding import CityLayers, block_index, geocode_points
from dockscout.operators.measures import with_zone_centroids
from dockscout.operators.ordering import with_row_numbers
from dockscout.operators.proximity import NearestSiteIndex, station_sites
from dockscout.plans.rankings import rank_busiest_blocks
from dockscout.session import run_in_parallel
from dockscout.sinks.geojson import serialize_feature
from dockscout.sources.saved import parse_block_ids, parse_ranking_entries
from dockscout.sources.tables import read_tables
from dockscout.sources.taxi import parse_complete_trips
from dockscout.storage import materialize

UNMATCHED_BLOCK_ID = -1
YEARLY_PERIODS = ("year",)
YEAR_AND_MONTH_PERIODS = ("2013", "2014-05")
POOLED_RANKING_ORDER = ("period_no", "period", "borough", "block_rank")
SAVED_RANKING_ORDER = ("file_name", "line_no", "block_rank")


def geocode_stations(
    stations: DataFrame, outlines: DataFrame, srid: int = WGS84_SRID
) -> DataFrame:
    """Add ``block_id`` to every station row, or null if no block contains the station."""
    return geocode_points(stations, [block_index(outlines, srid)])


def served_block_ids(
    stations: DataFrame, outlines: DataFrame, srid: int = WGS84_SRID
) -> DataFrame:
    """Return one ``block_id`` per matched station, so a block with two stations appears twice."""
    return geocode_stations(stations, outlines, srid).select("block_id").dropna()


def station_outlines(
    stations: DataFrame, outlines: DataFrame, srid: int = WGS84_SRID
) -> DataFrame:
    """Return every station row with its block's id and ``outline``, or -1 and null if unmatched."""
    block_shapes = outlines.selectExpr("objectid AS block_id", "coordinates AS outline")
    joined = geocode_stations(stations, outlines, srid).join(
        block_shapes, "block_id", "left"
    )
    return joined.selectExpr(
        "station_id",
        "station_name",
        f"coalesce(block_id, {UNMATCHED_BLOCK_ID}) AS block_id",
        "outline",
    )


def attach_geometry(entries: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join ``geoid``, properties and geometry on ``block_id``. Unmatched ids are dropped and duplicates are kept."""
    features = blocks.selectExpr(
        "objectid AS block_id", "geoid", "props", "geom_type", "coordinates"
    )
    return entries.join(features, "block_id").select(
        *entries.columns, *features.columns[1:]
    )


def rank_blocks_by_period(
    trips: DataFrame, layers: CityLayers, periods: Sequence[str] = YEARLY_PERIODS
) -> DataFrame:
    """Rank the busiest blocks of each ``period`` in a single scan, without deduplicating or summing across periods.

    A period is a year (``2009``) or a month (``2011-05``) matched against ``file_month``; ``year`` and ``month`` expand
    to every year or month. ``period_no`` is the index in ``periods``. Periods may overlap. A source file that covers
    a whole year matches no monthly period.
    """
    period_cols = []
    for period in periods:
        if not re.fullmatch(r"year|month|\d{4}(-\d\d)?", period):
            raise ValueError(
                f"A period is year, month, yyyy or yyyy-MM, not {period!r}"
            )
        pattern = {"year": r"\d{4}", "month": r"\d{4}-\d\d"}.get(period, period)
        period_cols.append(F.regexp_substr("file_month", F.lit(f"^{pattern}")))
    trips_by_period = trips.select(
        "*", F.posexplode(F.array(*period_cols)).alias("period_no", "period")
    ).dropna(subset="period")
    return rank_busiest_blocks(trips_by_period, layers, per=["period_no", "period"])


def exclude_served(
    entries: DataFrame, served: DataFrame, order_by: Sequence[str], mode: str = "bag"
) -> DataFrame:
    """Remove served blocks from pooled ranking entries.

    In ``bag`` mode (multiset difference), each row of ``served`` removes only its block's earliest remaining entry, so
    a block ranked twice with one station keeps one entry. In ``set`` mode, served blocks are removed entirely and the
    rest are deduplicated to their earliest entry.
    """
    filter_by_mode = {
        "bag": "occurrence >= coalesce(stations, 0)",
        "set": "occurrence = 0 AND stations IS NULL",
    }
    if mode not in filter_by_mode:
        raise ValueError(f"mode must be 'bag' or 'set', not {mode!r}")
    station_counts = served.groupBy("block_id").agg(F.count("*").alias("stations"))
    numbered = with_row_numbers(entries, order_by, "occurrence", within=["block_id"])
    return (
        numbered.join(station_counts, "block_id", "left")
        .where(filter_by_mode[mode])
        .select(*entries.columns)
    )


def build_map_features(
    entries: DataFrame, blocks: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the entries that match a block, with its geometry and a consecutive ``feature_id`` in the given order."""
    matched = entries.join(
        blocks.selectExpr("objectid AS block_id"), "block_id", "left_semi"
    )
    return attach_geometry(
        with_row_numbers(matched, order_by, "feature_id").select(
            "feature_id", *entries.columns
        ),
        blocks,
    )


def find_candidate_sites(
    trips: DataFrame,
    stations: DataFrame,
    blocks: DataFrame,
    outlines: DataFrame,
    boroughs: DataFrame,
    mode: str = "bag",
    srid: int = WGS84_SRID,
    periods: Sequence[str] = YEARLY_PERIODS,
) -> DataFrame:
    """Combine the busiest blocks in period order, exclude the served ones and return the rest as map features."""
    rankings, served = _compute_rankings_and_served(
        trips, stations, blocks, outlines, boroughs, srid, periods
    )
    return build_map_features(
        exclude_served(rankings, served, POOLED_RANKING_ORDER, mode),
        outlines,
        POOLED_RANKING_ORDER,
    )


def find_unserved_blocks(
    trips: DataFrame,
    stations: DataFrame,
    blocks: DataFrame,
    outlines: DataFrame,
    boroughs: DataFrame,
) -> DataFrame:
    """Return one row per block that is ranked in any year and has no station, with its ranking statistics."""
    rankings, served = _compute_rankings_and_served(
        trips, stations, blocks, outlines, boroughs, WGS84_SRID, YEARLY_PERIODS
    )
    return (
        rankings.join(served, "block_id", "left_anti")
        .join(outlines.selectExpr("objectid AS block_id"), "block_id", "left_semi")
        .groupBy("block_id")
        .agg(
            F.count("*").alias("times_ranked"),
            F.min("block_rank").alias("best_rank"),
            F.sum("trip_ends").alias("trip_ends"),
        )
    )


def with_distance_to_station(
    sites: DataFrame, outlines: DataFrame, stations: DataFrame
) -> DataFrame:
    """Add the station nearest to each block's centroid and the straight-line distance to it in ``miles``."""
    centroids = with_zone_centroids(attach_geometry(sites, outlines))
    points = materialize(
        centroids.selectExpr(
            *sites.columns, "centroid_x AS longitude", "centroid_y AS latitude"
        )
    )
    nearest = NearestSiteIndex.for_points(station_sites(stations), points).nearest(
        points
    )
    return nearest.withColumnRenamed("site_id", "station_id")


def exclude_served_from_saved(rankings: DataFrame, served: DataFrame) -> DataFrame:
    """Exclude served blocks from saved rankings, removing the earliest remaining entry for each served id."""
    return exclude_served(
        rankings.select(*SAVED_RANKING_ORDER, "block_id").dropna(),
        served,
        SAVED_RANKING_ORDER,
    )


def _compute_rankings_and_served(
    trips: DataFrame,
    stations: DataFrame,
    blocks: DataFrame,
    outlines: DataFrame,
    boroughs: DataFrame,
    srid: int,
    periods: Sequence[str],
) -> list[DataFrame]:
    return run_in_parallel(
        trips.sparkSession,
        lambda: rank_blocks_by_period(
            trips, CityLayers.build(blocks, boroughs, srid), periods
        ),
        lambda: materialize(served_block_ids(stations, outlines, srid)),
    )


def _candidates_from_raw_files(
    spark: SparkSession, data_dir: str, periods: Sequence[str] = YEARLY_PERIODS
) -> DataFrame:
    lines, *reference_tables = read_tables(
        spark,
        data_dir,
        "taxi_lines",
        "stations",
        "blocks",
        "block_outlines",
        "boroughs",
    )
    return find_candidate_sites(
        parse_complete_trips(lines), *reference_tables, periods=periods
    ).drop("period_no")


def _drop_geometry(features: DataFrame) -> DataFrame:
    return features.drop("props", "geom_type", "coordinates")


def candidate_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the high-demand blocks that need a bike station, from raw taxi lines and the station list.

    The job of the same name in ``jobs.maps`` runs this from raw files and writes its output.
    """
    return _drop_geometry(
        _candidates_from_raw_files(spark, data_dir)
    ).withColumnRenamed("period", "file_year")


def candidate_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate sites as GeoJSON features, preserving each block's properties and outline."""
    feature = serialize_feature("feature_id").alias("feature")
    return _candidates_from_raw_files(spark, data_dir).select(
        "feature_id", "block_id", feature
    )


def period_candidate_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate map features for the combined rankings of one year and one month.

    The ``candidate_sites`` job in ``jobs.maps`` writes this kind of map from raw files, for any list of periods.
    """
    sites = _candidates_from_raw_files(spark, data_dir, YEAR_AND_MONTH_PERIODS)
    feature = serialize_feature("feature_id")
    return sites.select(
        "feature_id",
        "period",
        "borough",
        "block_id",
        "trip_ends",
        feature.alias("feature"),
    )


def unserved_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blocks that rank among a borough's busiest in any year and have no bike station.

    The job of the same name in ``jobs.maps`` writes the result.
    """
    tables = read_tables(
        spark,
        data_dir,
        "taxi_trips",
        "stations",
        "blocks",
        "block_outlines",
        "boroughs",
    )
    return find_unserved_blocks(*tables)


def candidate_station_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unserved candidate's distance to the nearest station.

    This distinguishes real coverage gaps from blocks that have a station close by.
    """
    outlines, stations = read_tables(spark, data_dir, "block_outlines", "stations")
    return with_distance_to_station(
        unserved_candidates(spark, data_dir), outlines, stations
    )


def candidate_map_from_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the candidate map from rankings and served-block lists saved as text by previous runs.

    The job of the same name in ``jobs.maps`` runs this from raw files and writes its output.
    """
    lines, outlines = read_tables(spark, data_dir, "saved_lines", "block_outlines")
    rankings = parse_ranking_entries(lines.where("file_kind = 'ranking'"))
    remaining = exclude_served_from_saved(
        rankings, parse_block_ids(lines.where("file_kind = 'served'"))
    )
    return _drop_geometry(build_map_features(remaining, outlines, SAVED_RANKING_ORDER))


def station_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bike station with the id and outline of its block.

    The job of the same name in ``jobs.maps`` runs this from raw files and writes its output.
    """
    return station_outlines(*read_tables(spark, data_dir, "stations", "block_outlines"))


def served_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the block id of every matched station, keeping duplicates."""
    return served_block_ids(*read_tables(spark, data_dir, "stations", "block_outlines"))
