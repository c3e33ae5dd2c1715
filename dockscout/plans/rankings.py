"""Rank each borough's blocks by pickups and dropoffs of taxi trips that are short enough to cycle.

The three rankings are similar but intentionally differ:

================  ===============  ==========================  ==================
Ranking           Metered miles    Ends that must be geocoded  Ends counted
================  ===============  ==========================  ==================
busiest blocks    over 0, up to 1  both                        combined
by end            up to 2          both                        separately
end hotspots      up to 2          only the counted one        separately
================  ===============  ==========================  ==================
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscout.functions.geodesy import WGS84_SRID, STATE_PLANE
from dockscout.operators.geocoding import (
    CityLayers,
    geocode_and_filter_points,
    geocode_and_filter_trips,
)
from dockscout.operators.ordering import top_k_per_group
from dockscout.operators.trips import (
    trip_end_counts,
    filter_by_metered_distance,
    unpivot_trip_ends,
)
from dockscout.sinks.rankings import compact_line, format_grouped_lines
from dockscout.sources.tables import read_table, read_tables
from dockscout.sources.taxi import parse_complete_trips

# Boroughs shown on the hotspot maps, in drawing order.
MAPPED_BOROUGHS = ("Manhattan", "Queens", "Bronx", "Brooklyn", "Staten Island")
TOP_BLOCKS = 10


def count_block_activity(
    trips: DataFrame, layers: CityLayers, per: Sequence[str] = ()
) -> DataFrame:
    """Count ``pickups``, ``dropoffs`` and their sum ``trip_ends`` per borough and block.

    Only trips geocoded at both ends are included. A trip within one block counts twice for that block, and a block
    that spans boroughs has one row per borough.
    """
    trip_ends = unpivot_trip_ends(
        geocode_and_filter_trips(trips, layers), ["borough", "block_id"], keep=per
    )
    return trip_ends.groupBy(*per, "borough", "block_id").agg(
        *trip_end_counts(), F.count("*").alias("trip_ends")
    )


def rank_busiest_blocks(
    trips: DataFrame, layers: CityLayers, per: Sequence[str] = (), k: int = TOP_BLOCKS
) -> DataFrame:
    """Return the top ``k`` blocks by trip ends for trips up to a mile, grouped by borough and the ``per`` columns."""
    counts = count_block_activity(filter_by_metered_distance(trips), layers, per)
    ranked = top_k_per_group(
        counts, [*per, "borough"], "block_id", "trip_ends", k, "block_rank"
    )
    return ranked.select(*per, "borough", "block_rank", "block_id", "trip_ends")


def rank_blocks_by_trip_end(
    trips: DataFrame, layers: CityLayers, k: int = TOP_BLOCKS
) -> DataFrame:
    """Rank blocks separately by pickups and dropoffs, for trips up to two miles that are geocoded at both ends."""
    geocoded = geocode_and_filter_trips(
        filter_by_metered_distance(trips, 2.0, positive=False), layers
    )
    return _rank_trip_ends(unpivot_trip_ends(geocoded, ["borough", "block_id"]), k)


def build_hotspot_features(
    trips: DataFrame,
    layers: CityLayers,
    boroughs: Sequence[str] = MAPPED_BOROUGHS,
    k: int = TOP_BLOCKS,
) -> DataFrame:
    """Build the pickup and dropoff map features: the top blocks of ``boroughs``, numbered in drawing order."""
    trip_ends = geocode_and_filter_points(
        unpivot_trip_ends(filter_by_metered_distance(trips, 2.0, positive=False)),
        layers,
    )
    ranked = _rank_trip_ends(trip_ends.where(F.col("borough").isin(*boroughs)), k)
    with_borough_no = ranked.withColumn(
        "borough_no", F.array_position(F.lit(list(boroughs)), F.col("borough"))
    )
    feature_id_expr = "row_number() OVER (PARTITION BY trip_end ORDER BY borough_no, block_rank) - 1L AS feature_id"
    return with_borough_no.selectExpr(
        "trip_end", feature_id_expr, "borough", "block_rank", "block_id", "trips"
    )


def format_monthly_rankings(trips: DataFrame, layers: CityLayers) -> DataFrame:
    """Format each monthly batch's ranking as one ``saved_line`` per borough."""
    ranking = rank_busiest_blocks(trips, layers, per=["file_month"])
    return format_grouped_lines(
        ranking, "borough", "block_rank", "block_id", "trip_ends", per=["file_month"]
    )


def summarize_ranking_history(monthly_ranking: DataFrame) -> DataFrame:
    """Summarize each block's monthly rankings: months ranked, best and latest rank, and longest consecutive streak."""
    month_index_expr = "int(left(file_month, 4)) * 12 + int(right(file_month, 2))"
    streak_expr = f"{month_index_expr} - row_number() OVER (PARTITION BY borough, block_id ORDER BY file_month) AS streak"
    return (
        monthly_ranking.selectExpr("*", streak_expr)
        .selectExpr(
            "*",
            "count(*) OVER (PARTITION BY borough, block_id, streak) AS streak_months",
        )
        .groupBy("borough", "block_id")
        .agg(
            F.expr("int(count(*)) AS months_ranked"),
            F.expr("min(file_month) AS first_month"),
            F.expr("max(file_month) AS last_month"),
            F.expr("min(block_rank) AS best_rank"),
            F.expr("max_by(block_rank, file_month) AS last_rank"),
            F.expr("int(max(streak_months)) AS longest_streak"),
        )
    )


def _rank_trip_ends(trip_ends: DataFrame, k: int) -> DataFrame:
    counts = trip_ends.groupBy("trip_end", "borough", "block_id").agg(
        F.count("*").alias("trips")
    )
    ranked = top_k_per_group(
        counts, ["trip_end", "borough"], "block_id", "trips", k, "block_rank"
    )
    return ranked.select("trip_end", "borough", "block_rank", "block_id", "trips")


def load_city_layers(
    spark: SparkSession, data_dir: str, srid: int = WGS84_SRID
) -> CityLayers:
    """Load the block and borough layers from ``data_dir`` and prepare them for geocoding."""
    return CityLayers.build(*read_tables(spark, data_dir, "blocks", "boroughs"), srid)


def _read_complete_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_complete_trips(read_table(spark, data_dir, "taxi_lines"))


def busiest_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's top ten blocks by pickups and dropoffs of taxi trips short enough to cycle.

    The job of the same name in ``jobs.rankings`` runs this from raw files and writes its output.
    """
    return rank_busiest_blocks(
        _read_complete_trips(spark, data_dir), load_city_layers(spark, data_dir)
    )


def busiest_blocks_projected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest blocks, geocoded in State Plane feet. Results differ only for points very near a boundary."""
    return rank_busiest_blocks(
        _read_complete_trips(spark, data_dir),
        load_city_layers(spark, data_dir, STATE_PLANE.srid),
    )


def block_end_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count short-trip pickups and dropoffs for every block. This is the full table behind ``busiest_blocks``."""
    return count_block_activity(
        filter_by_metered_distance(_read_complete_trips(spark, data_dir)),
        load_city_layers(spark, data_dir),
    )


def monthly_ranking_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly batch's busiest blocks as output lines, in both the saved and compact formats.

    The job of the same name in ``jobs.rankings`` runs this from raw files and writes its output.
    """
    lines = format_monthly_rankings(
        _read_complete_trips(spark, data_dir), load_city_layers(spark, data_dir)
    )
    return lines.withColumn("compact_line", compact_line("saved_line"))


def busiest_blocks_by_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's top ten pickup blocks and top ten dropoff blocks, for trips up to two miles.

    The job of the same name in ``jobs.rankings`` runs this from raw files and writes its output.
    """
    return rank_blocks_by_trip_end(
        _read_complete_trips(spark, data_dir), load_city_layers(spark, data_dir)
    )


def end_hotspot_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blocks shown on the pickup and dropoff maps of the five main boroughs.

    The job of the same name in ``jobs.rankings`` runs this from raw files and writes its output.
    """
    hotspots = build_hotspot_features(
        _read_complete_trips(spark, data_dir), load_city_layers(spark, data_dir)
    )
    block_geoids = read_table(spark, data_dir, "blocks").selectExpr(
        "objectid AS block_id", "geoid"
    )
    return hotspots.join(block_geoids, "block_id").select(*hotspots.columns, "geoid")


def persistent_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each block's history in the monthly top ten to distinguish persistent from transient hotspots."""
    trips = read_table(spark, data_dir, "taxi_trips")
    return summarize_ranking_history(
        rank_busiest_blocks(
            trips, load_city_layers(spark, data_dir), per=["file_month"]
        )
    )
