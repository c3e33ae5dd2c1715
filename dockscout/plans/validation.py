"""Validation of the trip-end ranking: through-traffic it misses, and a backtest of its recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscout.operators.edges import EDGE_COLUMNS, UNDIRECTED_ENDPOINTS_SQL
from dockscout.operators.geocoding import (
    CityLayers,
    block_index,
    geocode_and_filter_points,
    geocode_and_filter_trips,
)
from dockscout.operators.paths import split_paths_at_borders
from dockscout.operators.trips import (
    COORDINATE_COLUMNS,
    filter_by_metered_distance,
    rides_as_trips,
    unpivot_trip_ends,
)
from dockscout.plans.rankings import TOP_BLOCKS, count_block_activity, load_city_layers
from dockscout.sources.tables import read_tables

# Below this fraction of a path, a block is considered touched rather than crossed.
MIN_PATH_SHARE = 1e-6


def compute_through_traffic(trips: DataFrame, blocks: DataFrame) -> DataFrame:
    """Aggregate short trips by the blocks that their straight-line paths cross.

    Returns ``trips``, ``passing_trips`` (those that neither start nor end in the block) and ``miles`` per block.
    """
    index = block_index(blocks)
    geocoded_trips = geocode_and_filter_trips(
        filter_by_metered_distance(trips), [index]
    )
    paths = (
        geocoded_trips.withColumnsRenamed(
            dict(zip(COORDINATE_COLUMNS, ("ax", "ay", "bx", "by")))
        )
        .where("ax != bx OR ay != by")
        .selectExpr(
            *UNDIRECTED_ENDPOINTS_SQL,
            "pickup_block_id",
            "dropoff_block_id",
            "trip_distance",
        )
        .groupBy(*EDGE_COLUMNS, "pickup_block_id", "dropoff_block_id")
        .agg(F.count("*").alias("trips"), F.sum("trip_distance").alias("miles"))
    )
    traffic = (
        geocode_and_filter_points(split_paths_at_borders(paths, blocks), [index])
        .groupBy(*paths.columns, "block_id")
        .agg(F.sum("share").alias("share"))
        .where(F.col("share") >= MIN_PATH_SHARE)
        .groupBy("block_id")
        .agg(
            F.sum("trips").alias("trips"),
            F.expr(
                "sum(if(block_id IN (pickup_block_id, dropoff_block_id), 0, trips)) AS passing_trips"
            ),
            F.expr("sum(share * miles) AS miles"),
        )
    )
    all_blocks = blocks.selectExpr("objectid AS block_id").join(
        traffic, "block_id", "left"
    )
    return all_blocks.fillna(0, ["trips", "passing_trips", "miles"])


def backtest(trips: DataFrame, rides: DataFrame, layers: CityLayers) -> DataFrame:
    """Measure later bike usage, by borough and ``cohort``, for blocks with short trips in the first year of data.

    A block is ``served`` if it had bike usage by that year, else ``candidate`` if it was top-ranked, else ``other``.
    """
    year = F.left("file_month", F.lit(4))
    base_year = F.lit(trips.agg(F.min(year)).first()[0])
    ride_ends = unpivot_trip_ends(
        rides_as_trips(rides).withColumn("is_later", year > base_year),
        keep=["is_later"],
    )
    bike_usage = (
        geocode_and_filter_points(ride_ends, [layers.blocks])
        .groupBy("block_id")
        .agg(
            F.expr("any(NOT is_later) AS was_served"),
            F.count_if("is_later").alias("later_ends"),
        )
    )
    rank_sql = (
        "row_number() OVER (PARTITION BY borough ORDER BY trip_ends DESC, block_id)"
    )
    cohort_sql = f"CASE WHEN was_served THEN 'served' WHEN {rank_sql} <= {TOP_BLOCKS} THEN 'candidate' ELSE 'other' END"
    return (
        count_block_activity(
            filter_by_metered_distance(trips.where(year == base_year)), layers
        )
        .join(bike_usage, "block_id", "left")
        .withColumn("cohort", F.expr(cohort_sql))
        .groupBy("borough", "cohort")
        .agg(
            F.count("*").alias("n_blocks"),
            F.sum("trip_ends").alias("trip_ends"),
            F.expr("sum(nvl(later_ends, 0)) AS later_bike_ends"),
            F.expr("count_if(later_ends > 0) AS later_blocks"),
        )
        .selectExpr("*", "later_blocks / n_blocks AS hit_rate")
    )


def block_through_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute short taxi trips to the blocks along their paths, to find busy blocks where few trips end."""
    return compute_through_traffic(
        *read_tables(spark, data_dir, "taxi_trips", "blocks")
    )


def candidate_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare later bike usage in the first year's top-ranked unserved blocks with that in other unserved blocks."""
    return backtest(
        *read_tables(spark, data_dir, "taxi_trips", "bike_trips"),
        load_city_layers(spark, data_dir),
    )
