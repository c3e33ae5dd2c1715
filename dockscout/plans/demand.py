"""Spatial and temporal demand for short taxi trips, compared with bike rides.

Pickups and dropoffs are geocoded and filtered independently in this module.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscout.functions.census import TRACT_GEOID_SQL
from dockscout.functions.geodesy import is_valid_coordinate
from dockscout.operators.density import find_density_clusters
from dockscout.operators.edges import neighbor_links
from dockscout.operators.geocoding import (
    CityLayers,
    block_index,
    geocode_and_filter_points,
    build_neighborhood_index,
    station_block_ids,
)
from dockscout.operators.trips import (
    FEEDS,
    union_feeds,
    trip_end_counts,
    feed_counts,
    filter_by_metered_distance,
    filter_to_common_months,
    filter_valid_coordinates,
    select_trip_end,
    unpivot_trip_ends,
)
from dockscout.operators.zone_index import ZoneIndex
from dockscout.plans.rankings import load_city_layers
from dockscout.sources.tables import read_table, read_tables
from dockscout.storage import materialize

# Heatmap cell side lengths in microdegrees. Each must be a multiple of the first.
HEATMAP_CELL_SIZES = (1000, 4000, 16000)
# Critical value for a two-sided z-test at the 5% significance level.
Z_SCORE_THRESHOLD = 1.96


def block_demand(trips: DataFrame, blocks: DataFrame, index: ZoneIndex) -> DataFrame:
    """Count short taxi trip ends per block as ``trip_ends``, with 0 for blocks that have none."""
    trip_ends = geocode_and_filter_points(
        unpivot_trip_ends(filter_by_metered_distance(trips)), [index]
    )
    counts = trip_ends.groupBy("block_id").agg(F.count("*").alias("trip_ends"))
    return (
        blocks.selectExpr("objectid AS block_id")
        .join(counts, "block_id", "left")
        .fillna(0, ["trip_ends"])
    )


def pair_blocks_with_neighbors(blocks: DataFrame) -> DataFrame:
    """Return ``(center, block_id)`` rows that pair each block with itself and with each of its neighbors."""
    return blocks.selectExpr("objectid AS center", "objectid AS block_id").union(
        neighbor_links(blocks, "objectid")
    )


def activity_by_block(
    trips: DataFrame, rides: DataFrame, stations: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Count short taxi pickups and dropoffs, bike ride starts and ends, and stations for every block."""
    index = block_index(blocks)
    trip_ends = geocode_and_filter_points(
        unpivot_trip_ends(
            union_feeds(filter_by_metered_distance(trips), rides), keep=["feed"]
        ),
        [index],
    )
    conditions = {
        "pickups": "feed = 'taxi' AND trip_end = 'pickup'",
        "dropoffs": "feed = 'taxi' AND trip_end = 'dropoff'",
        "bike_starts": "feed = 'bike' AND trip_end = 'pickup'",
        "bike_ends": "feed = 'bike' AND trip_end = 'dropoff'",
    }
    counts = trip_ends.groupBy("block_id").agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        )
    )
    geocoded_stations = geocode_and_filter_points(stations, [index])
    return (
        blocks.selectExpr("objectid AS block_id", "geoid")
        .join(counts, "block_id", "left")
        .join(
            geocoded_stations.groupBy("block_id").agg(
                F.count_distinct("station_id").alias("n_stations")
            ),
            "block_id",
            "left",
        )
        .fillna(0, [*conditions, "n_stations"])
    )


def mode_correlation(
    trips: DataFrame, rides: DataFrame, layers: CityLayers
) -> DataFrame:
    """Compute the Pearson and Spearman correlation of block-level taxi and bike trip-end counts per borough.

    Only months present in both feeds are included.
    """
    trips, rides = filter_to_common_months(trips, rides)
    trip_ends = geocode_and_filter_points(
        unpivot_trip_ends(
            union_feeds(filter_by_metered_distance(trips), rides), keep=["feed"]
        ),
        layers,
    )

    def average_rank_sql(count_col: str) -> str:
        window = f"OVER (PARTITION BY borough ORDER BY {count_col})"
        return f"(rank() {window} + count(*) {window}) / 2 AS {count_col}_rank"

    def correlation_sql(a: str, b: str) -> str:
        both_vary = f"min({a}) < max({a}) AND min({b}) < max({b})"
        return f"if({both_vary}, try_divide(covar_pop({a}, {b}), sqrt(var_pop({a}) * var_pop({b}))), NULL)"

    return (
        trip_ends.groupBy("borough", "block_id")
        .agg(*feed_counts())
        .selectExpr("*", *map(average_rank_sql, FEEDS))
        .groupBy("borough")
        .agg(
            F.count("*").alias("n_blocks"),
            *(F.sum(feed).alias(f"{feed}_ends") for feed in FEEDS),
            F.expr(correlation_sql("taxi", "bike")).alias("pearson"),
            F.expr(correlation_sql("taxi_rank", "bike_rank")).alias("spearman"),
        )
    )


def getis_ord(trips: DataFrame, blocks: DataFrame) -> DataFrame:
    """Compute Gi* (Ord and Getis, 1995) over each block and its neighbors, and label hot and cold spots."""
    demand = materialize(block_demand(trips, blocks, block_index(blocks)))
    global_stats = demand.selectExpr(
        "count(*) AS n", "avg(trip_ends) AS mean", "stddev_pop(trip_ends) AS spread"
    ).first()
    local_stats = (
        pair_blocks_with_neighbors(blocks)
        .join(demand, "block_id")
        .groupBy("center")
        .agg(
            F.expr("sum(trip_ends) FILTER (WHERE block_id = center) AS trip_ends"),
            F.expr("int(count(*)) AS local_blocks"),
            F.sum("trip_ends").alias("local_ends"),
        )
        .withColumnRenamed("center", "block_id")
    )
    local_sum_stddev = (
        "spread * sqrt(try_divide(local_blocks * (n - local_blocks), n - 1))"
    )
    z_score = F.col("z_score")
    hotspot_label = (
        F.when(z_score >= Z_SCORE_THRESHOLD, "hot")
        .when(z_score <= -Z_SCORE_THRESHOLD, "cold")
        .otherwise("none")
    )
    return (
        local_stats.withColumns(
            {
                name: F.lit(value).cast("double")
                for name, value in global_stats.asDict().items()
            }
        )
        .selectExpr(
            *local_stats.columns,
            f"try_divide(local_ends - local_blocks * mean, {local_sum_stddev}) AS z_score",
        )
        .withColumn("verdict", hotspot_label)
    )


def roll_up_demand(
    trips: DataFrame, stations: DataFrame, blocks: DataFrame, layers: CityLayers
) -> DataFrame:
    """Roll up short-trip ends, in total and in blocks with a station, by block, tract, borough and city."""
    trip_ends = geocode_and_filter_points(
        unpivot_trip_ends(filter_by_metered_distance(trips)), layers
    )
    served_blocks = (
        station_block_ids(stations, layers.blocks)
        .distinct()
        .withColumn("served", F.lit(True))
    )
    zone_level = "CASE grouping_id() WHEN 0 THEN 'block' WHEN 1 THEN 'tract' WHEN 3 THEN 'borough' ELSE 'city' END"
    return (
        trip_ends.groupBy("borough", "block_id")
        .count()
        .join(
            blocks.selectExpr("objectid AS block_id", f"{TRACT_GEOID_SQL} AS tract"),
            "block_id",
        )
        .join(served_blocks, "block_id", "left")
        .rollup(F.col("borough"), F.col("tract"), F.col("block_id"))
        .agg(
            F.expr(zone_level).alias("zone_level"),
            F.expr("sum(count) AS trip_ends"),
            F.expr("sum(if(served, count, 0)) AS served_ends"),
        )
        .selectExpr(
            "zone_level",
            "* EXCEPT (zone_level)",
            "served_ends / trip_ends AS served_share",
        )
    )


def weekly_rhythm(
    trips: DataFrame, rides: DataFrame, neighborhoods: DataFrame
) -> DataFrame:
    """Count short taxi pickups and bike starts per neighborhood and hour of the week (day 1 is Monday).

    Each count is also returned as a share of the neighborhood's total for that feed.
    """
    combined_trips = union_feeds(
        filter_by_metered_distance(trips), rides, ["pickup_datetime"]
    ).where("pickup_datetime IS NOT NULL")
    time_exprs = [
        "weekday(pickup_datetime) + 1 AS day_of_week",
        "hour(pickup_datetime) AS hour_of_day",
    ]
    pickups = geocode_and_filter_points(
        select_trip_end(combined_trips, "pickup", keep=["feed", *time_exprs]),
        [build_neighborhood_index(neighborhoods)],
    )
    return (
        pickups.groupBy("neighborhood", "day_of_week", "hour_of_day")
        .agg(*feed_counts("taxi_pickups", "bike_starts"))
        .selectExpr(
            "*",
            "try_divide(taxi_pickups, sum(taxi_pickups) OVER (PARTITION BY neighborhood)) AS taxi_share",
            "try_divide(bike_starts, sum(bike_starts) OVER (PARTITION BY neighborhood)) AS bike_share",
        )
    )


def build_heatmap(
    trips: DataFrame, cell_sizes: Sequence[int] = HEATMAP_CELL_SIZES
) -> DataFrame:
    """Count short-trip ends with valid coordinates per grid cell, rolling the finest cells up into coarser ones."""
    base_size = cell_sizes[0]
    if any(size % base_size for size in cell_sizes):
        raise ValueError("Every cell size must be a multiple of the first.")
    trip_ends = unpivot_trip_ends(filter_by_metered_distance(trips)).where(
        is_valid_coordinate("longitude", "latitude")
    )
    cell_keys = (
        F.expr(
            f"floor(signum({coord_col}) * floor(abs({coord_col}) * 1e6d + 0.5d) / {base_size}) AS {axis}"
        )
        for axis, coord_col in (("x", "longitude"), ("y", "latitude"))
    )
    return (
        trip_ends.groupBy(*cell_keys)
        .agg(*trip_end_counts())
        .withColumn("cell_size", F.explode(F.lit(list(cell_sizes))))
        .groupBy(
            "cell_size",
            *(
                F.expr(f"floor({axis} * {base_size} / cell_size) AS cell_{axis}")
                for axis in "xy"
            ),
        )
        .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
    )


def cluster_pickups(trips: DataFrame, radius_miles: float = 0.05) -> DataFrame:
    """Cluster short-trip pickups by density.

    A core point needs 0.05% of all short-trip pickups, and at least 5, within ``radius_miles``.
    """
    pickups = select_trip_end(
        filter_valid_coordinates(filter_by_metered_distance(trips), ["pickup"]),
        "pickup",
        keep=["trip_id"],
    ).distinct()
    return find_density_clusters(
        pickups,
        "trip_id",
        radius_miles,
        min_points=lambda total: max(5, math.ceil(total / 2000)),
    )


def block_activity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return short taxi trip, bike ride and station counts for every block.

    The job of the same name in ``jobs.maps`` writes the result.
    """
    return activity_by_block(
        *read_tables(spark, data_dir, "taxi_trips", "bike_trips", "stations", "blocks")
    )


def taxi_bike_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the block-level correlation between short taxi trips and bike rides for each borough."""
    return mode_correlation(
        *read_tables(spark, data_dir, "taxi_trips", "bike_trips"),
        load_city_layers(spark, data_dir),
    )


def significant_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag blocks where local short-trip demand is significantly above or below the citywide mean."""
    return getis_ord(*read_tables(spark, data_dir, "taxi_trips", "blocks"))


def demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return short-trip demand and the share in blocks with a station, rolled up from block to city level."""
    tables = read_tables(spark, data_dir, "taxi_trips", "stations", "blocks")
    return roll_up_demand(*tables, load_city_layers(spark, data_dir))


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour-of-week distribution of short taxi pickups and bike starts for each neighborhood."""
    return weekly_rhythm(
        *read_tables(spark, data_dir, "taxi_trips", "bike_trips", "neighborhoods")
    )


def trip_end_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count short-trip ends per heatmap cell at three zoom levels, independent of block boundaries."""
    return build_heatmap(read_table(spark, data_dir, "taxi_trips"))


def pickup_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find arbitrarily shaped density clusters of short-trip pickups, independent of block boundaries."""
    return cluster_pickups(read_table(spark, data_dir, "taxi_trips"))
