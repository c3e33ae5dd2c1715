"""Sketch- and sample-based estimates with documented error, for aggregations whose exact state would be too large."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscout.operators.geocoding import (
    assign_borough,
    block_index,
    geocode_and_filter_trips,
)
from dockscout.operators.ordering import stratified_sample
from dockscout.operators.trips import select_trip_end
from dockscout.sinks.deliveries import load_incrementally, make_aggregate_applier
from dockscout.sinks.merged_table import MergedTable
from dockscout.sources.tables import read_table, read_tables
from dockscout.storage import make_scratch_path

PERCENTILES = (10, 25, 50, 75, 90, 99)
# A HyperLogLog sketch with 2**13 registers takes at most 8 KB and has a standard error of 1.2%.
_SKETCH_BITS = 13
_QUANTILE_ACCURACY = 2000
_SKETCH_SALT_BUCKETS = 256


def monthly_bike_sketches(rides: DataFrame) -> DataFrame:
    """Return the ``rides`` count and a HyperLogLog ``sketch`` of bike IDs per start station and file month."""
    return (
        rides.where("start_station_id IS NOT NULL AND bike_id IS NOT NULL")
        .groupBy(F.col("start_station_id").alias("station_id"), "file_month")
        .agg(
            F.count("*").alias("rides"),
            F.hll_sketch_agg("bike_id", _SKETCH_BITS).alias("sketch"),
        )
    )


def update_bike_sketches(
    rides: DataFrame,
    table_dir: str,
    batches_per_commit: int = 1,
    landing_dir: str | None = None,
) -> DataFrame:
    """Incrementally maintain a table of ``monthly_bike_sketches``, merging new rides into their month's sketches."""

    def merge_sketches(sketches: DataFrame) -> DataFrame:
        aggregations = F.sum("rides").alias("rides"), F.hll_union_agg("sketch").alias(
            "sketch"
        )
        return sketches.groupBy("station_id", "file_month").agg(*aggregations)

    table = MergedTable(rides.sparkSession, table_dir, part_by="file_month")
    return load_incrementally(
        table,
        rides,
        "ride_id",
        make_aggregate_applier(table, monthly_bike_sketches, merge_sketches),
        batches_per_commit,
        landing_dir,
    )


def estimate_bikes_per_year(sketches: DataFrame) -> DataFrame:
    """Estimate distinct bikes per station for each year and for ``all`` years by merging the monthly sketches."""
    return (
        sketches.selectExpr(
            "*", "explode(array(left(file_month, 4), 'all')) AS file_year"
        )
        .groupBy("station_id", "file_year")
        .agg(
            F.sum("rides").alias("rides"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("bikes"),
        )
    )


def distance_quantiles(
    trips: DataFrame, boroughs: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of positive metered distances per pickup borough, with a rank error of at most 0.05%."""
    pickups = select_trip_end(
        trips.where("trip_distance > 0"), "pickup", keep=["trip_distance"]
    )
    estimates = F.percentile_approx(
        "trip_distance", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return (
        assign_borough(pickups, boroughs)
        .where("borough IS NOT NULL")
        .groupBy("borough")
        .agg(
            F.count("*").alias("trips"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("quantiles"),
        )
        .selectExpr("borough", "trips", "explode(quantiles) AS (pct, miles)")
        .select("borough", "pct", "trips", "miles")
    )


def find_frequent_routes(
    trips: DataFrame, blocks: DataFrame, inverse_support: int = 2000
) -> DataFrame:
    """Find block-to-block routes with at least ``1 / inverse_support`` of the geocoded trips, in a single pass.

    A fixed-size frequent-items sketch replaces exact counts for all block pairs. It never underestimates, and it
    overestimates by less than half the threshold, so no frequent route is missed and no route below half the
    threshold is reported.
    """
    max_items_tracked = 12 * inverse_support
    routes = geocode_and_filter_trips(trips, [block_index(blocks)]).selectExpr(
        "concat(pickup_block_id, ' ', dropoff_block_id) AS route",
        f"spark_partition_id() % {_SKETCH_SALT_BUCKETS} AS salt",
    )
    return (
        routes.groupBy("salt")
        .agg(
            F.count("*").alias("trips"),
            F.expr(f"approx_top_k_accumulate(route, {max_items_tracked}) AS sketch"),
        )
        .groupBy(F.lit("all"))
        .agg(
            F.sum("trips").alias("total_trips"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(
            "total_trips",
            f"inline(approx_top_k_estimate(sketch, {2 * inverse_support}))",
        )
        .where(f"count * {inverse_support} >= total_trips")
        .selectExpr(
            "bigint(split_part(item, ' ', 1)) AS pickup_block",
            "bigint(split_part(item, ' ', 2)) AS dropoff_block",
            "count AS trips",
            "total_trips",
        )
    )


def sample_trips(
    trips: DataFrame, boroughs: DataFrame, inverse_fraction: int = 10, seed: int = 0
) -> DataFrame:
    """Draw a deterministic sample stratified by month and pickup borough, with an inverse-probability ``weight``."""
    pickups = assign_borough(
        select_trip_end(trips, "pickup", keep=["trip_id", "file_month"]), boroughs
    )
    strata = ["file_month", "borough"]
    sampled = stratified_sample(
        pickups.select("trip_id", *strata).distinct(),
        strata,
        "trip_id",
        inverse_fraction,
        seed,
    )
    return sampled.selectExpr(
        "trip_id",
        *strata,
        "stratum_rows AS stratum_trips",
        "stratum_rows / drawn_rows AS weight",
    )


def approx_distinct_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct bikes leaving each station, per year and overall, from stored monthly sketches.

    The job of the same name in ``jobs.incremental`` does this in a directory that persists across runs.
    """
    sketch_dir = make_scratch_path(spark, "bike-sketches")
    sketches = monthly_bike_sketches(read_table(spark, data_dir, "bike_trips"))
    sketches.write.parquet(sketch_dir)
    return estimate_bikes_per_year(
        spark.read.schema(sketches.schema).parquet(sketch_dir)
    )


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate taxi trip distance percentiles per borough, to help choose the cutoff for a bikeable trip."""
    return distance_quantiles(*read_tables(spark, data_dir, "taxi_trips", "boroughs"))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find block-to-block routes that account for at least 0.05% of geocoded taxi trips."""
    return find_frequent_routes(*read_tables(spark, data_dir, "taxi_trips", "blocks"))


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted 10% sample of taxi trips, stratified by month and borough."""
    return sample_trips(*read_tables(spark, data_dir, "taxi_trips", "boroughs"))
