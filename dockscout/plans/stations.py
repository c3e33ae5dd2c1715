"""Bike station analytics derived from rides: usage, history, imbalance and reachability."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscout.functions.geodesy import is_valid_coordinate
from dockscout.operators.graphs import pagerank, shortest_paths
from dockscout.operators.ordering import (
    exact_medians,
    assign_time_buckets,
    with_previous_value,
)
from dockscout.operators.trips import trip_end_counts, rides_as_trips, unpivot_trip_ends
from dockscout.sources.bike import extract_ride_fields
from dockscout.sources.tables import read_table
from dockscout.storage import materialize

LATITUDE_KEY = ("latitude",)
POINT_KEY = ("latitude", "longitude")


def count_station_activity(
    rides: DataFrame, key_columns: Sequence[str] = LATITUDE_KEY
) -> DataFrame:
    """Count ``departures``, ``arrivals`` and their sum ``activity`` per station, identified by ``key_columns``."""
    trip_ends = unpivot_trip_ends(rides_as_trips(rides), key_columns)
    return trip_ends.groupBy(*key_columns).agg(
        *trip_end_counts("departures", "arrivals"), F.count("*").alias("activity")
    )


def count_usage_by_key(
    lines: DataFrame, key_columns: Sequence[str] = LATITUDE_KEY
) -> DataFrame:
    """Count station activity from raw CSV lines. Keys are strings, so 40.7 and 40.700 are different stations."""
    rides = extract_ride_fields(
        lines, [f"{end}_{field}" for end in ("start", "end") for field in key_columns]
    )
    usage = count_station_activity(rides, key_columns)
    return usage.select(
        F.concat_ws(",", *key_columns).alias("station_key"),
        "departures",
        "arrivals",
        "activity",
    )


def summarize_usage(usage: DataFrame) -> DataFrame:
    """Return one row with the ride count and exact distinct counts of start, end and all stations."""
    return usage.selectExpr(
        "coalesce(sum(departures), 0) AS rides",
        "count_if(departures > 0) AS start_keys",
        "count_if(arrivals > 0) AS end_keys",
        "count(*) AS all_keys",
    )


def summarize_station_keys(
    rides: DataFrame, key_columns: Sequence[str] = POINT_KEY
) -> DataFrame:
    """For each key without nulls, flag whether rides start or end there and count its distinct station ids."""
    trip_ends = unpivot_trip_ends(
        rides_as_trips(rides), [*key_columns, "station_id"]
    ).dropna(subset=list(key_columns))
    return trip_ends.groupBy(*key_columns).agg(
        F.expr("any(trip_end = 'pickup') AS is_start"),
        F.expr("any(trip_end = 'dropoff') AS is_end"),
        F.count_distinct("station_id").alias("station_ids"),
    )


def build_station_history(rides: DataFrame) -> DataFrame:
    """Build an SCD Type 2 station history, with a new version whenever name or location changes between departures.

    Runs of unchanged values are detected within short time buckets (``period``), which spreads a busy station across
    many tasks. A summary row per bucket then gives its version offset and whether its first run continues the previous
    bucket's last run.
    """
    runs = materialize(_find_runs_per_period(rides))
    window_clause = "OVER (PARTITION BY station_id ORDER BY period)"
    period_offsets = (
        runs.groupBy("station_id", "period")
        .agg(
            F.count("*").alias("runs"),
            F.min_by("site", "run_no").alias("first"),
            F.max_by("site", "run_no").alias("last"),
        )
        .selectExpr("*", f"int(first <=> lag(last) {window_clause}) AS continued")
        .selectExpr(
            "station_id",
            "period",
            f"sum(runs - continued) {window_clause} - runs AS versions_before",
        )
    )
    # Emit each run for the previous version too, since the run's start time determines that version's valid_to.
    exploded_runs = runs.join(period_offsets, ["station_id", "period"]).selectExpr(
        "*", "explode(array(0, 1)) AS back"
    )
    return (
        exploded_runs.groupBy(
            "station_id", F.expr("int(versions_before + run_no - back) AS version_no")
        )
        .agg(
            F.expr("any_value(site) FILTER (WHERE back = 0) AS site"),
            F.expr("min(first_ride) FILTER (WHERE back = 0) AS valid_from"),
            F.expr("min(first_ride) FILTER (WHERE back = 1) AS valid_to"),
            F.expr("sum(rides) FILTER (WHERE back = 0) AS rides"),
        )
        .where("version_no > 0")
        .select("station_id", "version_no", "site.*", "valid_from", "valid_to", "rides")
    )


def _find_runs_per_period(rides: DataFrame) -> DataFrame:
    site_expr = "struct(start_station_name AS station_name, start_latitude AS latitude, start_longitude AS longitude)"
    departures = (
        rides.dropna(subset=["start_station_id", "start_station_name", "start_time"])
        .where(is_valid_coordinate("start_longitude", "start_latitude"))
        .selectExpr(
            "ride_id",
            "start_station_id AS station_id",
            "start_time",
            f"{site_expr} AS site",
        )
    )
    window_clause = (
        "OVER (PARTITION BY station_id, period ORDER BY start_time, ride_id)"
    )
    return (
        assign_time_buckets(departures, "station_id", "start_time", "ride_id")
        .selectExpr("*", f"NOT site <=> lag(site) {window_clause} AS changed")
        .selectExpr("*", f"count_if(changed) {window_clause} AS run_no")
        .groupBy("station_id", "period", "run_no", "site")
        .agg(F.min("start_time").alias("first_ride"), F.count("*").alias("rides"))
    )


def compute_daily_imbalance(rides: DataFrame) -> DataFrame:
    """Compute the min and max running balance (arrivals minus departures, starting at 0) per station and day."""
    deduplicated = rides.select(
        "ride_id", "start_station_id", "start_time", "end_station_id", "stop_time"
    ).distinct()
    events = unpivot_trip_ends(
        rides_as_trips(deduplicated), ["station_id", "datetime"]
    ).dropna()
    events_by_timestamp = events.groupBy(
        "station_id", F.to_date("datetime").alias("ride_date"), "datetime"
    )
    balance_expr = "sum(arrivals - departures) OVER (PARTITION BY station_id, ride_date ORDER BY datetime) AS balance"
    return (
        events_by_timestamp.agg(*trip_end_counts("departures", "arrivals"))
        .selectExpr("*", balance_expr)
        .groupBy("station_id", "ride_date")
        .agg(
            F.sum("departures").alias("departures"),
            F.sum("arrivals").alias("arrivals"),
            F.expr("least(0, min(balance)) AS lowest"),
            F.expr("greatest(0, max(balance)) AS highest"),
        )
        .selectExpr("*", "highest - lowest AS docks_needed")
    )


def detect_bike_relocations(rides: DataFrame) -> DataFrame:
    """Count relocations per station pair: rides that start at a different station from the bike's previous dropoff."""
    columns = ["ride_id", "bike_id", "start_time", "start_station_id", "end_station_id"]
    valid_rides = rides.where("bike_id IS NOT NULL AND start_time IS NOT NULL").select(
        *columns
    )
    return (
        with_previous_value(
            valid_rides,
            "bike_id",
            "start_time",
            "ride_id",
            value="end_station_id",
            name="from_station_id",
        )
        .where("from_station_id != start_station_id")
        .groupBy("from_station_id", F.col("start_station_id").alias("to_station_id"))
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("bike_id").alias("bikes"),
            F.max("start_time").alias("last_move"),
        )
    )


def rank_stations(rides: DataFrame) -> DataFrame:
    """Compute each station's PageRank in the station graph, with edges weighted by ride count."""
    edges = materialize(
        _build_station_edges(rides)
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    usage = (
        edges.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, departures, arrivals)"
        )
        .groupBy("node")
        .agg(
            F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
        )
    )
    return usage.join(pagerank(edges), "node").withColumnRenamed("node", "station_id")


def find_fastest_paths(rides: DataFrame) -> DataFrame:
    """Find shortest paths from the station with the most departures, using median ride duration as the edge cost."""
    valid_rides = _build_station_edges(rides).where(
        "source != target AND trip_duration > 0"
    )
    edges = materialize(
        exact_medians(valid_rides, ["source", "target"], "trip_duration")
    )
    busiest_station = (
        edges.groupBy("source")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "source")
        .first()
    )
    source_id = F.lit(busiest_station and busiest_station.source).cast("bigint")
    stations = (
        edges.selectExpr("explode(array(source, target)) AS node")
        .distinct()
        .withColumn("source_id", source_id)
    )
    paths = shortest_paths(
        edges.withColumnRenamed("lower_median", "cost"),
        stations.where("node = source_id"),
    )
    return stations.join(paths, "node", "left").selectExpr(
        "node AS station_id",
        "source_id",
        "cost AS travel_seconds",
        "int(steps) AS legs",
    )


def _build_station_edges(rides: DataFrame) -> DataFrame:
    edges = rides.withColumnsRenamed(
        {"start_station_id": "source", "end_station_id": "target"}
    )
    return edges.where("source IS NOT NULL AND target IS NOT NULL")


def station_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures, arrivals and total activity per station in the bike CSV lines, keyed by latitude string.

    The job of the same name in ``jobs.rankings`` runs this from raw files and writes its output.
    """
    return count_usage_by_key(read_table(spark, data_dir, "bike_lines"))


def station_usage_by_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count station usage keyed by both coordinates, which distinguishes stations that share a latitude."""
    return count_usage_by_key(read_table(spark, data_dir, "bike_lines"), POINT_KEY)


def station_usage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rides and the distinct start, end and overall station keys in the bike CSV lines."""
    return summarize_usage(station_usage(spark, data_dir))


def station_point_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct station location and whether rides start there, end there or both."""
    return summarize_station_keys(read_table(spark, data_dir, "bike_trips"))


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's name and location changes as versions with validity intervals."""
    return build_station_history(read_table(spark, data_dir, "bike_trips"))


def station_daily_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of docks each station needed per day to absorb its net inflow and outflow of bikes."""
    return compute_daily_imbalance(read_table(spark, data_dir, "bike_trips"))


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station pairs between which vans relocate bikes, an indicator of missing or undersized stations."""
    return detect_bike_relocations(read_table(spark, data_dir, "bike_trips"))


def station_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stations by PageRank, which indicates where bikes tend to accumulate."""
    return rank_stations(read_table(spark, data_dir, "bike_trips"))


def ride_time_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest travel time from the busiest station to every other, based on median ride durations."""
    return find_fastest_paths(read_table(spark, data_dir, "bike_trips"))
