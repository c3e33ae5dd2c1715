"""Incremental jobs that store their state in OUT. A rerun with the same directory processes only new data.

Streaming jobs watch a landing directory. They stop once all available data is processed, unless ``every`` sets a
trigger interval.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from dockscout.jobs import Report
from dockscout.jobs.layers import (
    read_blocks,
    read_boroughs,
    read_city_layers,
    read_neighborhoods,
)
from dockscout.plans import estimates, upserts
from dockscout.plans.rankings import load_city_layers
from dockscout.sinks.merged_table import MergedTable
from dockscout.sinks.outputs import overwrite_output
from dockscout.sources.bike import read_stations
from dockscout.sources.tables import read_table, read_tables, get_table_path
from dockscout.streaming import boards, bursts, ingest, matches
from dockscout.streaming.runtime import get_job_table, read_table_stream


def upsert_taxi_corrections(
    spark: SparkSession, data_dir: str, out: str, *, per_commit: int = 1
) -> Report:
    """Upsert new taxi batches into OUT/table, which holds the latest record for each trip."""
    trips = read_table(spark, data_dir, "taxi_trips")
    landing = get_table_path(data_dir, "taxi_trips")
    return {
        "trips": upserts.update_trip_records(
            trips, f"{out}/table", per_commit, landing
        ).count()
    }


def monthly_block_counts_upsert(
    spark: SparkSession, data_dir: str, out: str, *, per_commit: int = 1
) -> Report:
    """Merge new taxi batches into the monthly short-trip counts per block in OUT/table."""
    trips = read_table(spark, data_dir, "taxi_trips")
    layers = load_city_layers(spark, data_dir)
    counts = upserts.update_block_counts(
        trips,
        layers,
        f"{out}/table",
        per_commit,
        get_table_path(data_dir, "taxi_trips"),
    )
    return {"counts": counts.count()}


def station_registry_upsert(
    spark: SparkSession, data_dir: str, out: str, *, per_commit: int = 1
) -> Report:
    """Merge new bike deliveries into the station registry in OUT/table."""
    stations, rides = read_tables(spark, data_dir, "stations", "bike_trips")
    landing = get_table_path(data_dir, "bike_trips")
    return {
        "stations": upserts.update_station_registry(
            stations, rides, f"{out}/table", per_commit, landing
        ).count()
    }


def approx_distinct_bikes(
    spark: SparkSession, data_dir: str, out: str, *, per_commit: int = 1
) -> Report:
    """Add new rides to the monthly sketches in OUT/sketches and write approximate distinct bike counts to OUT/bikes."""
    table = MergedTable(spark, f"{out}/sketches")
    previous_progress = table.progress or {}
    rides = read_table(spark, data_dir, "bike_trips")
    landing = get_table_path(data_dir, "bike_trips")
    sketches = estimates.update_bike_sketches(rides, table.folder, per_commit, landing)
    overwrite_output(estimates.estimate_bikes_per_year(sketches), f"{out}/bikes")
    return {
        "months": sorted(
            month
            for month, state in table.progress.items()
            if state != previous_progress.get(month)
        )
    }


def stream_taxi_ingest(
    spark: SparkSession,
    landing: str,
    out: str,
    *,
    blocks: str,
    boroughs: str,
    every: str | None = None,
) -> Report:
    """Stream taxi CSV files from a directory and append the geocoded short trips to OUT/trips exactly once."""
    lines = ingest.read_text_stream(spark, landing)
    return _await_termination(
        ingest.start_ingest(
            lines, read_city_layers(spark, blocks, boroughs), out, every
        )
    )


def stream_candidate_sites(
    spark: SparkSession,
    landing: str,
    out: str,
    *,
    stations: str,
    blocks: str,
    boroughs: str,
    every: str | None = None,
) -> Report:
    """Stream Parquet taxi trips from a directory and maintain the busiest blocks without a station in OUT/table."""
    trips = read_table_stream(spark, landing, "taxi_trips")
    layers = read_city_layers(spark, blocks, boroughs)
    return _await_termination(
        boards.start_candidate_board(
            trips, read_stations(spark, stations), layers, out, every
        )
    )


def stream_daily_demand(
    spark: SparkSession,
    landing: str,
    out: str,
    *,
    boroughs: str,
    every: str | None = None,
) -> Report:
    """Stream Parquet taxi trips from a directory and maintain daily trip counts per borough in OUT/table."""
    trips = read_table_stream(spark, landing, "taxi_trips")
    return _await_termination(
        boards.start_daily_demand(trips, read_boroughs(spark, boroughs), out, every)
    )


def stream_sliding_flows(
    spark: SparkSession,
    landing: str,
    out: str,
    *,
    neighborhoods: str,
    every: str | None = None,
) -> Report:
    """Stream Parquet bike rides and maintain neighborhood flows over four-week sliding windows in OUT/table."""
    rides = read_table_stream(spark, landing, "bike_trips")
    return _await_termination(
        boards.start_sliding_flows(
            rides, read_neighborhoods(spark, neighborhoods), out, every
        )
    )


def stream_pickup_bursts(
    spark: SparkSession,
    landing: str,
    out: str,
    *,
    blocks: str,
    every: str | None = None,
) -> Report:
    """Stream Parquet taxi trips from a directory and maintain pickup bursts per block in OUT/table."""
    trips = read_table_stream(spark, landing, "taxi_trips")
    return _await_termination(
        bursts.start_pickup_bursts(trips, read_blocks(spark, blocks), out, every)
    )


def stream_bike_positions(
    spark: SparkSession, landing: str, out: str, *, every: str | None = None
) -> Report:
    """Stream Parquet bike rides and maintain each bike's latest station and cumulative usage in OUT/table."""
    return _await_termination(
        boards.start_bike_positions(
            read_table_stream(spark, landing, "bike_trips"), out, every
        )
    )


def stream_taxi_bike_matches(
    spark: SparkSession,
    taxi_landing: str,
    bike_landing: str,
    out: str,
    *,
    neighborhoods: str,
    every: str | None = None,
) -> Report:
    """Stream Parquet taxi trips and bike rides, and maintain the rides that match each short trip in OUT/table."""
    trips = read_table_stream(spark, taxi_landing, "taxi_trips")
    rides = read_table_stream(spark, bike_landing, "bike_trips")
    return _await_termination(
        matches.start_matching(
            trips, rides, read_neighborhoods(spark, neighborhoods), out, every
        )
    )


def export_table(spark: SparkSession, job_folder: str, out: str) -> Report:
    """Export the current snapshot of an upsert or streaming job's table to OUT/export as plain Parquet."""
    table = get_job_table(spark, job_folder)
    overwrite_output(table.read(), f"{out}/export")
    return {
        "progress": (
            sorted(table.progress)
            if isinstance(table.progress, dict)
            else table.progress
        )
    }


def _await_termination(query: StreamingQuery) -> Report:
    query.awaitTermination()
    return {
        "batches": [
            progress.batchId
            for progress in query.recentProgress
            if progress.numInputRows
        ]
    }
