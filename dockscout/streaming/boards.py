"""Running aggregates of the trip streams. Spark's state store holds totals or seen IDs; results go to output tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockscout.operators.frames import materialize_lookup
from dockscout.operators.geocoding import CityLayers, assign_borough, station_block_ids
from dockscout.operators.ordering import top_k_per_group
from dockscout.operators.trips import (
    COORDINATE_COLUMNS,
    filter_by_metered_distance,
    is_metered_within,
    rides_as_trips,
    select_trip_end,
)
from dockscout.plans.flows import assign_origin_destination
from dockscout.plans.rankings import TOP_BLOCKS, count_block_activity, load_city_layers
from dockscout.sinks.outputs import overwrite_output
from dockscout.sources import bike
from dockscout.sources.tables import read_table
from dockscout.storage import materialize, make_scratch_path
from dockscout.streaming.runtime import (
    get_job_table,
    make_idempotent_writer,
    replay_table,
    start_stream,
)

# Windows are aligned to the Unix epoch, which was a Thursday.
_MONDAY_WINDOW_OFFSET = "4 days"
_POSITION_COLUMNS = (
    "ride_id",
    "bike_id",
    "start_time",
    "end_station_id",
    "trip_duration",
)


def start_candidate_board(
    trips: DataFrame,
    stations: DataFrame,
    layers: CityLayers,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Write each borough's busiest blocks without a station after every batch. The state is one count per block."""
    table = get_job_table(trips.sparkSession, folder)
    served_blocks = materialize_lookup(station_block_ids(stations, layers.blocks))

    def refresh_leaderboard(counts: DataFrame, batch_id: int) -> None:
        unserved_counts = counts.join(served_blocks, "block_id", "left_anti")
        leaderboard = top_k_per_group(
            unserved_counts,
            ["borough"],
            "block_id",
            "trip_ends",
            TOP_BLOCKS,
            "block_rank",
        )
        table.replace(
            leaderboard.select("borough", "block_rank", "block_id", "trip_ends"),
            batch_id,
        )

    counts = count_block_activity(filter_by_metered_distance(trips), layers)
    return start_stream(
        counts,
        folder,
        make_idempotent_writer(table, refresh_leaderboard),
        "complete",
        every,
    )


def start_daily_demand(
    trips: DataFrame, boroughs: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Count trips per pickup date and borough, deduplicated by ``trip_id``.

    A trip delivered two or more calendar months after its pickup is only counted as ``too_late``, and is written to
    ``<folder>/too_late``.
    """
    table = get_job_table(trips.sparkSession, folder, part_by="year(trip_date)")
    passthrough_columns = [
        "trip_id",
        "file_month",
        "trip_distance",
        "date(pickup_datetime) AS trip_date",
    ]
    pickups = assign_borough(
        select_trip_end(
            trips.where("pickup_datetime IS NOT NULL"),
            "pickup",
            keep=passthrough_columns,
        ),
        boroughs,
    )
    deduplicated_pickups = (
        pickups.where("borough IS NOT NULL")
        .drop("longitude", "latitude")
        .dropDuplicates(["trip_id"])
    )
    is_too_late = F.expr("trip_date < add_months(date(file_month), -1)")
    count_conditions = {
        "trips": ~is_too_late,
        "short_trips": ~is_too_late & is_metered_within(),
        "too_late": is_too_late,
    }
    group_keys = ["trip_date", "borough"]

    def merge_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
        return (
            stored.unionByName(new)
            .groupBy(*group_keys)
            .agg(*(F.sum(name).alias(name) for name in count_conditions))
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        overwrite_output(
            batch.where(is_too_late), f"{folder}/too_late/batch={batch_id}"
        )
        counts = batch.groupBy(*group_keys).agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        table.merge(counts, merge_counts, batch_id)

    return start_stream(
        deduplicated_pickups,
        folder,
        make_idempotent_writer(table, process_batch),
        every=every,
    )


def start_sliding_flows(
    rides: DataFrame, neighborhoods: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ride counts per origin and destination over four-week sliding windows that start every Monday."""
    geocoded_rides = assign_origin_destination(
        rides_as_trips(rides.where("start_time IS NOT NULL")), neighborhoods
    )
    flows = (
        geocoded_rides.groupBy(
            F.window("pickup_datetime", "28 days", "7 days", _MONDAY_WINDOW_OFFSET),
            "origin",
            "destination",
        )
        .agg(F.count("*").alias("rides"))
        .selectExpr(
            "date(window.start) AS window_start", "origin", "destination", "rides"
        )
    )
    return _start_upsert_stream(
        flows,
        ["window_start", "origin", "destination"],
        folder,
        "year(window_start)",
        every,
    )


def start_bike_positions(
    rides: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each bike's latest ride, end station and usage totals, deduplicating rides by ``ride_id``."""
    valid_rides = rides.where("bike_id IS NOT NULL AND start_time IS NOT NULL").select(
        *_POSITION_COLUMNS
    )
    positions = (
        valid_rides.dropDuplicates(["ride_id"])
        .groupBy("bike_id")
        .agg(
            F.expr("max(struct(start_time, ride_id, end_station_id)) AS last"),
            F.count("*").alias("rides"),
            F.expr("coalesce(sum(trip_duration), 0) AS ridden_seconds"),
        )
        .selectExpr(
            "bike_id",
            "last.ride_id AS last_ride_id",
            "last.start_time AS last_start",
            "last.end_station_id AS station_id",
            "rides",
            "ridden_seconds",
        )
    )
    return _start_upsert_stream(positions, ["bike_id"], folder, None, every)


def _start_upsert_stream(
    aggregates: DataFrame,
    key_columns: Sequence[str],
    folder: str,
    partition_expr: str | None,
    every: str | None,
) -> StreamingQuery:
    table = get_job_table(aggregates.sparkSession, folder, partition_expr, key_columns)

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        table.upsert(materialize(updates), batch_id)

    return start_stream(
        aggregates, folder, make_idempotent_writer(table, upsert_batch), "update", every
    )


def stream_candidate_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all trips as a stream and return each borough's ten busiest blocks without a station.

    The job of the same name in ``jobs.incremental`` runs this on a landing folder and resumes after a restart.
    """
    folder = make_scratch_path(spark, "candidate-board")
    stations = read_table(spark, data_dir, "stations")
    with replay_table(
        spark, data_dir, "taxi_trips", ["trip_distance", *COORDINATE_COLUMNS]
    ) as trips:
        start_candidate_board(
            trips, stations, load_city_layers(spark, data_dir), folder
        ).awaitTermination()
    return get_job_table(spark, folder).read()


def stream_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed taxi trips per day and borough, dropping duplicates and quarantining very late rows.

    The job of the same name in ``jobs.incremental`` runs this on a landing folder and resumes after a restart.
    """
    folder = make_scratch_path(spark, "daily-demand")
    columns = [
        "trip_id",
        "file_month",
        "trip_distance",
        "pickup_datetime",
        "pickup_longitude",
        "pickup_latitude",
    ]
    with replay_table(spark, data_dir, "taxi_trips", columns) as trips:
        start_daily_demand(
            trips, read_table(spark, data_dir, "boroughs"), folder
        ).awaitTermination()
    return get_job_table(spark, folder).read()


def stream_sliding_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed bike rides between neighborhoods over a four-week window that slides weekly.

    The job of the same name in ``jobs.incremental`` runs this on a landing folder and resumes after a restart.
    """
    folder = make_scratch_path(spark, "sliding-flows")
    with replay_table(
        spark, data_dir, "bike_trips", ["start_time", *bike.POSITION_FIELDS]
    ) as rides:
        start_sliding_flows(
            rides, read_table(spark, data_dir, "neighborhoods"), folder
        ).awaitTermination()
    return get_job_table(spark, folder).read()


def stream_bike_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all rides as a stream and return each bike's last known station and cumulative usage.

    The job of the same name in ``jobs.incremental`` runs this on a landing folder and resumes after a restart.
    """
    folder = make_scratch_path(spark, "bike-positions")
    with replay_table(spark, data_dir, "bike_trips", _POSITION_COLUMNS) as rides:
        start_bike_positions(rides, folder).awaitTermination()
    return get_job_table(spark, folder).read()
