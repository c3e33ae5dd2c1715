"""Match short taxi trips to bike rides that started in the same neighborhood at around the same time.

A stream-stream join would emit every trip-ride pair, which grows quadratically with traffic, and without a watermark
would keep both streams in state indefinitely. Instead, both streams are upserted into one table of start events,
grouped by day and neighborhood. Each micro-batch recomputes the affected days with running sums over time, and
writes only its own rides and the trips of those days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockscout.operators.frames import materialize_lookup
from dockscout.operators.geocoding import (
    geocode_and_filter_points,
    build_neighborhood_index,
)
from dockscout.operators.trips import (
    filter_by_metered_distance,
    rides_as_trips,
    select_trip_end,
)
from dockscout.sources.tables import read_table
from dockscout.storage import materialize, make_scratch_path
from dockscout.streaming.runtime import (
    get_job_table,
    make_idempotent_writer,
    replay_table,
    start_stream,
)

MATCH_WINDOW = "INTERVAL 30 MINUTES"
_DAY_KEY = ["day", "neighborhood"]
_START_EVENT_COLUMNS = [*_DAY_KEY, "is_ride", "id", "datetime"]


def start_matching(
    trips: DataFrame,
    rides: DataFrame,
    neighborhoods: DataFrame,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain, per short trip, the count of rides starting within ``MATCH_WINDOW`` and the ride closest in time."""
    table = get_job_table(
        trips.sparkSession,
        folder,
        part_by="trunc(day, 'month')",
        key=_START_EVENT_COLUMNS,
    )
    columns = ["longitude", "latitude", "datetime"]
    taxi_starts = select_trip_end(
        filter_by_metered_distance(trips),
        "pickup",
        columns,
        keep=["false AS is_ride", "trip_id AS id"],
    )
    bike_starts = select_trip_end(
        rides_as_trips(rides),
        "pickup",
        columns,
        keep=["true AS is_ride", "ride_id AS id"],
    )
    geocoded_df = geocode_and_filter_points(
        taxi_starts.unionByName(bike_starts).where("datetime IS NOT NULL"),
        [build_neighborhood_index(neighborhoods)],
    )
    # Assign rides near midnight to both days, so that each day can be aggregated independently.
    window_days = f"array_distinct(array(date(datetime - {MATCH_WINDOW}), date(datetime + {MATCH_WINDOW})))"
    exploded_df = geocoded_df.selectExpr(
        "*", f"explode(if(is_ride, {window_days}, array(date(datetime)))) AS day"
    )
    start_events = exploded_df.selectExpr(
        *_START_EVENT_COLUMNS,
        "bigint(NULL) AS matching_rides",
        "bigint(NULL) AS closest_ride_id",
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        table.upsert(
            _compute_changed_starts(
                table.read(table.touched_parts(batch_df), batch_df.schema), batch_df
            ),
            batch_id,
        )

    return start_stream(
        start_events, folder, make_idempotent_writer(table, upsert_batch), every=every
    )


def stored_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored trips with their ``matching_rides`` and ``closest_ride_id``."""
    trips = get_job_table(spark, folder).read().where("NOT is_ride")
    return trips.selectExpr(
        "id AS trip_id", "neighborhood", "matching_rides", "closest_ride_id"
    )


def _compute_changed_starts(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the new rides, plus the trips of each affected day and neighborhood with their matches recomputed."""
    days = [row.day for row in new_df.select("day").distinct().collect()]
    affected_df = stored_df.where(F.col("day").isin(days)).join(
        materialize_lookup(new_df.select(*_DAY_KEY).distinct()), _DAY_KEY, "left_semi"
    )
    start_events = materialize(
        affected_df.unionByName(new_df).select(*_START_EVENT_COLUMNS).distinct()
    )
    trips = start_events.where("NOT is_ride")
    trip_day_events = start_events.join(
        materialize_lookup(trips.select(*_DAY_KEY).distinct()), _DAY_KEY, "left_semi"
    )
    updated_trips = trips.join(
        materialize_lookup(_compute_matches_per_timestamp(trip_day_events)),
        [*_DAY_KEY, "datetime"],
    )
    return new_df.where("is_ride").distinct().unionByName(updated_trips)


def _compute_matches_per_timestamp(start_events: DataFrame) -> DataFrame:
    """Sweep over time to count the ride windows that contain each trip timestamp and to find the closest ride."""
    sweep_events = start_events.selectExpr(
        "*", "explode(if(is_ride, array(-1, 0, 1), array(0))) AS phase"
    )
    timeline = sweep_events.groupBy(
        *_DAY_KEY, F.expr(f"datetime + phase * {MATCH_WINDOW} AS instant")
    ).agg(
        F.expr("count_if(phase = -1) AS coming"),
        F.expr("count_if(phase = 1) AS leaving"),
        F.expr("min(id) FILTER (WHERE is_ride AND phase = 0) AS ride_id"),
        F.expr("any(NOT is_ride) AS has_trip"),
    )
    asc_window, desc_window = (
        f"OVER (PARTITION BY neighborhood, day ORDER BY instant {direction})"
        for direction in ("ASC", "DESC")
    )
    last_ride = "last(if(ride_id IS NULL, NULL, struct(instant, ride_id)), true)"
    prev_candidate, next_candidate = (
        f"if({ride_col} IS NULL, NULL, struct(abs(instant - {ride_col}.instant) AS gap, {ride_col}.ride_id AS id))"
        for ride_col in ("before", "after")
    )
    closest_ride = f"if(matching_rides > 0, least({prev_candidate}, {next_candidate}).id, NULL) AS closest_ride_id"
    return (
        timeline.selectExpr(
            "*",
            f"sum(coming - leaving) {asc_window} + leaving AS matching_rides",
            f"{last_ride} {asc_window} AS before",
            f"{last_ride} {desc_window} AS after",
        )
        .where("has_trip")
        .selectExpr(*_DAY_KEY, "instant AS datetime", "matching_rides", closest_ride)
    )


def stream_taxi_bike_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both streams and match each short taxi trip to rides starting in its neighborhood within 30 minutes.

    The job of the same name in ``jobs.incremental`` runs this on a landing folder and resumes from its checkpoint.
    """
    folder = make_scratch_path(spark, "taxi-bike-matches")
    trip_columns = [
        "trip_id",
        "trip_distance",
        "pickup_datetime",
        "pickup_longitude",
        "pickup_latitude",
    ]
    ride_columns = ["ride_id", "start_time", "start_longitude", "start_latitude"]
    with (
        replay_table(spark, data_dir, "taxi_trips", trip_columns) as trips,
        replay_table(spark, data_dir, "bike_trips", ride_columns) as rides,
    ):
        start_matching(
            trips, rides, read_table(spark, data_dir, "neighborhoods"), folder
        ).awaitTermination()
    return stored_matches(spark, folder)
