"""Detect bursts of taxi pickups in a block, such as a crowd leaving a venue.

Spark's session windows cannot emit updates without a watermark, and a row that is months late may still bridge two
bursts. All pickup sessions, however short, are therefore kept in the output table, and each batch is merged into them.
The table is partitioned by month. Sessions near a month boundary go into a small separate partition that every batch
also reads, so a batch finds every session it could affect without scanning other months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockscout.operators.geocoding import assign_block
from dockscout.operators.trips import select_trip_end
from dockscout.sinks.merged_table import month_sql
from dockscout.sources.tables import read_table
from dockscout.storage import materialize, make_scratch_path
from dockscout.streaming.runtime import (
    get_job_table,
    make_idempotent_writer,
    replay_table,
    start_stream,
)

SESSION_GAP = "15 minutes"
MIN_PICKUPS = 3

_BOUNDARY_PARTITION = "border"
_FROM_MONTH = month_sql(f"first_pickup - INTERVAL {SESSION_GAP}")
_TO_MONTH = month_sql(f"last_pickup + INTERVAL {SESSION_GAP}")
_PARTITION_EXPR = (
    f"if({_FROM_MONTH} = {_TO_MONTH}, {_FROM_MONTH}, '{_BOUNDARY_PARTITION}')"
)


def start_pickup_bursts(
    trips: DataFrame, blocks: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain per-block sessions in which consecutive pickups are less than ``SESSION_GAP`` apart."""
    table = get_job_table(trips.sparkSession, folder, _PARTITION_EXPR)
    pickup_points = select_trip_end(
        trips.where("pickup_datetime IS NOT NULL"), "pickup", keep=["pickup_datetime"]
    )
    pickups = (
        assign_block(pickup_points, blocks)
        .where("block_id IS NOT NULL")
        .select("block_id", "pickup_datetime")
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        # Pickups in one gap-length tumbling window always share a session, so pre-aggregating them bounds the row
        # count of even the busiest block.
        partial_sessions = batch.groupBy(
            "block_id", F.window("pickup_datetime", SESSION_GAP)
        ).agg(
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            F.count("*").alias("pickups"),
        )
        affected_partitions = [_FROM_MONTH, _TO_MONTH, f"'{_BOUNDARY_PARTITION}'"]
        table.merge(
            materialize(partial_sessions.drop("window")),
            _merge_sessions,
            batch_id,
            touches=affected_partitions,
        )

    return start_stream(
        pickups, folder, make_idempotent_writer(table, merge_batch), every=every
    )


def stored_bursts(
    spark: SparkSession, folder: str, min_pickups: int = MIN_PICKUPS
) -> DataFrame:
    """Read the stored sessions that qualify as bursts by having at least ``min_pickups`` pickups."""
    return get_job_table(spark, folder).read().where(F.col("pickups") >= min_pickups)


def _merge_sessions(stored: DataFrame, new: DataFrame) -> DataFrame:
    window_spec = "PARTITION BY block_id ORDER BY first_pickup, last_pickup"
    previous_end_sql = f"max(last_pickup) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        stored.unionByName(new)
        .selectExpr(
            "*",
            f"first_pickup >= {previous_end_sql} + INTERVAL {SESSION_GAP} AS after_gap",
        )
        .selectExpr("*", f"count_if(after_gap) OVER ({window_spec}) AS run_no")
        .groupBy("block_id", "run_no")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("pickups").alias("pickups"),
        )
        .drop("run_no")
    )


def stream_pickup_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of three or more pickups per block in the trip stream, showing where a temporary station would help.

    The job of the same name in ``jobs.incremental`` runs this on a landing folder and resumes after a restart.
    """
    folder = make_scratch_path(spark, "pickup-bursts")
    columns = ["pickup_datetime", "pickup_longitude", "pickup_latitude"]
    with replay_table(spark, data_dir, "taxi_trips", columns) as trips:
        start_pickup_bursts(
            trips, read_table(spark, data_dir, "blocks"), folder
        ).awaitTermination()
    return stored_bursts(spark, folder)
