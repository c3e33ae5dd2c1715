"""Streaming ingest of taxi files: geocode trips to blocks and boroughs and append them to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockscout.operators.geocoding import CityLayers, geocode_and_filter_trips
from dockscout.operators.trips import filter_by_metered_distance
from dockscout.plans.rankings import load_city_layers
from dockscout.session import run_in_parallel
from dockscout.sources.lines import number_lines, with_split_metadata
from dockscout.sources.taxi import parse_complete_trips, rejected_lines
from dockscout.storage import Folder, make_scratch_path
from dockscout.streaming.runtime import arrivals, replay_table, start_stream

# Fallback partition for files with no month in their path, so that a single file cannot fail the stream.
UNKNOWN_MONTH = "unknown"
INGESTED_SCHEMA = """file_name string, line_no bigint, file_month string,
                     pickup_block bigint, pickup_borough string, dropoff_block bigint, dropoff_borough string"""


def read_text_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the lines of text files moved into a folder. Line numbers are assigned later, in each micro-batch."""
    return with_split_metadata(arrivals(spark, files_per_batch).text(folder))


def start_ingest(
    lines: DataFrame, layers: CityLayers, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append geocoded short trips to ``<folder>/trips`` and malformed lines to ``<folder>/quarantine``.

    Output is partitioned by month and batch ID, so a batch retried after a restart overwrites its own partitions.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_partitions(df: DataFrame, table_name: str) -> None:
            writer = df.withColumn("batch", F.lit(batch_id)).write.partitionBy(
                "file_month", "batch"
            )
            writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(f"{folder}/{table_name}")

        numbered_df = (
            batch_df
            if "line_no" in batch_df.columns
            else number_lines(batch_df).fillna(UNKNOWN_MONTH, ["file_month"])
        )
        geocoded_df = geocode_and_filter_trips(
            filter_by_metered_distance(parse_complete_trips(numbered_df)), layers
        ).selectExpr(
            "file_name",
            "line_no",
            "file_month",
            "pickup_block_id AS pickup_block",
            "pickup_borough",
            "dropoff_block_id AS dropoff_block",
            "dropoff_borough",
        )
        rejected_df = rejected_lines(numbered_df)
        run_in_parallel(
            batch_df.sparkSession,
            lambda: write_partitions(geocoded_df, "trips"),
            lambda: write_partitions(rejected_df, "quarantine"),
        )

    return start_stream(lines, folder, write_batch, every=every)


def read_ingested_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trips that the ingest job has written to ``folder`` so far."""
    empty_df = spark.createDataFrame([], INGESTED_SCHEMA)
    if not Folder(spark, folder).has("trips"):
        return empty_df
    return (
        spark.read.schema(INGESTED_SCHEMA)
        .parquet(f"{folder}/trips")
        .select(*empty_df.columns)
    )


def stream_taxi_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all taxi lines through the ingest stream and return the geocoded short trips.

    The job of the same name in ``jobs.incremental`` runs this on a landing folder and resumes from its checkpoint.
    """
    folder = make_scratch_path(spark, "taxi-ingest")
    with replay_table(
        spark,
        data_dir,
        "taxi_lines",
        ["file_name", "line_no", "file_month", "line_text"],
    ) as lines:
        start_ingest(
            lines, load_city_layers(spark, data_dir), folder
        ).awaitTermination()
    return read_ingested_trips(spark, folder)
