"""Shared utilities for streaming jobs: file sources and query startup with exactly-once micro-batch processing.

Each job has one folder containing its checkpoint and its output table, so restarting the job with the same folder
resumes it. No job uses a watermark, because rows can arrive months late and must not be dropped.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from dockscout.settings import get_fixed_partition_count
from dockscout.sinks.merged_table import MergedTable
from dockscout.sources.tables import read_table, get_schema_ddl
from dockscout.storage import Folder, IterationStore

BatchWriter = Callable[[DataFrame, int], None]

REPLAY_BATCHES = 3
# Without a watermark, deduplication state grows without bound, so keep it on disk and use changelog checkpointing.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = threading.Lock()


def arrivals(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a file stream reader. By default, Spark would skip files moved in over a week after they were written."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using the schema of the named table."""
    return (
        arrivals(spark, files_per_batch).schema(get_schema_ddl(table)).parquet(folder)
    )


@contextmanager
def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: Sequence[str],
    batches: int = REPLAY_BATCHES,
) -> Iterator[DataFrame]:
    """Replay a stored table as a stream of several micro-batches, as in a backfill.

    Micro-batches consist of whole files. A table with enough files is read in place; otherwise it is first rewritten
    to a temporary copy with more files, which is deleted when the context exits.
    """
    df = read_table(spark, data_dir, table).select(*columns)
    folder = f"{data_dir}/{table}.parquet"
    num_files = len(df.inputFiles())
    with IterationStore(spark) as temp_store:
        if num_files < batches:
            folder = temp_store.new_folder()
            df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / batches)
            ).parquet(folder)
            num_files = len(Folder(spark, folder).names("part-*"))
        yield read_table_stream(
            spark, folder, table, math.ceil(num_files / batches)
        ).select(*columns)


def get_job_table(
    spark: SparkSession,
    folder: str,
    part_by: str | None = None,
    key: Sequence[str] = (),
) -> MergedTable:
    """Return the output table of the job stored in ``folder``."""
    return MergedTable(spark, f"{folder}/table", part_by, key)


def start_stream(
    stream: DataFrame,
    folder: str,
    write_batch: BatchWriter,
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that processes the available data and stops, or triggers on an interval such as "1 minute"."""
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    spark = stream.sparkSession
    with _temporary_defaults(
        spark,
        {
            **_ROCKSDB_STATE_SETTINGS,
            "spark.sql.shuffle.partitions": str(get_fixed_partition_count(spark)),
        },
    ):
        return writer.foreachBatch(write_batch).start()


def make_idempotent_writer(table: MergedTable, write_batch: BatchWriter) -> BatchWriter:
    """Wrap a batch writer to skip a batch that Spark retries after a restart, if the table already committed it."""

    def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = table.progress
        if last_committed_id is None or batch_id > last_committed_id:
            write_batch(batch_df, batch_id)
        elif batch_id == last_committed_id:
            # The batch must still be evaluated so that the stream's state store is updated.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            raise RuntimeError(
                f"The table is at batch {last_committed_id}, the stream at {batch_id}: its checkpoint is lost."
            )

    return write_idempotently


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults for settings the user has not set, just long enough for a starting query to copy them."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
