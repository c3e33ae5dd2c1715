"""Tables partitioned by ``file_month``, with support for reloading individual months."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from dockscout.sinks.outputs import overwrite_output
from dockscout.storage import Folder


def overwrite_month_partitions(
    df: DataFrame, folder: str, months: Iterable[str], file_format: str = "parquet"
) -> None:
    """Overwrite the given month partitions with ``df``, leaving all other months unchanged.

    Dynamic partition overwrite stages the files and swaps in whole partitions, so an interruption leaves no month
    partially written. It skips months with no rows, so those are truncated explicitly; otherwise, reloading a
    corrected file would leave its stale rejected rows behind.
    """
    table = Folder(df.sparkSession, folder)
    old_files = {month: table.names(f"file_month={month}/part-*") for month in months}
    writer = (
        df.write.format(file_format)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy("file_month").save(folder)

    empty_df = df.drop("file_month").limit(0)
    for month, files in old_files.items():
        if files and files == table.names(f"file_month={month}/part-*"):
            overwrite_output(empty_df, f"{table.path}/file_month={month}", file_format)


def list_month_partitions(table: Folder) -> set[str]:
    """Return the months that have a partition directory in the table."""
    return {name.removeprefix("file_month=") for name in table.names("file_month=*")}
