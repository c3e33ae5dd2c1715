"""Size thresholds for choosing between a fast path and a fully distributed plan. They never affect results."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

BROADCAST_LIMIT = "spark.dockscout.broadcastLimitBytes"
ROWS_PER_TASK = "spark.dockscout.rowsPerTask"


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which the lookup side of a join is broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT, str(128 * 1024 * 1024)))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for shuffles that Spark will not resize: as configured, but at least one per core."""
    configured = spark.conf.get(
        "spark.sql.shuffle.partitions", "1" if is_local(spark) else "200"
    )
    return max(int(configured), spark.sparkContext.defaultParallelism)


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a task processes at once, e.g. when numbering rows or merging links."""
    return int(spark.conf.get(ROWS_PER_TASK, "1000000"))


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to keep each within the ``get_rows_per_task`` limit."""
    return max(1, math.ceil(row_count / get_rows_per_task(spark)))
