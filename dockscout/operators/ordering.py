"""Ranking, row numbering and lag operators that do not require a whole key or table to fit in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockscout.operators.frames import materialize_lookup
from dockscout.settings import get_rows_per_task, compute_task_count
from dockscout.storage import materialize

# Rows sampled per task's worth of input when checking whether any group exceeds the rows-per-task limit.
_SAMPLES_PER_TASK = 1000


def top_k_per_group(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    count_col: str,
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` items by count in each group, with a 1-based ``rank_col``. Ties go to the lower item.

    Spark keeps only ``k`` rows per group in each task before the shuffle.
    """
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc(count_col), item_col)
    )
    return counts_df.withColumn(rank_col, rank).where(F.col(rank_col) <= k)


def top_k_overall(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, with a 1-based ``rank_col``. Each task keeps only ``k`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive 0-based row numbers, either globally or per group of the non-null ``within`` keys.

    Rows are range-partitioned into slices of bounded size and numbered within each slice. A key that continues from
    earlier slices is offset by its row count in those slices, which requires at most one offset per slice.
    """
    materialized_df = materialize(df)
    num_slices = compute_task_count(df.sparkSession, materialized_df.count())
    row_number = (
        F.row_number().over(Window.partitionBy("_slice", *within).orderBy(*order_by))
        - 1
    ).cast("bigint")
    if num_slices == 1:
        return (
            materialized_df.coalesce(1)
            .withColumn("_slice", F.spark_partition_id())
            .withColumn(name, row_number)
            .drop("_slice")
        )

    sliced_df = _assign_range_slices(
        materialized_df, [*within, *order_by], num_slices, "_slice"
    )
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        sliced_df.groupBy("_slice", *within)
        .agg(F.sum(F.count("*")).over(preceding_window).alias("_shift"))
        .dropna()
    )
    return (
        sliced_df.withColumn(name, row_number)
        .join(materialize_lookup(offsets_df), ["_slice", *within], "left")
        .selectExpr(*df.columns, f"{name} + coalesce(_shift, 0) AS {name}")
    )


def _assign_range_slices(
    df: DataFrame, order_by: Sequence[str], num_slices: int, name: str
) -> DataFrame:
    """Range-partition rows into even slices, materialized because recomputing the shuffle could move the boundaries."""
    return materialize(
        df.repartitionByRange(num_slices, *order_by).withColumn(
            name, F.spark_partition_id()
        )
    )


def assign_time_buckets(
    events: DataFrame, key_col: str, time_col: str, event_id_col: str
) -> DataFrame:
    """Deduplicate events and add a ``period`` that is non-decreasing per key when ordered by time and event ID.

    The events of each key and period fit in one task. Periods are days unless some key has too many events in one
    day, in which case they are range partitions of the sorted events, at the cost of an extra shuffle.
    """
    rows_per_task = get_rows_per_task(events.sparkSession)
    sample_interval = max(1, rows_per_task // _SAMPLES_PER_TASK)
    daily_df = events.withColumn("period", F.to_date(time_col))
    sample_counts = (
        daily_df.where(F.xxhash64(event_id_col) % sample_interval == 0)
        .groupBy(key_col, "period")
        .count()
    )
    max_group_size, total_rows = sample_counts.selectExpr(
        f"max(count) * {sample_interval}", f"sum(count) * {sample_interval}"
    ).first()
    if not total_rows or max_group_size <= rows_per_task:
        return daily_df.distinct()
    return _assign_range_slices(
        events.distinct(),
        [key_col, time_col, event_id_col],
        compute_task_count(events.sparkSession, total_rows),
        "period",
    )


def with_previous_value(
    events: DataFrame,
    key_col: str,
    time_col: str,
    event_id_col: str,
    value: str,
    name: str,
) -> DataFrame:
    """Deduplicate events and add the ``value`` of the previous event with the same key, or null for the first event.

    The lag is computed within each period. Only the first and last event of each period go through the per-key window.
    """
    period_window_sql = (
        f"OVER (PARTITION BY {key_col}, period ORDER BY {time_col}, {event_id_col})"
    )
    flagged_df = assign_time_buckets(
        events, key_col, time_col, event_id_col
    ).selectExpr(
        "* EXCEPT (period)",
        f"lag({value}) {period_window_sql} AS {name}",
        f"lag({time_col}) {period_window_sql} IS NULL AS _opens",
        f"lead({time_col}) {period_window_sql} IS NULL AS _closes",
    )
    cross_period_lag = F.lag(value).over(
        Window.partitionBy(key_col).orderBy(time_col, event_id_col)
    )
    period_starts_df = (
        flagged_df.where("_opens OR _closes")
        .withColumn(name, cross_period_lag)
        .where("_opens")
    )
    return (
        flagged_df.where("NOT _opens")
        .unionByName(period_starts_df)
        .drop("_opens", "_closes")
    )


def exact_medians(df: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """Return each group's row count ``n``, ``lower_median`` and ``upper_median``. The medians are equal for odd ``n``.

    Values are pre-aggregated into counts before the shuffle, so a group's cost depends only on its distinct values.
    """
    partition_sql = f"PARTITION BY {', '.join(group_cols)}"
    histogram = df.groupBy(*group_cols, value).agg(F.count("*").alias("times"))
    cumulative_df = histogram.selectExpr(
        "*",
        f"sum(times) OVER ({partition_sql} ORDER BY {value}) AS so_far",
        f"sum(times) OVER ({partition_sql}) AS n",
    )
    return cumulative_df.groupBy(*group_cols, "n").agg(
        F.expr(f"min({value}) FILTER (WHERE 2 * so_far >= n) AS lower_median"),
        F.expr(f"min({value}) FILTER (WHERE 2 * so_far > n) AS upper_median"),
    )


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    row_id_col: str,
    sample_interval: int,
    seed: int = 0,
) -> DataFrame:
    """Sample ``1 / sample_interval`` of each stratum, rounded up, and add ``stratum_rows`` and ``drawn_rows``.

    Selects the rows with the lowest hashes of the unique ``row_id_col``, so the sample is deterministic. A histogram
    of the hashes locates the bucket where each stratum reaches its sample size, so only that bucket needs sorting.
    """
    hashed_df = materialize(
        df.withColumns(
            {"_stratum": F.struct(*strata), "_lot": F.xxhash64(row_id_col, F.lit(seed))}
        )
    ).withColumn("_bucket", F.shiftright("_lot", 50))
    cutoffs_df = (
        hashed_df.groupBy("_stratum", "_bucket")
        .agg(F.count("*").alias("size"))
        .selectExpr(
            "*",
            "sum(size) OVER (PARTITION BY _stratum ORDER BY _bucket) - size AS before",
            "sum(size) OVER (PARTITION BY _stratum) AS stratum_rows",
        )
        .selectExpr(
            "*",
            f"(stratum_rows + {sample_interval - 1}) DIV {sample_interval} AS drawn_rows",
        )
        .where("before < drawn_rows AND drawn_rows <= before + size")
        .selectExpr(
            "_stratum",
            "stratum_rows",
            "drawn_rows",
            "_bucket AS _cutoff",
            "drawn_rows - before AS _quota",
        )
    )
    joined_df = hashed_df.join(materialize_lookup(cutoffs_df), "_stratum")
    output_cols = [*df.columns, "stratum_rows", "drawn_rows"]
    cutoff_sample_df = (
        joined_df.where("_bucket = _cutoff")
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY _stratum ORDER BY _lot, {row_id_col}) AS _place",
        )
        .where("_place <= _quota")
    )
    return (
        joined_df.where("_bucket < _cutoff")
        .select(*output_cols)
        .unionByName(cutoff_sample_df.select(*output_cols))
    )
