"""Count the documents each filter removes under every filter ordering, in a single scan of the corpus.

Documents are aggregated by a bitmask of the filters they fail. An ordering removes a mask at step ``k`` if and only if
it starts with ``k - 1`` filters the mask passes followed by one it fails. Orderings that share a prefix form an
interval of lexicographic ranks, computed from the prefix's Lehmer code. Each mask's counts therefore go into a
difference array (added at interval starts, subtracted at interval ends), and a cumulative sum over the ranks gives the
removal count for every ordering and step.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockscout.operators.frames import with_columns_evaluated_once
from dockscout.storage import materialize_as_parquet

# Filters in ``flag_documents``: too short, repetitive, too much uppercase, contains symbols, and exact duplicate.
STANDARD_FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_UPPERCASE_PERCENT = 3
SYMBOL_PATTERN = "[#$%&*|]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bounds the size of the only broadcast table: seven filters give 5,040 orderings and about 74,000 interval endpoints.
MAX_FILTERS = 7


def flag_documents(documents: DataFrame, group_col: str = "lang") -> DataFrame:
    """Return ``doc_id``, ``group_col`` as ``part``, and flags A to E that are true where a row fails that filter.

    Filters apply to the full text. A null text or group is treated as an empty string. All rows with the lowest id for
    a given text pass E, and a row with a null id neither fails E nor causes another row to fail it. Duplicate rows are
    preserved, and other columns are ignored.
    """
    text = F.col("text")
    texts = documents.select(
        "doc_id",
        *(
            F.coalesce(F.col(name).cast("string"), F.lit(""))
            for name in (group_col, "text")
        ),
    ).toDF("doc_id", "part", "text")
    n_words, n_distinct = (
        F.size(words).cast("bigint") for words in ("words", F.array_distinct("words"))
    )
    n_uppercase = F.regexp_count(text, F.lit("[A-Z]")).cast("bigint")
    flagged = with_columns_evaluated_once(
        texts, words=F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    ).select(
        "doc_id",
        "part",
        F.unhex(F.sha2(text, 256)).alias("digest"),
        (n_words < MIN_WORDS).alias("A"),
        (100 * n_distinct < MIN_DISTINCT_PERCENT * n_words).alias("B"),
        (
            100 * n_uppercase > MAX_UPPERCASE_PERCENT * F.length(text).cast("bigint")
        ).alias("C"),
        text.rlike(SYMBOL_PATTERN).alias("D"),
    )
    flagged = materialize_as_parquet(flagged, "filter-flags")
    # Include doc_id in the join key to avoid skew: duplicates of one text are then spread across all tasks.
    originals = flagged.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.lit(True).alias("is_original")
    )
    return flagged.join(originals, ["digest", "doc_id"], "left").selectExpr(
        "* EXCEPT (digest, is_original)",
        "doc_id IS NOT NULL AND is_original IS NULL AS E",
    )


def audit_standard_filters(
    documents: DataFrame, labels: DataFrame, group_col: str = "lang"
) -> DataFrame:
    """Run ``audit_filters`` on the five filters of ``flag_documents``, adding ``good_lost`` and ``toxic_lost`` counts.

    A document is good if any of its rows in ``labels`` has ``quality = 1``, and toxic if any has ``toxic = 1``.
    Unlabelled documents are neither.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.expr("any(quality = 1) AS good"), F.expr("any(toxic = 1) AS toxic")
    )
    flagged = flag_documents(documents, group_col).join(
        doc_labels.where("good OR toxic"), "doc_id", "left"
    )
    return audit_filters(
        flagged,
        STANDARD_FILTERS,
        losses={"good_lost": F.col("good"), "toxic_lost": F.col("toxic")},
    )


def audit_filters(
    flagged: DataFrame,
    filters: Sequence[str],
    group_col: str = "part",
    losses: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return removal statistics for every ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

    ``filters`` names boolean columns that are true where a row fails; null counts as a pass. Rows are grouped by
    ``group_col``, which is returned as ``part``. Null is a group of its own, and empty input produces no rows.

    The other output columns are:

    - ``filter_order``: the filter names in order, comma-separated unless all are single characters.
    - ``filter``: the filter applied at this step.
    - ``kept``: rows remaining after this step.
    - ``removed``: rows removed at this step.
    - ``redundant``: rows that fail this filter but were removed at an earlier step.
    - ``unique_fails``: rows that fail only this filter.
    - ``shapley``: the filter's removals summed over all orderings, i.e. its Shapley value times the ordering count.
    - One column per entry in ``losses``: removed rows that satisfy its condition.
    """
    if not 1 <= len(filters) == len(set(filters)) <= MAX_FILTERS:
        raise ValueError(
            f"An audit takes 1 to {MAX_FILTERS} different filters, not {list(filters)}"
        )
    n_filters = len(filters)
    metrics = {"removed": F.lit(True), **(losses or {})}
    mask = sum(
        F.when(F.col(name), 1 << bit).otherwise(0) for bit, name in enumerate(filters)
    )
    mask_counts = flagged.groupBy(
        F.col(group_col).alias("part"), mask.alias("mask")
    ).agg(*(F.count_if(condition).alias(name) for name, condition in metrics.items()))
    mask_counts = materialize_as_parquet(mask_counts, "filter-masks")

    totals = mask_counts.groupBy("part").agg(
        F.sum("removed").alias("total"),
        F.array(
            *(F.expr(f"sum(removed * getbit(mask, {bit}))") for bit in range(n_filters))
        ).alias("fails"),
        F.array(
            *(
                F.expr(f"sum(if(mask = {1 << bit}, removed, 0))")
                for bit in range(n_filters)
            )
        ).alias("fails_alone"),
    )
    grid = totals.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n_filters))))
    grid = grid.select(
        "*", F.posexplode(_all_permutations(n_filters)).alias("rank", "order")
    ).withColumn("key", _null_safe_join_key())
    deltas = _build_difference_arrays(mask_counts, n_filters, list(metrics)).select(
        _null_safe_join_key().alias("key"), *metrics
    )
    rank_window = Window.partitionBy("part", "step").orderBy("rank")
    steps = grid.join(deltas, "key", "left").withColumns(
        {
            "bit": F.expr("order[step - 1]"),
            **{
                name: F.sum(F.nvl(name, F.lit(0))).over(rank_window) for name in metrics
            },
        }
    )

    filter_names = F.lit(list(filters))
    separator = "" if all(len(name) == 1 for name in filters) else ","
    return steps.select(
        "part",
        F.array_join(
            F.transform("order", lambda bit: filter_names[bit]), separator
        ).alias("filter_order"),
        "step",
        F.expr(
            "total - sum(removed) OVER (PARTITION BY part, rank ORDER BY step) AS kept"
        ),
        "removed",
        F.expr("fails[bit] - removed AS redundant"),
        F.expr("fails_alone[bit] AS unique_fails"),
        *(losses or ()),
        F.expr("sum(removed) OVER (PARTITION BY part, bit) AS shapley"),
        filter_names[F.col("bit")].alias("filter"),
    )


def lehmer_rank(prefix: Sequence[int], size: int) -> int:
    """Return the lexicographic rank of the first permutation of ``range(size)`` that starts with ``prefix``."""
    digits = (
        item - sum(earlier < item for earlier in prefix[:i])
        for i, item in enumerate(prefix)
    )
    return sum(digit * factorial(size - 1 - i) for i, digit in enumerate(digits))


def removal_intervals(mask: int, n_filters: int) -> Iterator[tuple[int, int, int]]:
    """Yield each ``(step, start, stop)`` where the orderings ranked ``[start, stop)`` remove ``mask`` at ``step``."""
    failed = [bit for bit in range(n_filters) if mask >> bit & 1]
    passed = [bit for bit in range(n_filters) if bit not in failed]
    for step in range(1, len(passed) + 2):
        for passed_prefix in permutations(passed, step - 1):
            for failed_bit in failed:
                start = lehmer_rank((*passed_prefix, failed_bit), n_filters)
                yield step, start, start + factorial(n_filters - step)


def _build_difference_arrays(
    mask_counts: DataFrame, n_filters: int, metrics: Sequence[str]
) -> DataFrame:
    """Return the change in each metric from the previous ``rank``, per ``part`` and ``step``."""
    endpoints = [
        {"mask": mask, "step": step, "rank": rank, "sign": sign}
        for mask in range(1 << n_filters)
        for step, start, stop in removal_intervals(mask, n_filters)
        for rank, sign in ((start, 1), (stop, -1))
    ]
    joined = mask_counts.join(
        F.broadcast(
            mask_counts.sparkSession.createDataFrame(pa.Table.from_pylist(endpoints))
        ),
        "mask",
    )
    deltas = [F.sum(F.col("sign") * F.col(name)).alias(name) for name in metrics]
    return joined.groupBy("part", "step", "rank").agg(*deltas)


def _all_permutations(size: int) -> Column:
    array_exprs = (
        f"array({', '.join(map(str, order))})" for order in permutations(range(size))
    )
    return F.expr(f"array({', '.join(array_exprs)})")


def _null_safe_join_key() -> Column:
    """Wrap the join columns in a struct so that rows with a null ``part`` still match."""
    return F.expr("struct(part, bigint(step) AS step, bigint(rank) AS rank)")
