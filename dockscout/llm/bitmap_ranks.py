"""Rank rows by id within each group, using compressed bitmaps instead of a sort.

Tasks set one bit per id, and their bitmaps are merged word by word. Only non-zero words are kept, in containers of
65,536 ids, as in Roaring bitmaps (Chambi et al., 2016). Each container's rank directory stores the number of bits set
before each word, and higher-level directories do the same for containers. A rank is then a directory entry plus one
popcount. No aggregation collects more than 1,024 entries, regardless of group size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockscout.operators.ordering import with_row_numbers
from dockscout.storage import materialize_as_parquet

_WORD_BITS = 6
_DIRECTORY_BITS = 10


def rank_ids(df: DataFrame, group_col: str, id_col: str, tie_break: str) -> DataFrame:
    """Add each row's gapless, zero-based ``position`` by the integer ``id_col``, and its group's row count as ``width``.

    ``group_col`` must not be null. Null ids sort first. A bitmap cannot distinguish duplicate ids, so only rows in a
    word with duplicates fall back to a sort, using ``tie_break`` as the tiebreaker; they are flagged as ``tied``.
    ``df`` is scanned several times and should be materialized.
    """
    word_idx = F.shiftright(F.col(id_col).cast("bigint"), _WORD_BITS)
    min_word, max_word = df.agg(
        F.coalesce(F.min(word_idx), F.lit(0)), F.coalesce(F.max(word_idx), F.lit(0))
    ).first()
    # Rebase word indices to start at 1, which keeps the directories shallow and reserves word 0 for null ids.
    indexed_df = df.withColumns(
        {
            "block": F.coalesce(word_idx - min_word + 1, F.lit(0)),
            "bit": F.coalesce(F.pmod(id_col, F.lit(1 << _WORD_BITS)), F.lit(0)).cast(
                "int"
            ),
        }
    )
    bits = F.bit_or(F.expr("shiftleft(1L, bit)"))
    words_df = indexed_df.groupBy(group_col, "block").agg(
        bits.alias("bits"), (F.count("*") - F.bit_count(bits)).alias("repeats")
    )
    words_df = materialize_as_parquet(words_df, "id-bitmaps")

    num_levels = math.ceil((max_word - min_word + 1).bit_length() / _DIRECTORY_BITS)
    directory_df = _add_block_offsets(
        words_df.withColumn("held", F.bit_count("bits") + F.col("repeats")),
        group_col,
        num_levels,
    )
    joined_df = indexed_df.join(directory_df, [group_col, "block"]).withColumn(
        "tied", F.col("repeats") > 0
    )
    ranked_df = joined_df.where("NOT tied").withColumn(
        "in_word", F.expr("bit_count(bits & ~shiftleft(-1L, bit))")
    )
    if not words_df.where("repeats > 0").isEmpty():
        ties_df = joined_df.where("tied").withColumn(
            "copy", F.monotonically_increasing_id()
        )
        ties_df = with_row_numbers(
            ties_df, [id_col, tie_break, "copy"], "in_word", within=[group_col, "block"]
        )
        ranked_df = ranked_df.unionByName(ties_df.drop("copy"))
    return ranked_df.selectExpr(
        *df.columns, "before + in_word AS position", "width", "tied"
    )


def _add_block_offsets(
    blocks_df: DataFrame, group_col: str, num_levels: int
) -> DataFrame:
    """Given block row counts in ``held``, add each block's offset in its group (``before``) and the group total (``width``)."""
    entry = F.struct(
        "block",
        *(name for name in blocks_df.columns if name not in (group_col, "block")),
    )
    directories_df = blocks_df.groupBy(
        group_col, F.shiftright("block", _DIRECTORY_BITS).alias("parent")
    ).agg(
        F.sort_array(F.collect_list(entry)).alias("entries"),
        F.sum("held").alias("total"),
    )
    if num_levels == 1:
        directories_df = directories_df.selectExpr(
            "*", "0L AS before", "total AS width"
        )
    else:
        parents_df = _add_block_offsets(
            directories_df.selectExpr(group_col, "parent AS block", "total AS held"),
            group_col,
            num_levels - 1,
        )
        directories_df = directories_df.join(
            parents_df.selectExpr(group_col, "block AS parent", "before", "width"),
            [group_col, "parent"],
        )
    prefix_sums_expr = "aggregate(entries.held, array(before), (sums, held) -> sums || array(element_at(sums, -1) + held))"
    explode_expr = f"inline(zip_with(entries, slice({prefix_sums_expr}, 1, size(entries)), (entry, before) -> (entry, before)))"
    return directories_df.selectExpr(group_col, "width", explode_expr).select(
        group_col, "entry.*", "before", "width"
    )
