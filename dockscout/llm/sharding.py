"""Size-balanced sharding by sample-based range partitioning.

Records are ordered by a hashed key. Quantiles of a size-weighted key sample split the key space into ranges much
smaller than a shard. Range sizes are then computed exactly, and oversized ranges are resampled and split again. Shards
are built from consecutive ranges using the exact sizes, so sampling error does not affect the balance guarantee.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockscout.llm.text import byte_count
from dockscout.operators.frames import materialize_lookup
from dockscout.operators.ordering import with_row_numbers
from dockscout.storage import materialize_as_parquet

RECORD_OVERHEAD_BYTES = 8
_SAMPLES_PER_RANGE = 8

# A key concatenates three hex numbers: the text hash, the id hash, and a tiebreaker for duplicate rows.
_HASH_HEX_DIGITS = 16
_KEY_HEX_DIGITS = 48
_MAX_KEY_SENTINEL = "~"


def record_size() -> Column:
    """Return a document's size in bytes: the UTF-8 length of ``text`` (0 if null) plus a fixed overhead for the id."""
    return byte_count(F.col("text")) + RECORD_OVERHEAD_BYTES


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    columns: Sequence[Column | str] = ("*",),
    tolerance: float = 0.02,
) -> DataFrame:
    """Return ``columns`` for every row, plus a zero-based ``shard`` and a contiguous zero-based ``slot`` within it.

    A shard's size in bytes differs from the mean by at most ``tolerance`` times the mean, or by the largest record if
    that is greater. Identical texts are adjacent, and share a shard unless their total size exceeds that bound. Null
    and empty texts, null ids and duplicate rows are assigned like any other row. Existing ``shard`` and ``slot``
    columns are overwritten. Some shards are empty if there are too few records, and all are if the input is empty. The
    result does not depend on input order or partitioning.

    Only ``columns`` are materialized and shuffled. The number of samples and ranges collected to the driver is a few
    dozen times ``num_shards / tolerance``, regardless of input size.
    """
    if num_shards < 1 or tolerance <= 0:
        raise ValueError(
            f"shards and tolerance must be positive, not {num_shards} and {tolerance}"
        )
    key = F.concat(
        _to_padded_hex(F.xxhash64("text")), _to_padded_hex(F.xxhash64("doc_id"))
    )
    keyed_df = documents.select(
        F.struct(*columns).alias("record"),
        record_size().alias("size"),
        key.alias("key"),
    )
    keyed_df = _add_key_tiebreaker(materialize_as_parquet(keyed_df, "shard-keys"))

    boundaries, range_stats = _fit_range_boundaries(keyed_df, num_shards / tolerance)
    shard_lookup_df = documents.sparkSession.createDataFrame(
        _assign_ranges_to_shards(range_stats, num_shards)
    )
    range_offset = F.row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    ranged_df = (
        _assign_ranges(keyed_df, boundaries)
        .repartitionByRange("range")
        .withColumn("place", range_offset)
    )
    record = (
        F.col("record")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("first_slot") + F.col("place"))
    )
    return (
        ranged_df.join(materialize_lookup(shard_lookup_df), "range")
        .select(record.alias("record"))
        .select("record.*")
    )


def write_shards(
    documents: DataFrame, num_shards: int, path: str, tolerance: float = 0.02
) -> None:
    """Write all rows, with their ``slot``, as Parquet to ``path/shard=N``. ``path`` must not already exist."""
    assign_shards(documents, num_shards, tolerance=tolerance).sortWithinPartitions(
        "shard", "slot"
    ).write.parquet(path, partitionBy="shard")


def _to_padded_hex(value: Column) -> Column:
    return F.lpad(F.hex(value), _HASH_HEX_DIGITS, "0")


def _add_key_tiebreaker(keyed_df: DataFrame) -> DataFrame:
    """Append a sequence number that makes each key unique.

    Only rows with the same text and id are shuffled. They are numbered in order of a hash of their columns.
    """
    duplicate_keys = materialize_lookup(
        keyed_df.groupBy("key").count().where("count > 1").select("key")
    )
    numbered_df = keyed_df.withColumn("serial", F.lit(0))
    if not duplicate_keys.isEmpty():
        ties_df = keyed_df.join(duplicate_keys, "key", "left_semi").withColumn(
            "content", F.xxhash64(F.to_json("record"))
        )
        ties_df = ties_df.withColumn("copy", F.monotonically_increasing_id())
        ties_df = with_row_numbers(
            ties_df, ["content", "copy"], "serial", within=["key"]
        )
        ties_df = materialize_as_parquet(
            ties_df.select(*numbered_df.columns), "shard-ties"
        )
        numbered_df = numbered_df.join(duplicate_keys, "key", "left_anti").unionByName(
            ties_df
        )
    return numbered_df.select(
        "record", "size", F.concat("key", _to_padded_hex(F.col("serial"))).alias("key")
    )


def _fit_range_boundaries(
    keyed_df: DataFrame, min_ranges: float
) -> tuple[np.ndarray, pd.DataFrame]:
    """Return sorted boundaries that leave no range oversized, and the exact ``bytes`` and ``records`` per ``range``."""
    boundaries = np.array([], dtype=str)
    for attempt in count():
        ranged_df = _assign_ranges(keyed_df, boundaries)
        stats = _collect_range_stats(ranged_df)
        max_bytes = stats["bytes"].sum() / min_ranges
        is_oversized = stats["bytes"] > np.where(
            stats["one_text"], max(max_bytes, stats["largest"].max()), max_bytes
        )
        if not is_oversized.any():
            return boundaries, stats
        stats = stats[is_oversized].set_index("range")
        sample = _sample_keys_by_size(
            ranged_df, stats.index, max_bytes / 2 / _SAMPLES_PER_RANGE, attempt
        )
        splits = [
            _quantile_boundaries(keys, stats.loc[range_id], max_bytes / 2)
            for range_id, keys in sample.groupby("range")
        ]
        boundaries = np.unique(np.concatenate([boundaries, *splits]))


def _assign_ranges(keyed_df: DataFrame, boundaries: np.ndarray) -> DataFrame:
    if not len(boundaries):
        return keyed_df.withColumn("range", F.lit(0).cast("bigint"))
    encoded_boundaries = boundaries.astype(bytes)

    @F.arrow_udf("bigint")
    def find_range_id(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                encoded_boundaries,
                np.array(keys, dtype=f"S{_KEY_HEX_DIGITS}"),
                side="right",
            )
        )

    return keyed_df.withColumn("range", find_range_id("key"))


def _collect_range_stats(ranged_df: DataFrame) -> pd.DataFrame:
    text_hash = F.conv(F.left("key", F.lit(_HASH_HEX_DIGITS)), 16, -10).cast("bigint")
    stats_df = ranged_df.groupBy("range").agg(
        F.sum("size").alias("bytes"),
        F.count("*").alias("records"),
        F.max("size").alias("largest"),
        (F.min(text_hash) == F.max(text_hash)).alias("one_text"),
    )
    return stats_df.toArrow().sort_by("range").to_pandas()


def _sample_keys_by_size(
    ranged_df: DataFrame, range_ids: pd.Index, bytes_per_key: float, seed: int
) -> pd.DataFrame:
    """Sample keys from the given ranges with probability proportional to record size.

    ``weight`` is the number of bytes that each sampled key represents.
    """
    uniform_draw = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 53)) / (1 << 53)
    weight = F.greatest("size", F.lit(float(bytes_per_key)))
    sampled_df = ranged_df.where(uniform_draw * weight < F.col("size")).select(
        "range", "key", weight.alias("weight")
    )
    sample = sampled_df.toArrow().sort_by("key").to_pandas()
    return sample[sample["range"].isin(range_ids)]


def _quantile_boundaries(
    sample: pd.DataFrame, range_stats: pd.Series, target_bytes: float
) -> np.ndarray:
    """Return boundaries that split one range. They fall between distinct texts, unless the range has only one text.

    Splitting both before and after each quantile isolates large records and skewed texts in their own ranges.
    """
    cumulative_bytes = sample["weight"].to_numpy().cumsum()
    quantiles = np.linspace(
        0, cumulative_bytes[-1], int(np.ceil(range_stats["bytes"] / target_bytes)) + 1
    )[1:-1]
    prefix_length = _KEY_HEX_DIGITS if range_stats["one_text"] else _HASH_HEX_DIGITS
    boundaries = (
        sample["key"]
        .to_numpy()[np.unique(np.searchsorted(cumulative_bytes, quantiles))]
        .astype(f"U{prefix_length}")
    )
    return np.concatenate([boundaries, np.strings.add(boundaries, _MAX_KEY_SENTINEL)])


def _assign_ranges_to_shards(range_stats: pd.DataFrame, num_shards: int) -> pa.Table:
    """Assign each range to the shard containing its byte midpoint, and compute its first slot in that shard."""
    midpoint = (range_stats["bytes"].cumsum() - range_stats["bytes"] / 2) / range_stats[
        "bytes"
    ].sum()
    shard = (midpoint * num_shards).astype(np.int32).clip(upper=num_shards - 1)
    first_slot = range_stats["records"].groupby(shard).cumsum() - range_stats["records"]
    return pa.table(
        {"range": range_stats["range"], "shard": shard, "first_slot": first_slot}
    )
