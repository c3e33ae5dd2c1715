"""Hamming distance similarity join on 64-bit fingerprints, using the pigeonring principle (Qin and Xiao, 2018).

Split the bits into a ring of ``m`` segments. If two fingerprints differ in at most ``d`` bits, there is a start segment
from which every chain of ``l`` consecutive segments differs in at most ``l * d / m`` bits. This prunes in two stages:

- Candidate generation: within the first few segments of a chain, one of a few segment subsets must match exactly.
  Those subsets are the blocking keys that Spark groups by. The chain length scales with the number of fingerprints.
- Filtering: candidate pairs must stay within the distance budgets of longer chains before all 64 bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockscout.kernels.arrays import flatten_lists
from dockscout.kernels.graphs import connected_components
from dockscout.llm.batches import split_by_size, prefix_sums
from dockscout.operators.frames import materialize_lookup
from dockscout.operators.graphs import find_component_representatives

FINGERPRINT_BITS = 64
BLOCK_SIZE = 1024
_MEMBER_BATCH_SIZE = 1 << 16
_BUCKET_KEYS = ["start", "bucket"]


@dataclass(frozen=True)
class Ring:
    """A ring of ``2 * max_distance + 1`` segments. A chain's distance budget grows by one bit every two segments."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < FINGERPRINT_BITS // 2:
            raise ValueError(
                f"max_distance must lie between 0 and {FINGERPRINT_BITS // 2 - 1}, not {self.max_distance}"
            )

    @property
    def segments(self) -> int:
        return 2 * self.max_distance + 1

    def budget(self, length: int) -> int:
        """Return the maximum Hamming distance allowed for a chain of ``length`` segments."""
        return length * self.max_distance // self.segments

    def mask(self, start: int, offsets: Iterable[int]) -> int:
        """Return the bitmask covering the segments at the given offsets from ``start``."""
        segment_ids = {(start + offset) % self.segments for offset in offsets}
        return sum(
            1 << bit
            for bit in range(FINGERPRINT_BITS)
            if bit * self.segments // FINGERPRINT_BITS in segment_ids
        )

    def probes(self, length: int) -> list[tuple[int, int]]:
        """Return ``(start, mask)`` probes. Any in-budget chain of ``length`` matches under a mask for its start."""
        matching_subsets = [
            set(range(length)) - set(mismatches)
            for mismatches in combinations(range(length), self.budget(length))
            if all(
                num_previous < self.budget(offset + 1)
                for num_previous, offset in enumerate(mismatches)
            )
        ]
        return [
            (start, self.mask(start, offsets))
            for start in range(self.segments)
            for offsets in matching_subsets
        ]

    def key_chain_length(self, num_fingerprints: int, bucket_size: float) -> int:
        """Return the shortest chain length that splits random fingerprints into buckets of about ``bucket_size``."""
        for length in range(1, self.segments):
            if num_fingerprints <= bucket_size * 2 ** (
                (length - self.budget(length)) * FINGERPRINT_BITS / self.segments
            ):
                return length
        return self.segments

    def chain_filters(self) -> list[tuple[np.ndarray, int]]:
        """Return ``(masks, budget)`` for ``0 < budget < max_distance``, masking its longest chain from each start."""
        return [
            (
                np.array(
                    [self.mask(start, range(length)) for start in range(self.segments)],
                    np.uint64,
                ),
                budget,
            )
            for length in range(1, self.segments)
            if 0 < (budget := self.budget(length)) < self.budget(length + 1)
        ]


def find_spanning_links(
    fingerprints_df: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges (``source``, ``target``) with the same connected components as all pairs within ``max_distance``.

    ``fingerprints_df`` must be materialized and have distinct ``fingerprint`` values. Each task returns a spanning
    forest of the pairs it finds, so the edge count of a dense cluster grows linearly rather than quadratically.

    Dense clusters cause skewed buckets, which are salted into blocks of about ``block_size``. A first pass within each
    block connects most of the cluster. That core is then compared only with the rest of its bucket, never with itself.
    """
    ring = Ring(max_distance)
    probes = ring.probes(ring.key_chain_length(fingerprints_df.count(), block_size / 8))
    probes_sql = ", ".join(
        f"struct({start} AS start, {_to_signed_int64(mask)}L AS mask)"
        for start, mask in probes
    )
    bucketed_df = fingerprints_df.selectExpr(
        "fingerprint", f"inline(array({probes_sql}))"
    ).selectExpr("fingerprint", "start", "xxhash64(mask, fingerprint & mask) AS bucket")
    skewed_keys_df = materialize_lookup(
        bucketed_df.groupBy(*_BUCKET_KEYS).count().where(F.col("count") > block_size)
    )
    unskewed_df = bucketed_df.join(
        skewed_keys_df, _BUCKET_KEYS, "left_anti"
    ).selectExpr("*", "0L AS block", "0L AS other")
    if skewed_keys_df.isEmpty():
        return _link_blocks(unskewed_df, ring)

    skewed_df = bucketed_df.join(skewed_keys_df, _BUCKET_KEYS)
    salted_df = skewed_df.selectExpr(
        "*", f"pmod(xxhash64(fingerprint, bucket), ceil(count / {block_size})) AS block"
    )
    components_df = find_component_representatives(
        _link_blocks(salted_df.withColumn("other", F.col("block")), ring)
    )
    split_df = _split_skewed_buckets(skewed_df, components_df, block_size).select(
        *unskewed_df.columns
    )
    return _link_blocks(unskewed_df.union(split_df), ring).union(
        components_df.select("node", "leader")
    )


def _split_skewed_buckets(
    skewed_df: DataFrame, components_df: DataFrame, block_size: int
) -> DataFrame:
    """Assign each row of a skewed bucket to a ``block`` and replicate it for every ``other`` block to compare with.

    A bucket's core is its largest known component. Non-core rows fill the first blocks and core rows fill the rest.
    """
    joined_df = skewed_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    joined_df = joined_df.withColumn("leader", F.coalesce("leader", "fingerprint"))
    cores_df = (
        joined_df.groupBy(*_BUCKET_KEYS, "leader")
        .agg(F.count("*").alias("size"))
        .groupBy(*_BUCKET_KEYS)
        .agg(
            F.expr("max_by(leader, struct(size, leader)) AS core"),
            F.expr(f"ceil(max(size) / {block_size}) AS core_blocks"),
            F.expr(f"ceil((sum(size) - max(size)) / {block_size}) AS loose_blocks"),
        )
    )
    salt = "xxhash64(fingerprint)"
    return joined_df.join(
        materialize_lookup(cores_df.where("loose_blocks > 0")), _BUCKET_KEYS
    ).selectExpr(
        "*",
        f"if(leader = core, loose_blocks + pmod({salt}, core_blocks), pmod({salt}, loose_blocks)) AS block",
        "explode(sequence(0, loose_blocks + if(leader = core, 0, core_blocks) - 1)) AS other",
    )


def _link_blocks(blocks_df: DataFrame, ring: Ring) -> DataFrame:
    """Group rows into tiles (one block or a pair of blocks) and return edges between similar fingerprints in each.

    Each tile holds its fingerprints in ``members``. In a two-block tile, the first ``n_left`` are from the lower block.
    """
    return (
        blocks_df.selectExpr(
            "*", "least(block, other) AS low", "greatest(block, other) AS high"
        )
        .groupBy(*_BUCKET_KEYS, "low", "high")
        .agg(
            F.expr(
                "collect_list(fingerprint) FILTER (WHERE block < high) AS lower_block"
            ),
            F.expr(
                "collect_list(fingerprint) FILTER (WHERE block = high) AS higher_block"
            ),
        )
        .withColumn("members", F.concat("lower_block", "higher_block"))
        .selectExpr(
            "start", "members", "if(low < high, size(lower_block), NULL) AS n_left"
        )
        .where("size(members) > 1")
        .mapInArrow(partial(_link_tiles, ring=ring), "source bigint, target bigint")
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], ring: Ring
) -> Iterator[pa.RecordBatch]:
    filters = ring.chain_filters()
    for batch in batches:
        offset = 0
        for members in split_by_size(batch["members"], _MEMBER_BATCH_SIZE):
            tiles = batch.slice(offset, len(members))
            offset += len(members)
            yield _build_spanning_forest(
                members.flatten().to_numpy(),
                _find_close_pairs(tiles, filters, ring.max_distance),
            )


def _find_close_pairs(
    tiles: pa.RecordBatch, filters: list[tuple[np.ndarray, int]], max_distance: int
) -> Iterator[np.ndarray]:
    """Yield index pairs within ``max_distance``. Each vectorized step compares every member with its next candidate."""
    tile_ids, members = flatten_lists(tiles["members"])
    fingerprints = members.to_numpy().view(np.uint64)
    chain_starts = tiles["start"].to_numpy()[tile_ids]
    offsets = prefix_sums(tiles["members"].value_lengths().to_numpy())
    n_left = tiles["n_left"].fill_null(-1).to_numpy()[tile_ids]
    left = np.arange(len(fingerprints))
    stop = offsets[tile_ids + 1]
    higher_block_start = offsets[tile_ids] + n_left
    right = np.select(
        [n_left < 0, left < higher_block_start], [left + 1, higher_block_start], stop
    )

    while (is_active := right < stop).any():
        left = left[is_active]
        right = right[is_active]
        stop = stop[is_active]
        pairs = np.stack([left, right])
        diff_bits = fingerprints[left] ^ fingerprints[right]
        for chain_masks, budget in filters:
            within_budget = (
                np.bitwise_count(diff_bits & chain_masks[chain_starts[pairs[0]]])
                <= budget
            )
            pairs = pairs[:, within_budget]
            diff_bits = diff_bits[within_budget]
        yield pairs[:, np.bitwise_count(diff_bits) <= max_distance]
        right = right + 1


def _build_spanning_forest(
    members: np.ndarray, pair_batches: Iterator[np.ndarray]
) -> pa.RecordBatch:
    """Link each fingerprint to the smallest in its connected component, merging incrementally to bound memory use."""
    fingerprints, node_ids = np.unique(members, return_inverse=True)
    roots = np.arange(len(fingerprints))
    pending_edges = np.empty((2, 0), np.int64)
    for pairs in pair_batches:
        pair_roots = roots[node_ids[pairs]]
        if (roots_differ := pair_roots[0] != pair_roots[1]).any():
            pending_edges = np.hstack([pending_edges, pair_roots[:, roots_differ]])
        if pending_edges.shape[1] > len(roots) // 8:
            roots = connected_components(*pending_edges, len(roots))[roots]
            pending_edges = pending_edges[:, :0]
    roots = connected_components(*pending_edges, len(roots))[roots]
    is_non_root = roots != np.arange(len(roots))
    return pa.record_batch(
        {
            "source": fingerprints[is_non_root],
            "target": fingerprints[roots[is_non_root]],
        }
    )


def _to_signed_int64(value: int) -> int:
    return value - (1 << FINGERPRINT_BITS) if value >> (FINGERPRINT_BITS - 1) else value
