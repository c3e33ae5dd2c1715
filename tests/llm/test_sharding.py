"""Test that each row is assigned exactly once, slots are contiguous, and shard sizes stay balanced under skew."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from dockscout.llm import queries
from dockscout.llm.sharding import assign_shards, write_shards
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, documents, read_rows


def size_of(text):
    return len((text or "").encode()) + 8


def assert_balanced(assignments, num_shards):
    """Assert that ``(shard, slot, size)`` assignments have contiguous slots and balanced shard sizes."""
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for shard, slot, size in assignments:
        slots_by_shard[shard].append(slot)
        shard_sizes[shard] += size
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    mean_size = shard_sizes.total() / num_shards
    tolerance = max(0.02 * mean_size, *(size for *_, size in assignments))
    assert all(
        abs(shard_sizes[shard] - mean_size) <= tolerance for shard in range(num_shards)
    )


def test_heavily_duplicated_texts_and_rows_are_split_across_shards(spark):
    rng = random.Random(1)
    rows = [(i, generate_text(i // 2, 1 + i // 2 % 40)) for i in range(3000)]
    rows += [(i, "a popular text " * 9) for i in range(3000, 6000)] + [
        (None, "one row again " * 9)
    ] * 3000
    rows += enumerate(EDGE_CASE_TEXTS)
    rng.shuffle(rows)
    input_df = documents(spark, rows, clashing=True)
    sharded_rows = assign_shards(
        input_df.selectExpr("*", "'old' AS shard"), 7
    ).collect()
    assert_same_rows([row[:-2] for row in sharded_rows], input_df)
    assert_balanced(
        [(row.shard, row.slot, size_of(row.text)) for row in sharded_rows], 7
    )
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in sharded_rows}
    )
    assert {text for text, count in shards_per_text.items() if count > 1} == {
        "a popular text " * 9,
        "one row again " * 9,
    }


@pytest.mark.parametrize(
    "texts", [[], [None], ["a", "b", "c" * 2_000_000]], ids=["none", "one", "a giant"]
)
def test_fewer_rows_than_shards(spark, texts):
    sharded_rows = assign_shards(documents(spark, enumerate(texts)), 24).collect()
    assert sorted(row.doc_id for row in sharded_rows) == list(range(len(texts)))
    if sharded_rows:
        assert_balanced(
            [(row.shard, row.slot, size_of(row.text)) for row in sharded_rows], 24
        )


def test_assignment_follows_hash_order_regardless_of_partitioning(spark):
    rows = [
        (i % 900, generate_text(i % 300, 1 + i % 30), None, str(i % 7))
        for i in range(1000)
    ]
    input_df = documents(spark, rows + rows[:20])
    first, *others = (
        assign_shards(input_df.repartition(count), 5).sort("shard", "slot").collect()
        for count in (1, 3, 7)
    )
    assert all(other == first for other in others)
    hashes = [xxhash.xxh64_intdigest(row.text, seed=42) for row in first]
    assert hashes == sorted(hashes)


def test_write_shards_preserves_all_rows(spark, tmp_path):
    input_df = documents(spark, [(i, generate_text(i, 20)) for i in range(200)])
    write_shards(input_df, 3, f"{tmp_path}/out")
    assert sorted(shard_dir.name for shard_dir in tmp_path.glob("out/shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out").select(*input_df.columns), input_df
    )


def test_document_shards_satisfies_invariants(spark, data_dir):
    rows = queries.document_shards(spark, data_dir).collect()
    texts = [
        (row["doc_id"], row["text"] or "") for row in read_rows(data_dir, "documents")
    ]
    expected = [
        (doc_id, size_of(text), zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in texts
    ]
    assert_same_rows([(*row[:4], row.grown_shard) for row in rows], expected)
    assert_balanced([(row.shard, row.slot, row.size) for row in rows], 24)
