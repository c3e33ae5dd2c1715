"""Test SimHash near-duplicate groups against xxhash reference fingerprints and a brute-force pairwise comparison."""

import random
import re
from itertools import combinations, combinations_with_replacement

import numpy as np
import pytest
import xxhash

from dockscout.llm import queries
from dockscout.llm.pigeonring import Ring, find_spanning_links
from dockscout.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests import brute_force
from tests.helpers import assert_same_rows, frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    documents,
    lower_ascii,
    get_executed_plan,
    read_rows,
)


def simhash(text):
    words = re.findall(r"[^ \t-\r]+", lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_close_pairs(fingerprints, max_distance=4):
    bits = np.array([fingerprint % 2**64 for fingerprint in fingerprints], np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(bits[:, None] ^ bits) <= max_distance, 1)
    ).tolist()


def expected_groups(rows):
    fingerprints = [simhash(text) for _, text in rows]
    components = brute_force.components(
        range(len(rows)), find_close_pairs(fingerprints)
    )
    min_doc_ids = {}
    for i in sorted(components, key=lambda i: (rows[i][0] is None, rows[i][0])):
        min_doc_ids.setdefault(components[i], rows[i][0])
    return [
        (doc_id, fingerprints[i], min_doc_ids[components[i]])
        for i, (doc_id, _) in enumerate(rows)
    ]


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4])
def test_every_bit_difference_distribution_passes_a_probe_and_its_chain_filter(
    max_distance,
):
    ring = Ring(max_distance)
    filters = ring.chain_filters()
    probes = [ring.probes(length) for length in range(1, ring.segments + 1)]
    for segments in combinations_with_replacement(range(ring.segments), max_distance):
        diff_bits = 0
        for segment in segments:
            unset_bits = ring.mask(segment, [0]) & ~diff_bits
            diff_bits |= unset_bits & -unset_bits
        is_viable = [
            all(
                (diff_bits & int(bits[start])).bit_count() <= threshold
                for bits, threshold in filters
            )
            for start in range(ring.segments)
        ]
        assert all(
            any(is_viable[start] and not diff_bits & mask for start, mask in keys)
            for keys in probes
        )


def test_chain_filter_prunes_candidates_and_key_length_grows_with_corpus_size():
    ring = Ring(4)
    diff_bits = np.random.default_rng(0).integers(
        0, 2**64, 10_000, np.uint64
    ) & ~np.uint64(ring.mask(0, [0, 1]))
    chain_bits, threshold = ring.chain_filters()[0]
    assert np.mean(np.bitwise_count(diff_bits & chain_bits[0]) <= threshold) < 0.01
    assert [ring.key_chain_length(10**power, 128) for power in (3, 6, 8, 10)] == [
        1,
        2,
        4,
        6,
    ]


@pytest.mark.parametrize(
    "block_size", [1024, 16], ids=["whole buckets", "salted buckets"]
)
def test_spanning_links_preserve_dense_components_with_few_edges(spark, block_size):
    rng, fingerprints = random.Random(3), set()
    for center, cluster_size, max_flips in (
        (-1, 900, 4),
        (2**62, 300, 9),
        (0, 300, 20),
    ):
        for _ in range(cluster_size):
            fingerprints.add(
                center
                ^ sum(
                    1 << bit
                    for bit in rng.sample(range(0, 63, 3), rng.randint(0, max_flips))
                )
            )
    fingerprints = sorted(
        fingerprints | {rng.getrandbits(64) - 2**63 for _ in range(300)}
    )
    links = (
        find_spanning_links(
            frame(spark, "fingerprint long", zip(fingerprints)), 4, block_size
        )
        .distinct()
        .collect()
    )
    pairs = [
        (fingerprints[a], fingerprints[b]) for a, b in find_close_pairs(fingerprints)
    ]
    assert brute_force.components(fingerprints, links) == brute_force.components(
        fingerprints, pairs
    )
    assert len(links) < len(pairs) / 10


def test_groups_edge_case_rows_and_transitive_near_duplicates(spark):
    words, rows = generate_text(1, 400).split(), []
    for i in range(60):
        words[i * 6] = "edited"
        rows.append((500 - i, " ".join(words)))
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "A b"),
        (21, "a\tB"),
        (22, "a b c d e"),
        (23, generate_text(2, 300_000)),
    ]
    rows += [
        (None, "a b"),
        (None, "nobody has an id here"),
        (22, "the same id again"),
        rows[0],
    ]
    expected = expected_groups(rows)
    edited_rows = expected[:60]
    assert any(
        left[2] == right[2] and (left[1] ^ right[1]).bit_count() > 4
        for left, right in combinations(edited_rows, 2)
    )
    actual = find_near_duplicates(documents(spark, rows, clashing=True)).collect()
    assert_same_rows(
        [(doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in actual],
        expected,
    )


def test_deduplication_keeps_one_row_per_group_without_shuffling_corpus(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    first, second, third = (generate_text(seed, 300) for seed in range(3))
    unique_rows = [
        (1, first, "de"),
        (1, second, "en"),
        (None, third, "en"),
        (7, None, None),
    ]
    duplicates = [
        (1, first, "en"),
        (1, first, "de"),
        (2, f"{first} more"),
        (None, first),
        (None, third, "en"),
        (8, " "),
    ]
    input_df = documents(
        spark,
        duplicates + unique_rows + [(i, second.upper()) for i in range(100, 400)],
        clashing=True,
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert "Exchange hashpartitioning" not in get_executed_plan(deduplicated_df)
    assert_same_rows(deduplicated_df, documents(spark, unique_rows, clashing=True))


def test_handles_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_near_duplicate_groups_match_brute_force(spark, data_dir):
    expected = expected_groups(
        [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    )
    assert any(doc_id != group for doc_id, _, group in expected)
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in expected
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, data_dir), expected_hex)
