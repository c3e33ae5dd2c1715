"""Test the Merkle manifest and bitmap ranking against list-based reference implementations on synthetic documents."""

import random
from itertools import batched

import pytest
from pyspark.sql import functions as F

from dockscout import settings
from dockscout.llm.bitmap_ranks import rank_ids
from dockscout.llm.inputs import read_corpus_table
from dockscout.llm.manifest import LEAF_FIELDS, Manifest
from tests.helpers import assert_same_rows, frame, sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    sha256,
    read_rows,
)


def nulls_first(value):
    return (value is not None, value.encode() if isinstance(value, str) else value or 0)


def leaf_of(row):
    values = [row[name] for name in LEAF_FIELDS]
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(nodes):
    """Return the Merkle root of a list of digests and each digest's proof (its left and right siblings per level)."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        batches = list(batched(nodes, 16))
        for proof, position in zip(proofs, positions):
            batch, offset = batches[position // 16], position % 16
            proof.append(("".join(batch[:offset]), "".join(batch[offset + 1 :])))
        nodes, positions = [sha256("".join(batch)) for batch in batches], [
            position // 16 for position in positions
        ]
    return nodes[0], proofs


def build_reference_manifest(rows):
    """Yield each row with its leaf hash, subroot, root and proof."""
    sources = sorted({row["source"] for row in rows}, key=nulls_first)
    ordered_rows = sorted(
        rows, key=lambda row: (nulls_first(row["doc_id"]), leaf_of(row))
    )
    groups = [
        [row for row in ordered_rows if row["source"] == source] for source in sources
    ]
    trees = [build_merkle_tree(list(map(leaf_of, group))) for group in groups]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees])
    for group, (subroot, proofs), subroot_proof in zip(groups, trees, subroot_proofs):
        for row, proof in zip(group, proofs):
            yield row, leaf_of(row), subroot, root, proof + subroot_proof


def compute_root_from_proof(leaf, proof):
    for left_siblings, right_siblings in proof:
        leaf = sha256(left_siblings + leaf + right_siblings)
    return leaf


def assert_matches_reference_manifest(df, rows):
    first_proofs, expected = {}, []
    for row, leaf, subroot, root, proof in build_reference_manifest(rows):
        expected.append(
            (
                row["source"],
                row["doc_id"],
                leaf,
                subroot,
                root,
                first_proofs.setdefault(leaf, proof),
            )
        )
    manifest = Manifest.build(df)
    assert manifest.root == root
    assert_same_rows(manifest.verify(df), [(*row, root, True) for row in expected])


def test_manifest_matches_reference_on_sample_documents(spark, data_dir):
    assert_matches_reference_manifest(
        read_corpus_table(spark, data_dir, "documents"),
        read_rows(data_dir, "documents"),
    )


def test_manifest_handles_varied_tree_sizes_nulls_duplicates_and_column_collisions(
    spark, either_join
):
    sizes = {None: 2, "": 1, "b": 16, "Z": 17, "é": 256, "￿": 257, "🙂": 1} | {
        f"s{i}": i for i in range(1, 12)
    }
    rng = random.Random(0)
    rows = [
        (rng.randrange(-999, 999), "text", "en", source)
        for source, size in sizes.items()
        for _ in range(size)
    ]
    rows += [
        (None, text, None, "odd") for text in (*EDGE_CASE_TEXTS, "long " * 500_000)
    ] + [(7, "twice", "de", "odd")] * 2
    df = documents(spark, rows, clashing=True).withColumns(
        dict.fromkeys(("tree", "digest", "bit"), F.lit("extra"))
    )
    assert_matches_reference_manifest(df, [row.asDict() for row in df.collect()])


def test_root_is_leaf_hash_for_single_document_and_none_for_empty_table(spark):
    single_df = frame(spark, DOCUMENT_SCHEMA, [(12, "né", None, "web", 2)])
    empty_df = documents(spark, [])
    leaf = sha256("2:123:web-1:23:né")
    assert sorted_rows(Manifest.build(single_df).verify(single_df)) == [
        ("web", 12, leaf, leaf, leaf, [], leaf, True)
    ]
    empty_manifest = Manifest.build(empty_df)
    assert empty_manifest.root is None and empty_manifest.verify(empty_df).isEmpty()
    assert sorted_rows(empty_manifest.verify(single_df)) == [
        ("web", 12, None, None, None, None, None, False)
    ]


def test_stored_manifest_detects_changed_added_and_missing_rows(spark, tmp_path):
    rows = [(doc_id, f"Text {doc_id}", "en", "ab"[doc_id % 2]) for doc_id in range(40)]
    root = Manifest.build(
        documents(spark, rows).repartition(5), str(tmp_path / "manifest")
    ).root
    manifest = Manifest(spark, str(tmp_path / "manifest"))
    modified_df = documents(
        spark,
        [
            (0, "text 0", "en", "a"),
            (1, "Text 1", None, "b"),
            *rows[3:],
            (40, "new", "en", "a"),
        ],
    )
    failed_df = (
        manifest.verify(modified_df)
        .where("NOT verified")
        .selectExpr("doc_id", "root", "folded_root != root")
    )
    assert sorted_rows(failed_df) == [
        (0, root, True),
        (1, root, True),
        (40, None, None),
    ]
    assert sorted_rows(manifest.missing(modified_df)) == [("a", 2)]
    with pytest.raises(FileNotFoundError):
        Manifest(spark, str(tmp_path))


@pytest.mark.parametrize(
    "spread", [1 << 9, 1 << 22, 1 << 63], ids=["dense", "sparse", "hashed"]
)
def test_ranks_match_sorted_positions(spark, configure, spread):
    configure(settings.ROWS_PER_TASK, 200)
    rng = random.Random(spread)
    ids = [rng.randrange(-spread, spread) for _ in range(900)] + [
        -spread,
        spread - 1,
        63,
        64,
        -1,
        None,
        None,
    ]
    rows = [(rng.choice("aab"), row_id, serial) for serial, row_id in enumerate(ids)]
    expected = []
    for group in "ab":
        group_rows = sorted(
            (row for row in rows if row[0] == group),
            key=lambda row: (nulls_first(row[1]), row[2]),
        )
        expected += [
            (*row, position, len(group_rows)) for position, row in enumerate(group_rows)
        ]
    ranked_df = rank_ids(
        frame(spark, "name string, id long, serial int", rows), "name", "id", "serial"
    )
    assert_same_rows(ranked_df.drop("tied"), expected)


def test_distinct_ids_are_ranked_without_window_or_range_shuffle(spark):
    ranked_df = rank_ids(
        spark.range(0, 900_000, 3).selectExpr("'hot' AS name", "id"), "name", "id", "id"
    )
    assert not any(
        keyword in get_executed_plan(ranked_df)
        for keyword in ("Window", "rangepartitioning", "SinglePartition")
    )
    assert ranked_df.where("3 * position = id AND width = 300000").count() == 300_000
