"""Tests comparing the filter audit with the reference SQL and with sequential filtering. All inline texts are synthetic."""

import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from dockscout.llm.filter_audit import (
    audit_filters,
    audit_standard_filters,
    flag_documents,
    lehmer_rank,
)
from dockscout.llm.queries import filter_interactions
from dockscout.llm.queries_sql import FILTER_INTERACTIONS
from tests.helpers import assert_same_rows, frame, sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, run_sql, uses_python_udf

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def words(count, distinct=None):
    return " ".join(f"w{i % (distinct or count)}" for i in range(count))


def get_failed_filters(docs_df):
    flagged_rows = flag_documents(docs_df).collect()
    return sorted_rows(
        [
            (row.doc_id, "".join(name for name in "ABCDE" if row[name]))
            for row in flagged_rows
        ]
    )


def apply_filters_sequentially(rows, filter_names):
    """Apply every permutation of the filters to a list of rows and return the counts for each step."""
    steps = []
    for order in permutations(filter_names):
        remaining = rows
        for step, name in enumerate(order, start=1):
            failing = [row for row in rows if row[name]]
            removed, remaining = [row for row in remaining if row[name]], [
                row for row in remaining if not row[name]
            ]
            exclusive_count = sum(
                not any(row[other] for other in filter_names if other != name)
                for row in failing
            )
            counts = (
                len(remaining),
                len(removed),
                len(failing) - len(removed),
                exclusive_count,
                sum(row["dear"] for row in removed),
            )
            steps.append((",".join(order), step, *counts, name))
    return [
        (
            *step[:-1],
            sum(other[3] for other in steps if other[-1] == step[-1]),
            step[-1],
        )
        for step in steps
    ]


def test_sample_documents_match_reference_sql(spark, data_dir):
    audit_df = filter_interactions(spark, data_dir)
    assert not uses_python_udf(audit_df)
    assert_same_rows(
        audit_df, run_sql(FILTER_INTERACTIONS, data_dir, ["documents", "labels"])
    )


def test_edge_case_rows_match_reference_sql(spark, tmp_path):
    rows = [
        (doc_id, text, [None, "", "en"][doc_id % 3])
        for doc_id, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    rows += [
        (None, "x", "de"),
        (50, words(200), "de"),
        (50, words(200), "fr"),
        (51, words(600_000, 9), "fr"),
    ]
    docs_df = documents(spark, rows, clashing=True).withColumns(
        dict.fromkeys(("part", "a", "digest"), F.lit("extra"))
    )
    labels = [
        (1, 1, 1),
        (1, 1, 0),
        (2, None, 1),
        (3, 0, None),
        (None, 1, 1),
        (51, 1, 0),
        (99, 1, 1),
    ]
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    frame(spark, LABEL_SCHEMA, labels).withColumn("part", F.lit("extra")).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    expected = run_sql(FILTER_INTERACTIONS, tmp_path, ["documents", "labels"])
    assert len(expected) == 4 * 120 * 5
    assert_same_rows(filter_interactions(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("size", [1, 2, 4, 6])
def test_audit_of_arbitrary_filters_matches_sequential_filtering(spark, size):
    rng = random.Random(size)
    filter_names = [f"rule{i}" for i in range(size)]
    rows = [
        {"host": rng.choice(["a", None]), "dear": rng.random() < 0.3}
        | {name: rng.choice([True, False, False, None]) for name in filter_names}
        for _ in range(60)
    ]
    flags_df = frame(
        spark,
        ", ".join(
            ["host string", *(f"{name} boolean" for name in ("dear", *filter_names))]
        ),
        rows,
    )
    steps_by_host = {
        host: apply_filters_sequentially(
            [row for row in rows if row["host"] == host], filter_names
        )
        for host in ("a", None)
    }
    audit_df = audit_filters(
        flags_df, filter_names, "host", {"dear_lost": F.col("dear")}
    )
    assert_same_rows(
        audit_df,
        [(host, *step) for host, steps in steps_by_host.items() for step in steps],
    )


def test_filter_threshold_boundaries(spark):
    expected_by_text = {
        words(200): "",
        words(199): "A",
        words(200, 100): "",
        words(201, 100): "B",
        "ABC" + "🙂" * 97: "A",
        "ABC" + "🙂" * 96: "AC",
        "ÄÖÜ a|b": "AD",
    }
    assert get_failed_filters(documents(spark, enumerate(expected_by_text))) == list(
        enumerate(expected_by_text.values())
    )


def test_flags_duplicate_only_if_smaller_id_has_same_text(spark):
    rows = [
        (None, "x"),
        (1, "x", "en"),
        (1, "x", "de"),
        (2, "x", "fr"),
        (3, None),
        (4, ""),
        (5, "x "),
    ]
    expected = [
        (1, "A"),
        (1, "A"),
        (2, "AE"),
        (3, "A"),
        (4, "AE"),
        (5, "A"),
        (None, "A"),
    ]
    assert get_failed_filters(documents(spark, rows)) == expected


def test_empty_input_returns_empty_audit(spark):
    assert audit_standard_filters(
        documents(spark, []), frame(spark, LABEL_SCHEMA, [])
    ).isEmpty()


def test_lehmer_rank_orders_permutations_lexicographically():
    assert [lehmer_rank(order, 5) for order in permutations(range(5))] == list(
        range(120)
    )
    assert lehmer_rank((2, 3), 5) == 2 * 24 + 2 * 6


@pytest.mark.parametrize("filters", ["", "AA", "ABCDEFGH"])
def test_rejects_empty_duplicate_or_too_many_filters(spark, filters):
    with pytest.raises(ValueError, match="different filters"):
        audit_filters(spark.range(1), filters)
