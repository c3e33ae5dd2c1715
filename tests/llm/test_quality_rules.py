"""Test document quality metrics against a pure-Python reference, and host-level filtering on synthetic hosts."""

import random
import re
from collections import Counter

import pytest

from dockscout.llm import queries, queries_sql
from dockscout.llm.quality_rules import METRICS, apply_quality_rules, evaluate_hosts
from tests.helpers import assert_same_rows, frame
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, documents, run_sql


def measures(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_case_texts(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab#🙂  \n\r", k=rng.randint(0, 60))) for _ in range(300)
    ]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (None, "a a a a"),
        (None, "a a a a"),
        (5, generate_text(1, 300_000)),
    ]
    metrics_df = apply_quality_rules(documents(spark, rows, clashing=True)).select(
        "doc_id", *METRICS
    )
    assert_same_rows(
        metrics_df, [(doc_id, *measures(text or "")) for doc_id, text in rows]
    )


def test_rejects_large_low_quality_host_but_not_small_one(spark, either_join):
    def make_distinct_words(count):
        return " ".join(f"w{i}" for i in range(count))

    passing_text = make_distinct_words(50)
    failing_text = make_distinct_words(49)
    hosts = {f"fine{i}.example": (19, 1) for i in range(20)} | {
        "unlucky.example": (1, 2),
        None: (1, 9),
    }
    hosts |= {
        "spam.example": (5, 45),
        "https://user@WWW.Spam.example:8080/a?b": (5, 45),
    }
    rows = [
        (0, text, None, host)
        for host, counts in hosts.items()
        for text in [passing_text] * counts[0] + [failing_text] * counts[1]
    ]
    rows += [
        (1, f"{make_distinct_words(26)} {'x ' * 26}"),
        (2, f"{make_distinct_words(26)} {'x ' * 27}"),
    ]
    kept_counts = Counter(
        (row.doc_id, row.host)
        for row in apply_quality_rules(documents(spark, rows)).collect()
        if row.kept
    )
    good_host_counts = {(0, f"fine{i}.example"): 19 for i in range(20)}
    assert kept_counts == good_host_counts | {
        (0, "unlucky.example"): 1,
        (0, None): 1,
        (1, None): 1,
    }


def test_prior_matches_hand_calculation(spark):
    """Failure rates 0.3, 0.5 and 0.7 over ten documents each give variance 0.04, correlation 1/15 and prior strength 14."""
    rows = [
        (host, i < num_failed, i < 1)
        for host, num_failed in (("a", 3), ("b", 5), ("c", 7))
        for i in range(10)
    ]
    hosts_df = evaluate_hosts(
        frame(spark, "host string, uneven boolean, even boolean", rows)
    ).where("host != 'b'")
    expected_uneven = [
        ("a", "uneven", 10, 3, 10 / 24, False),
        ("c", "uneven", 10, 7, 14 / 24, True),
    ]
    assert_same_rows(
        hosts_df, expected_uneven + [(host, "even", 10, 1, 0.1, False) for host in "ac"]
    )


def test_weak_signal_rejects_high_rate_hosts_but_not_individual_pages(spark):
    words = [f"word{i}" for i in range(60)]
    clean_text = " ".join(words)
    flagged_texts = {
        "symbols": " #".join(words),
        "duplicate_lines": "\nreply\n".join(words),
        "word_length": " ".join(word * 3 for word in words),
    }
    rows = [
        (0, text, None, f"fine{i}.example")
        for i in range(10)
        for text in [clean_text] * 17 + [*flagged_texts.values()]
    ]
    rows += [
        (1, text, None, f"{rule}.example")
        for rule, page in flagged_texts.items()
        for text in [page] * 19 + [clean_text]
    ]
    results = apply_quality_rules(documents(spark, rows)).collect()
    assert not any(row.base_failed for row in results)
    outcome_counts = Counter(
        (row.host, row.kept, row.host_rejected_for) for row in results
    )
    good_host_counts = {(f"fine{i}.example", True, ""): 20 for i in range(10)}
    assert outcome_counts == good_host_counts | {
        (f"{rule}.example", False, rule): 20 for rule in flagged_texts
    }


@pytest.mark.parametrize(
    "rows",
    [[], [(1, generate_text(1, 60), None, "only.example")]],
    ids=["empty", "one row"],
)
def test_handles_too_few_hosts_to_estimate_prior(spark, rows):
    assert [
        row.kept for row in apply_quality_rules(documents(spark, rows)).collect()
    ] == [True] * len(rows)


def test_document_quality_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.document_quality(spark, data_dir),
        run_sql(queries_sql.DOCUMENT_QUALITY, data_dir),
    )
