"""Tests that winnowing finds exactly the same matches as a brute-force comparison of all windows."""

import random
import re

import pytest

from dockscout import settings
from dockscout.llm import queries, queries_sql
from dockscout.llm.bloom import BloomFilter
from dockscout.llm.decontamination import (
    NGRAM_SIZE,
    PASSAGE_WORDS,
    BenchmarkIndex,
    drop_contaminated,
    find_contamination,
)
from tests.helpers import assert_same_rows, frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    documents,
    lower_ascii,
    get_executed_plan,
    run_sql,
    uses_python_udf,
)

PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


def benchmark(spark, items):
    return frame(
        spark,
        "item_id long, text string, words string",
        [(*item, "extra") for item in items],
    )


def brute_force_contamination(text, items, span):
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", lower_ascii(text))
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", lower_ascii(item_text))
        width = min(span, len(item_words))
        windows = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        }
        for start in range(len(words) - width + 1 if item_words else 0):
            if tuple(words[start : start + width]) in windows:
                matched_positions.update(range(start, start + width))
                matched_ids.add(str(item_id))
    return len(words), len(matched_positions), sorted(matched_ids - {"None"})


@pytest.mark.parametrize(("span", "gram"), [(10, 5), (7, 2)])
def test_small_vocabulary_texts_match_brute_force(spark, monkeypatch, span, gram):
    monkeypatch.setattr("dockscout.llm.decontamination.WORDS_AT_ONCE", 17)
    rng = random.Random(span)

    def random_text(length, alphabet):
        return " ".join(rng.choices(alphabet, k=length))

    items = [(item_id, random_text(rng.randint(10, 25), "ab")) for item_id in range(12)]
    items += [
        (100 + length, random_text(length, "abcdefgh"[: max(2, 9 - 2 * length)]))
        for length in range(1, 10)
    ]
    items += [
        (200, "c " * 30),
        (None, "d d d d"),
        (201, None),
        (202, "?!"),
        items[0],
        (203, "ÉCOLE kelvin"),
    ]
    rows = [
        (doc_id, random_text(rng.randint(0, 60), rng.choice(["ab", "abc", "abcdefgh"])))
        for doc_id in range(300)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "c " * 500),
        (None, "d d d d"),
        (7, "École, KELVIN"),
        (8, "école kelvin"),
    ]
    rows += [rows[5]] * 3
    result_df = find_contamination(
        documents(spark, rows, clashing=True), benchmark(spark, items), span, gram
    )
    assert_same_rows(
        result_df.drop("spans"),
        [
            (doc_id, *brute_force_contamination(text, items, span))
            for doc_id, text in rows
        ],
    )


def test_finds_spans_in_long_text_and_ignores_overlap_below_threshold(spark):
    first_nine_words = PASSAGE.rsplit(" ", 3)[0]
    rows = [
        (1, f"{PASSAGE.upper()}; {generate_text(1, 200_000)} {first_nine_words} TEN"),
        (2, f"{first_nine_words} and ten"),
    ]
    result_df = find_contamination(
        documents(spark, rows),
        benchmark(spark, [(10, PASSAGE), (9, f"zero {PASSAGE}")]),
    )
    assert_same_rows(
        result_df,
        [
            (1, 200_022, 22, ["10", "9"], [(0, 12), (200_012, 200_022)]),
            (2, 11, 0, [], []),
        ],
    )


def test_drops_only_contaminated_rows(spark):
    clean_rows = [(1, "clean"), (1, "clean"), (None, "also clean"), (2, None), (3, "")]
    docs_df = documents(
        spark,
        [*clean_rows, (1, PASSAGE), (None, PASSAGE), (4, PASSAGE), (4, PASSAGE)],
        clashing=True,
    )
    result_df = drop_contaminated(docs_df, benchmark(spark, [(1, PASSAGE)]))
    assert result_df.columns == docs_df.columns
    assert_same_rows(result_df, documents(spark, clean_rows, clashing=True))


def test_empty_tables(spark):
    assert_same_rows(
        find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, [])),
        [(1, 2, 0, [], [])],
    )
    assert drop_contaminated(
        documents(spark, []), benchmark(spark, [(1, PASSAGE)])
    ).isEmpty()


def test_small_benchmark_join_avoids_shuffle_and_python_udfs(spark):
    occurrences_df = BenchmarkIndex.build(benchmark(spark, [(1, PASSAGE)])).occurrences(
        documents(spark, [(1, PASSAGE)])
    )
    assert not uses_python_udf(
        occurrences_df
    ) and "Exchange hashpartitioning" not in get_executed_plan(occurrences_df)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(110_000).selectExpr(
        "id < 10000 AS is_member", "xxhash64(id) AS hashed"
    )
    candidates_df = BloomFilter.build(
        hashes_df.where("is_member"), "hashed", 10_000
    ).sift(hashes_df, "hashed")
    counts = dict(candidates_df.groupBy("is_member").count().collect())
    assert counts[True] == 10_000 and counts[False] < 1200


def test_large_benchmark_join_shuffles_fingerprints_without_text(
    spark, configure, capsys
):
    configure(settings.BROADCAST_LIMIT, -1)
    index = BenchmarkIndex.build(benchmark(spark, [(1, PASSAGE)]))
    index.occurrences(documents(spark, [(1, PASSAGE)])).explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    shuffled_columns = set(re.findall(r"(\w+)#", " ".join(exchanges)))
    assert "fingerprint" in shuffled_columns and not shuffled_columns & {
        "text",
        "words",
        "grams",
    }


def test_common_phrase_does_not_cause_join_explosion(spark, either_join):
    benchmark_df = benchmark(
        spark, [(item_id, f"{PASSAGE} question{item_id}") for item_id in range(300)]
    )
    docs_df = documents(
        spark,
        [
            *((doc_id, f"page{doc_id} {PASSAGE} answer") for doc_id in range(200)),
            (200, "clean"),
        ],
    )
    occurrences = BenchmarkIndex.build(benchmark_df).occurrences(docs_df).collect()
    assert len(set(occurrences)) == 200 * 3 and len(occurrences) <= 200 * 3 * (
        PASSAGE_WORDS - NGRAM_SIZE + 1
    )
    expected = [
        (doc_id, 14, 12, sorted(map(str, range(300))), [(1, 13)])
        for doc_id in range(200)
    ]
    assert_same_rows(
        find_contamination(docs_df, benchmark_df), [*expected, (200, 1, 0, [], [])]
    )


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(queries_sql.BENCHMARK_CONTAMINATION, data_dir)
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_contamination(spark, data_dir), expected)
