"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

For both documents and benchmark items, only the n-gram with the lowest hash in each sliding window is selected. Two
texts that share ``span`` consecutive words share a full window, so they select the same n-gram. These seeds are joined
on their fingerprints. Each match is then extended to the few surrounding passages, which are verified word for word
against the benchmark, so hash collisions cannot affect the result.

Matches are joined to deduplicated fingerprints and passages rather than to items. This avoids join fan-out, even for a
phrase that starts thousands of questions and appears in a third of the corpus. Only built-in Spark expressions are used.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockscout.llm.bloom import BloomFilter
from dockscout.llm.text import (
    document_key,
    extract_lowercase_words,
    map_sliding_windows,
)
from dockscout.operators.frames import (
    add_codegen_barrier,
    materialize_lookup,
    estimate_total_bytes,
    with_columns_evaluated_once,
    with_join_hint,
)
from dockscout.settings import get_broadcast_limit
from dockscout.storage import materialize, materialize_as_parquet

# Runs of ASCII letters, digits and non-ASCII characters. Java regex matches enumerated characters faster than ranges.
WORD_PATTERN = rf"[{string.ascii_letters}{string.digits}\x80-\x{{10FFFF}}]+"
PASSAGE_WORDS = 10
NGRAM_SIZE = 5
WORDS_AT_ONCE = 4096


@dataclass(frozen=True)
class BenchmarkIndex:
    """Search index of benchmark passages. A passage is ``span`` consecutive words of an item, or a whole shorter item."""

    fingerprints: DataFrame
    sieve: BloomFilter | None
    passages: DataFrame
    owners: DataFrame
    lengths: Sequence[int]
    gram: int

    @classmethod
    def build(
        cls,
        benchmark: DataFrame,
        span: int = PASSAGE_WORDS,
        ngram_size: int = NGRAM_SIZE,
    ) -> BenchmarkIndex:
        """Fingerprint the benchmark rows (``item_id``, ``text``) and assign an id to each distinct passage."""
        if not 1 <= ngram_size <= span:
            raise ValueError(
                f"gram must lie between 1 and span, not {ngram_size} and {span}"
            )
        items = with_columns_evaluated_once(
            benchmark.select("item_id", "text"), words=_tokenize_text()
        ).where(F.size("words") > 0)
        items = materialize(
            items.selectExpr(
                "string(item_id)", "words", f"least(size(words), {span}) AS length"
            )
        )
        lengths = sorted({span, *items.agg(F.collect_set("length")).first()[0]})
        windows = materialize(
            _winnow_fingerprints(items, lengths, ngram_size)
            .where(
                "array_contains(lengths, length) AND window_no + length <= size(words)"
            )
            .selectExpr(
                "item_id",
                "fingerprint",
                "concat_ws(' ', slice(words, window_no + 1, length)) AS passage",
            )
        )
        fingerprints = materialize(windows.select("fingerprint").distinct())
        size_bytes, n_fingerprints = fingerprints.agg(
            estimate_total_bytes(fingerprints), F.count("*")
        ).first()
        needs_shuffle = size_bytes > get_broadcast_limit(benchmark.sparkSession)
        bloom_filter = (
            BloomFilter.build(fingerprints, "fingerprint", n_fingerprints)
            if needs_shuffle
            else None
        )
        passages = windows.select("passage").distinct()
        passages = materialize_lookup(
            passages.withColumn("passage_id", F.monotonically_increasing_id())
        )
        passage_items = windows.join(passages, "passage").select(
            "passage_id", "item_id"
        )
        return cls(
            with_join_hint(fingerprints, size_bytes),
            bloom_filter,
            passages,
            passage_items,
            lengths,
            ngram_size,
        )

    def occurrences(self, documents: DataFrame) -> DataFrame:
        """Return each occurrence of a ``passage_id`` in a ``document`` as the word range ``[start, stop)``.

        Each seed includes its surrounding words, so documents are scanned once and full texts are not shuffled.
        Adjacent seeds may produce duplicate occurrences. If the fingerprint table is too large to broadcast, a Bloom
        filter drops seeds that cannot match before the shuffle.
        """
        span = max(self.lengths)
        seeds = _winnow_fingerprints(
            _split_into_chunks(documents, span), self.lengths, self.gram
        ).where("keeps_new_gram")
        seeds = seeds.selectExpr(
            "document",
            "fingerprint",
            "lengths",
            "offset + window_no AS first_start",
            "position - window_no AS last_shift",
            f"slice(words, window_no + 1, position - window_no + {span}) AS around",
        )
        if self.sieve:
            seeds = add_codegen_barrier(self.sieve.sift(seeds, "fingerprint"))
        # Use an inner join: Catalyst would push a semi-join below the slice and shuffle the whole chunk with each seed.
        return (
            add_codegen_barrier(seeds.join(self.fingerprints, "fingerprint"))
            .selectExpr("*", "explode(sequence(0, last_shift)) AS shift")
            .selectExpr("*", "explode(lengths) AS length")
            .where("shift + length <= size(around)")
            .selectExpr(
                "*", "concat_ws(' ', slice(around, shift + 1, length)) AS passage"
            )
            .join(self.passages, "passage")
            .withColumn("start", F.col("first_start") + F.col("shift"))
            .selectExpr("document", "passage_id", "start", "start + length AS stop")
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    span: int = PASSAGE_WORDS,
    ngram_size: int = NGRAM_SIZE,
) -> DataFrame:
    """Report the overlap of each row of ``documents`` (``doc_id``, ``text``) with ``benchmark`` (``item_id``, ``text``).

    A word is a hit if it is part of a match with ``span`` consecutive words of an item, or with a whole shorter item.
    Returns ``doc_id``, ``n_words``, ``n_hit``, the sorted ``item_ids`` as strings, and the maximal ``spans`` of hits
    as zero-based ``(start, stop)`` word offsets.

    Null or empty text in either input has no words. Duplicate documents each produce a row, while duplicate items
    count once. An item with a null id produces hits but is omitted from ``item_ids``. Other columns are ignored. An
    empty benchmark produces no hits, and empty ``documents`` returns an empty DataFrame.
    """
    index = BenchmarkIndex.build(benchmark, span, ngram_size)
    hits = materialize_as_parquet(
        _aggregate_hits_by_document(index.occurrences(documents)), "benchmark-hits"
    )
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    word_counts = documents.select(
        document_key().alias("document"), n_words.alias("n_words")
    )
    return word_counts.join(
        materialize_lookup(_add_item_ids(hits, index.owners)), "document", "left"
    ).select(
        "document.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("spans", F.array()).alias("spans"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    span: int = PASSAGE_WORDS,
    ngram_size: int = NGRAM_SIZE,
) -> DataFrame:
    """Drop the rows of ``documents`` in which ``find_contamination`` would report a hit, preserving all columns."""
    contaminated_keys = (
        BenchmarkIndex.build(benchmark, span, ngram_size)
        .occurrences(documents)
        .select("document")
        .distinct()
    )
    keyed_df = documents.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    return keyed_df.join(
        materialize_lookup(contaminated_keys), "document", "left_anti"
    ).select("row.*")


def _tokenize_text() -> Column:
    return extract_lowercase_words(F.col("text"), WORD_PATTERN)


def _split_into_chunks(documents: DataFrame, span: int) -> DataFrame:
    """Split each ``document`` into overlapping chunks of ``words``, each with its starting ``offset``.

    The overlap ensures that any ``span`` consecutive words fall within one chunk. Spark buffers all matches of a row
    in memory, so a long text that repeats an item many times must be split across rows.
    """
    tokenized_df = with_columns_evaluated_once(
        documents.select(document_key().alias("document"), "text"),
        words=_tokenize_text(),
    )
    return tokenized_df.selectExpr(
        "*", f"explode(sequence(0, size(words), {WORDS_AT_ONCE})) AS offset"
    ).selectExpr(
        "document",
        "offset",
        f"slice(words, offset + 1, {WORDS_AT_ONCE + span - 1}) AS words",
    )


def _winnow_fingerprints(
    tokenized_df: DataFrame, lengths: Sequence[int], ngram_size: int
) -> DataFrame:
    """Return one row per sliding window over ``words``, with the ``position`` and ``fingerprint`` of its selected n-gram.

    The guarantee threshold is the match length that is certain to contain a seed. Texts are winnowed once per
    threshold, so all but the longest of the sorted ``lengths`` are rounded down to a power of two. Windows are exploded
    into rows because row operations use whole-stage codegen and higher-order array functions do not. Within the
    generated code, the exploded rows share their arrays.
    """
    by_guarantee = groupby(
        lengths,
        lambda length: (
            length if length == lengths[-1] else 1 << (length.bit_length() - 1)
        ),
    )
    inputs = F.array(
        *(
            _winnowing_inputs(guarantee, list(group), min(ngram_size, guarantee))
            for guarantee, group in by_guarantee
        )
    )
    window_min, prev_window_min = (
        f"array_min(slice(grams, window_no + {shift}, width))" for shift in (1, 0)
    )
    return (
        tokenized_df.select("*", F.inline(inputs))
        .selectExpr("*", "posexplode_outer(grams) AS (window_no, first_gram)")
        .where("window_no + width <= size(grams)")
        .withColumn(
            "keeps_new_gram",
            F.expr(f"if(window_no = 0, true, {window_min} != {prev_window_min})"),
        )
        .withColumn("position", F.expr(f"int({window_min} & {2**32 - 1})"))
        .withColumn(
            "fingerprint",
            F.expr(
                f"xxhash64(guarantee, slice(words, position + 1, least(guarantee, {ngram_size})))"
            ),
        )
    )


def _winnowing_inputs(guarantee: int, lengths: list[int], ngram_size: int) -> Column:
    """Build a struct with the window ``width`` and the hashed ``grams`` for one guarantee threshold.

    Each n-gram packs its hash into the high 32 bits and its position into the low 32, so ties go to the leftmost.
    """
    ngrams = map_sliding_windows(
        F.col("words"),
        ngram_size,
        lambda words, position: F.shiftleft(F.xxhash64(*words), 32) + position,
    )
    constants = {
        "guarantee": guarantee,
        "lengths": lengths,
        "width": guarantee - ngram_size + 1,
    }
    return F.struct(
        *(F.lit(value).alias(name) for name, value in constants.items()),
        ngrams.alias("grams"),
    )


def _aggregate_hits_by_document(occurrences: DataFrame) -> DataFrame:
    """Merge each document's occurrences. Their count is bounded by document length, however many items match."""
    grouped_df = occurrences.groupBy("document").agg(
        F.collect_set(F.struct("start", "stop")).alias("runs"),
        F.sort_array(F.collect_set("passage_id")).alias("passage_ids"),
    )
    hit_positions = F.flatten(
        F.transform("runs", lambda run: F.sequence(run["start"], run["stop"] - 1))
    )
    return with_columns_evaluated_once(
        grouped_df, hit=F.sort_array(F.array_distinct(hit_positions))
    ).selectExpr(
        "document",
        "passage_ids",
        "sha2(to_json(passage_ids), 256) AS passage_set",
        "size(hit) AS n_hit",
        """zip_with(
            filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1),
            filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1),
            (opening, closing) -> named_struct('start', opening, 'stop', closing + 1)
        ) AS spans""",
    )


def _add_item_ids(hits: DataFrame, passage_items: DataFrame) -> DataFrame:
    """Add ``item_ids`` to the hits, looking them up once per distinct passage set rather than once per document."""
    items_by_passage_set = (
        hits.dropDuplicates(["passage_set"])
        .selectExpr("passage_set", "explode(passage_ids) AS passage_id")
        .join(materialize_lookup(passage_items), "passage_id")
        .groupBy("passage_set")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return hits.join(materialize_lookup(items_by_passage_set), "passage_set").drop(
        "passage_set", "passage_ids"
    )
