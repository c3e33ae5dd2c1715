"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use linear SVMs on hashed character n-grams of the full text. The first is one-vs-rest over families. The
second is one-vs-one within each family, so each classifier focuses on the features that separate its two languages.
Model size therefore grows with the sum of squared family sizes, not the square of the total number of languages.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockscout.kernels.arrays import group_into_lists
from dockscout.llm.batches import map_batches, prefix_sums
from dockscout.llm.svm import OneVersusOne, OneVersusRest, SparseRows
from dockscout.llm.text import sanitize_text
from dockscout.operators.frames import materialize_lookup, with_columns_evaluated_once
from dockscout.storage import IterationStore

UNDETERMINED = "und"
MIN_SCORE = 0.55

# ISO 639-1 codes by family.
FAMILIES = {
    "Germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Baltic": ("lt", "lv"),
    "Indo-Iranian": ("bn", "fa", "hi", "mr", "ne", "ur"),
    "Uralic": ("et", "fi", "hu"),
    "Turkic": ("az", "kk", "tr", "uz"),
    "Semitic": ("am", "ar", "he", "mt"),
    "Austronesian": ("id", "ms", "tl"),
}

_LONGEST_NGRAM = 3
_HASH_BITS = 16
_BATCH_BYTES = 1 << 19
_BYTES_PER_ENTRY = 8
_EXCERPT_CHARS = 60
_SCORE_SLOPE = 3.0


@dataclass(frozen=True)
class LanguageModel:
    families: OneVersusRest
    languages: Mapping[str, OneVersusOne]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text. Texts must not be null."""
        vectors = ngram_vectors(texts.to_pylist())
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = np.bincount(vectors.row, minlength=len(texts)) > 0
            family_ids, family_margins = self.families.predict(vectors)
            for family_id in np.unique(family_ids[has_letter]):
                in_family = has_letter & (family_ids == family_id)
                classifier = self.languages[self.families.classes[family_id]]
                language_ids, margins = classifier.predict(vectors.where(in_family))
                predictions[in_family] = np.array(classifier.classes, object)[
                    language_ids
                ]
                scores[in_family] = 1 / (
                    1
                    + np.exp(
                        -_SCORE_SLOPE * np.minimum(margins, family_margins[in_family])
                    )
                )
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), scores], ["lang_pred", "score"]
        )


def train_language_model(
    documents: DataFrame,
    max_documents: int = 4000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    cost: float = 4.0,
    max_bytes: int = 128 << 20,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from at most ``max_documents`` rows, roughly balanced across languages.

    Rows with no label or no letters are skipped, and examples are deduplicated. ``doc_id`` is only used for sampling.
    Longer texts are augmented with a short excerpt to improve accuracy on short inputs. Texts are vectorized on the
    executors that read them, and only the vectors are collected to the driver, up to ``max_bytes``.
    """
    excerpt = F.substring(
        "text", (F.length("text") / 2).cast("int"), F.lit(_EXCERPT_CHARS)
    )
    text_variants = F.array_compact(
        F.array("text", F.when(F.length("text") > 2 * _EXCERPT_CHARS, excerpt))
    )
    examples_df = _sample_by_language(documents, max_documents).select(
        "lang", "turn", F.explode(text_variants).alias("text")
    )
    vector = map_batches(
        F.col("text"),
        _ngram_vector_structs,
        "columns array<int>, values array<float>",
        _BATCH_BYTES,
    )
    examples_df = with_columns_evaluated_once(examples_df, vector=vector).selectExpr(
        "lang", "turn", "xxhash64(text) AS lot", "vector.*"
    )
    with IterationStore(documents.sparkSession) as store:
        training_df = _limit_training_examples(
            store.store(examples_df.where("size(columns) > 0")),
            max_documents,
            max_bytes,
        )
        table = training_df.toArrow().sort_by(
            [("lot", "ascending"), ("lang", "ascending")]
        )

    by_family = defaultdict(list)
    by_language = defaultdict(lambda: defaultdict(list))
    for language, columns, values in zip(
        table["lang"].to_pylist(), table["columns"], table["values"]
    ):
        family, example = family_of(language, families), (
            columns.values.to_numpy(),
            values.values.to_numpy(),
        )
        by_family[family].append(example)
        by_language[family][language].append(example)
    classifiers = {
        family: OneVersusOne.fit(examples, 1 << _HASH_BITS, cost)
        for family, examples in by_language.items()
    }
    return LanguageModel(
        OneVersusRest.fit(by_family, 1 << _HASH_BITS, cost), classifiers
    )


def family_of(label: str, families: Mapping[str, Sequence[str]] = FAMILIES) -> str:
    """Look up the family by label, then by base code (``pt`` for ``pt-BR``). An unknown code is its own family."""
    code = re.split("[-_]", label)[0].lower()
    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    return family_by_language.get(label, family_by_language.get(code, code))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` based only on ``text``, replacing any existing columns with those names.

    The score is a sigmoid of the smaller of the family and language margins, so 0.5 is the decision boundary. Texts
    that are null or have no letters get ``und`` with score 0, as do all texts if the model has no languages. Ties go
    to the first family and language by name. Duplicate rows are preserved, and empty input gives empty output.
    """
    prediction = _predict_language(F.col("text"), model)
    return documents.drop("lang_pred", "score").select(
        "*", F.inline(F.array(prediction))
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose language score is at least ``min_score``, preserving all input columns.

    Texts that are null or have no letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    scored_df = documents.select(
        F.struct("*").alias("row"),
        F.inline(F.array(_predict_language(F.col("text"), model))),
    )
    return scored_df.where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")


def ngram_vectors(texts: list[str]) -> SparseRows:
    """Return a unit vector of square-rooted n-gram frequencies per text, so repeated words do not dominate."""
    padded = [
        f" {text.lower()} " if any(map(str.isalpha, text)) else " " for text in texts
    ]
    joined_text = "".join(padded)
    offsets = prefix_sums([len(text) for text in padded])
    chunk_counts = [
        _count_ngrams(joined_text, offsets, start)
        for start in range(0, len(joined_text), _BATCH_BYTES)
    ]
    keys, counts = map(np.concatenate, zip(*chunk_counts))
    if len(chunk_counts) > 1:
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse, counts)
    row = (keys >> _HASH_BITS).astype(np.int64)
    column = (keys & ((1 << _HASH_BITS) - 1)).astype(np.int32)
    return SparseRows(
        row,
        column,
        np.sqrt(counts / np.bincount(row, counts)[row]).astype(np.float32),
        len(texts),
    )


def _count_ngrams(
    joined_text: str, offsets: np.ndarray, start: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count n-grams starting in one chunk. Return sorted keys (high bits: text index, low bits: hash) and counts."""
    stop = min(start + _BATCH_BYTES + _LONGEST_NGRAM - 1, len(joined_text))
    codepoints = _replace_non_letters(
        np.frombuffer(joined_text[start:stop].encode("utf-32-le"), np.uint32)
    )
    text_prefixes = (
        np.arange(
            len(offsets) - 1, dtype=np.min_scalar_type(len(offsets) << _HASH_BITS)
        )
        << _HASH_BITS
    )
    key_prefixes = np.repeat(text_prefixes, np.diff(offsets.clip(start, stop)))

    # An n-gram spans at most one word and its surrounding spaces, so it never crosses a text boundary.
    is_letter, keys = codepoints != ord(" "), []
    hashes = np.zeros_like(codepoints)
    is_valid = is_letter
    for length in range(1, _LONGEST_NGRAM + 1):
        num_ngrams = max(len(codepoints) - length + 1, 0)
        hashes = (hashes[:num_ngrams] + codepoints[length - 1 :]) * np.uint32(
            0x9E3779B1
        )
        if length == 2:
            is_valid = is_letter[:-1] | is_letter[1:]
        elif length > 2:
            is_valid = is_valid[:num_ngrams] & is_letter[length - 2 : -1]
        keys.append(
            (key_prefixes[:num_ngrams] | hashes >> (32 - _HASH_BITS))[:_BATCH_BYTES][
                is_valid[:_BATCH_BYTES]
            ]
        )
    return np.unique(np.concatenate(keys), return_counts=True)


def _replace_non_letters(codepoints: np.ndarray) -> np.ndarray:
    """Replace everything except letters and combining marks (the vowels in many scripts) with spaces."""
    lookup = np.full(codepoints.max() + 1, ord(" "), np.uint32)
    letters = [
        code
        for code in np.flatnonzero(np.bincount(codepoints))
        if unicodedata.category(chr(code))[0] in "LM"
    ]
    lookup[letters] = letters
    return lookup[codepoints]


def _ngram_vector_structs(texts: pa.Array) -> pa.StructArray:
    vectors = ngram_vectors(texts.to_pylist())
    list_arrays = [
        group_into_lists(vectors.row, pa.array(entries), len(texts))
        for entries in (vectors.column, vectors.value)
    ]
    return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])


def _predict_language(text: Column, model: LanguageModel) -> Column:
    return map_batches(
        sanitize_text(text),
        model.predict,
        "lang_pred string, score double",
        _BATCH_BYTES,
    )


def _sample_by_language(documents: DataFrame, max_documents: int) -> DataFrame:
    """Draw a stratified sample. ``turn`` approximates a random rank per language, so the lowest ranks are balanced."""
    labelled_df = documents.select(
        "doc_id",
        F.col("lang").cast("string"),
        sanitize_text(F.col("text")).alias("text"),
    )
    labelled_df = labelled_df.where("lang IS NOT NULL")
    counts_df = materialize_lookup(labelled_df.groupBy("lang").count())
    hash_fraction = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 53)) / (1 << 53)
    quota = max_documents / max(counts_df.count(), 1)
    return (
        labelled_df.join(counts_df, "lang")
        .withColumn("turn", hash_fraction * F.col("count"))
        .where(F.col("turn") < quota)
    )


def _limit_training_examples(
    examples_df: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Return the distinct examples with the lowest ``turn`` within both limits. Sorts sizes, never texts or vectors."""
    distinct_df = examples_df.groupBy("lang", "lot").agg(
        F.min("turn").alias("turn"), F.max(F.size("columns")).alias("size")
    )
    sizes = (
        distinct_df.groupBy("turn")
        .sum("size")
        .orderBy("turn")
        .limit(max_documents)
        .collect()
    )
    cumulative_bytes = accumulate(
        _BYTES_PER_ENTRY * num_entries for _, num_entries in sizes
    )
    max_rank = max(
        (
            rank
            for (rank, _), total in zip(sizes, cumulative_bytes)
            if total <= max_bytes
        ),
        default=-1,
    )
    return examples_df.where(F.col("turn") <= max_rank).dropDuplicates(["lang", "lot"])
