"""Document-level quality rules, and host-level filtering based on each host's failure rate per rule.

A host's failure rate is shrunk towards the mean across hosts using an empirical beta prior, so two bad pages do not
get a small host rejected while thousands do get a large one rejected. A separate prior is fitted for each rule.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockscout.kernels.arrays import flatten_lists
from dockscout.llm.batches import map_batches
from dockscout.llm.text import sanitize_text
from dockscout.operators.frames import materialize_lookup, with_columns_evaluated_once
from dockscout.storage import materialize, materialize_as_parquet

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_STORED_METRICS = (*METRICS, "n_lines")
_SYMBOL_PATTERN = "[#*$%&|<>]"
_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class QualityRules:
    """Rule thresholds. Only the base rule rejects a document directly; weaker rules only count against its host."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_duplicate_line_percent: int = 30
    mean_word_length_range: tuple[int, int] = (3, 10)
    max_host_failure_rate: float = 0.5
    #: Lower and upper bounds on the prior strength, as an effective number of documents.
    prior_strength_range: tuple[float, float] = (2.0, 1000.0)

    def failures(self) -> dict[str, Column]:
        """Map each rule name to a boolean column that is true when a document's metrics fail the rule."""
        n_words = F.col("n_words")
        return {
            "base": (n_words < self.min_words)
            | (100 * F.col("n_repeat_words") > self.max_repeated_percent * n_words),
            "duplicate_lines": 100 * F.col("n_dup_lines")
            > self.max_duplicate_line_percent * F.col("n_lines"),
            "symbols": 100 * F.col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "word_length": ~F.col("word_chars").between(
                *(mean * n_words for mean in self.mean_word_length_range)
            ),
        }


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules(), origin: str = "source"
) -> DataFrame:
    """Return ``doc_id``, the ``METRICS``, ``base_failed``, ``kept``, ``host`` and the host's results for each row.

    ``host_failure_rate`` is the host's highest failure rate across rules, and ``host_rejected_for`` is a
    comma-separated list of the rules that reject it. A document is kept if it passes the base rule and its host is not
    rejected. ``origin`` names the column holding a URL or host name. Null or empty text has no words and fails.
    Documents without a host are checked against the base rule only. Duplicate rows are counted and returned
    individually, and other columns are ignored. Empty input produces empty output.

    Text is scanned once. Only the metrics are materialized; they are aggregated per host before the shuffle and the
    results are joined back.
    """
    metrics_schema = ", ".join(f"{name} bigint" for name in _STORED_METRICS)
    metrics = map_batches(
        sanitize_text(F.col("text")), _compute_metrics, metrics_schema, _BATCH_BYTES
    )
    texts = documents.select(
        "doc_id", extract_host(F.col(origin)).alias("host"), "text"
    )
    metrics_df = materialize_as_parquet(
        with_columns_evaluated_once(texts, measures=metrics).select(
            "doc_id", "host", "measures.*"
        ),
        "quality",
    )
    failures = rules.failures()
    host_results = (
        evaluate_hosts(
            metrics_df.withColumns(failures).select("host", *failures), rules
        )
        .groupBy("host")
        .agg(
            F.max("failure_rate").alias("host_failure_rate"),
            F.sort_array(
                F.collect_list(F.when(F.col("rejected"), F.col("rule")))
            ).alias("reasons"),
        )
    )
    reasons = F.concat_ws(",", "reasons")
    return metrics_df.join(materialize_lookup(host_results), "host", "left").select(
        "doc_id",
        *METRICS,
        failures["base"].alias("base_failed"),
        (~failures["base"] & (reasons == "")).alias("kept"),
        "host",
        "host_failure_rate",
        reasons.alias("host_rejected_for"),
    )


def evaluate_hosts(
    failures: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``n_documents``, ``n_failed``, the smoothed ``failure_rate`` and ``rejected`` per ``host`` and ``rule``.

    ``failures`` has one row per document, with its ``host`` and a boolean column for each rule. A non-base rule that
    would reject even the average host rejects no hosts, since it reflects a property of the whole corpus (for example,
    a language with short words).
    """
    rule_names = failures.drop("host").columns
    host_counts = materialize(
        failures.where("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("n_documents"),
            *(F.count_if(name).alias(name) for name in rule_names),
        )
    )
    counts = host_counts.unpivot(
        ["host", "n_documents"], rule_names, "rule", "n_failed"
    )
    rule_priors = F.broadcast(
        _estimate_beta_priors(counts, *rules.prior_strength_range)
    )
    rate = F.expr("(n_failed + mean * strength) / (n_documents + strength)")
    rule_applies = (F.col("rule") == "base") | (
        F.col("mean") <= rules.max_host_failure_rate
    )
    result_columns = rate.alias("failure_rate"), (
        rule_applies & (rate > rules.max_host_failure_rate)
    ).alias("rejected")
    return counts.join(rule_priors, "rule").select(
        "host", "rule", "n_documents", "n_failed", *result_columns
    )


def extract_host(origin: Column) -> Column:
    """Extract the lowercase host from a URL or bare host name, without ``www.``. Return null if there is none."""
    host = F.regexp_extract(
        F.lower(F.trim(origin)),
        r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)",
        1,
    )
    return F.nullif(host, F.lit(""))


def _estimate_beta_priors(
    counts: DataFrame, min_strength: float, max_strength: float
) -> DataFrame:
    """Estimate the prior ``mean`` and ``strength`` (alpha + beta) for each ``rule`` by the method of moments.

    Hosts are weighted equally so that the largest does not dominate the prior. The prior's variance is the variance of
    the host failure rates in excess of sampling noise. If there is no excess, the strength is ``max_strength``.
    """
    rate = F.col("n_failed") / F.col("n_documents")
    mean = F.avg(rate)
    noise = F.avg(1 / F.col("n_documents"))
    correlation = F.try_divide(
        F.try_divide(F.var_samp(rate), mean * (1 - mean)) - noise, 1 - noise
    )
    raw_strength = F.when(
        correlation > 0, F.try_divide(F.lit(1), correlation) - 1
    ).otherwise(max_strength)
    strength = F.least(
        F.greatest(raw_strength, F.lit(min_strength)), F.lit(max_strength)
    )
    return counts.groupBy("rule").agg(mean.alias("mean"), strength.alias("strength"))


def _compute_metrics(texts: pa.Array) -> pa.StructArray:
    def sum_per_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)).astype(np.int64)

    word_text_indices, words = flatten_lists(pc.ascii_split_whitespace(texts))
    lengths = pc.utf8_length(words).to_numpy()
    word_chars = sum_per_text(word_text_indices, lengths)
    word_text_indices = word_text_indices[lengths > 0]
    words = _factorize_strings(words)[lengths > 0]

    line_text_indices, lines = flatten_lists(pc.split_pattern(texts, "\n"))
    has_word = pc.match_substring_regex(lines, _WORD_CHAR_PATTERN).to_numpy(
        zero_copy_only=False
    )
    is_duplicate = pd.Index(
        _factorize_rows(line_text_indices, _factorize_strings(lines))
    ).duplicated()

    metrics = {
        "n_words": sum_per_text(word_text_indices),
        "word_chars": word_chars,
        "n_symbols": pc.count_substring_regex(texts, _SYMBOL_PATTERN).cast(pa.int64()),
        "n_dup_lines": sum_per_text(line_text_indices[has_word & is_duplicate]),
        "n_repeat_words": sum_per_text(
            word_text_indices[_repeated_trigram_mask(word_text_indices, words)]
        ),
        "n_lines": sum_per_text(line_text_indices[has_word]),
    }
    return pa.StructArray.from_arrays(
        [metrics[name] for name in _STORED_METRICS], _STORED_METRICS
    )


def _repeated_trigram_mask(
    text_indices: np.ndarray, word_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of the words that belong to a trigram occurring more than once in the same text."""
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    trigram_ids = _factorize_rows(
        text_indices[starts],
        word_ids[starts],
        word_ids[starts + 1],
        word_ids[starts + 2],
    )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    mask = np.zeros(len(word_ids), bool)
    mask[repeated_starts] = mask[repeated_starts + 1] = mask[repeated_starts + 2] = True
    return mask


def _factorize_strings(strings: pa.Array) -> np.ndarray:
    return strings.dictionary_encode().indices.to_numpy()


def _factorize_rows(codes: np.ndarray, *other_columns: np.ndarray) -> np.ndarray:
    """Assign a unique integer code to each distinct row of the given columns. Values must fit in 31 bits."""
    for column in other_columns:
        codes = pd.factorize(codes.astype(np.int64) << 32 | column)[0]
    return codes
