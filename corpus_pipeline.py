"""Corpus pipeline: language filtering, near-deduplication, decontamination, secret redaction and tokenization.

Each stage is checkpointed to shared storage, so losing an executor recomputes at most part of one stage.
Every stage processes the full text of each document and returns empty output for empty input. Extra columns,
regardless of name, pass through all stages except the last, which ignores them.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from dockscout.llm.decontamination import drop_contaminated
from dockscout.llm.inputs import read_corpus_table
from dockscout.llm.language_id import filter_by_language_score, train_language_model
from dockscout.llm.queries import encode_and_verify
from dockscout.llm.secret_scan import redact_secrets
from dockscout.llm.secret_seeds import train_corpus_model
from dockscout.llm.simhash import drop_near_duplicates
from dockscout.session import build_session
from dockscout.storage import IterationStore


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on the labels in ``docs`` and drop documents that clearly match no known language.

    Null texts and texts with no letters are dropped. A missing label or id does not exclude a row, and duplicate rows
    are preserved.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster.

    Exact duplicates belong to the same cluster, as do all texts with no words.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars``. No rows are dropped, and rows without credentials are unchanged."""
    return redact_secrets(docs, train_corpus_model(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and add digests of the token ids and the decoded text. Null texts have no token ids."""
    return encode_and_verify(docs)


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("secret_scan", mask_secrets),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each checkpoint is deleted once the next one is written."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    store = IterationStore(spark)
    for _, stage in STAGES:
        docs = store.advance(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.out)


if __name__ == "__main__":
    main()
