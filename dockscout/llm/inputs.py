"""Helpers for reading corpus tables and locating tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, a single file or a directory, keeping any extra columns."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.

    The file is only read on the driver, so executors do not need access to it.
    """
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
