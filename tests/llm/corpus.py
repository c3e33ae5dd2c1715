"""Small test corpora. All texts are synthetic."""

import hashlib
import random

import duckdb
import pyarrow.parquet as pq
from hypothesis import HealthCheck, settings

from tests.helpers import frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, added as extra input columns to test for name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "document",
    "words",
    "fingerprint",
    "values",
    "path",
    "key",
    "size",
    "range",
    "first",
    "host",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "İstanbul ΣΟΦΟΣ Kelvin K Straße ÉCOLE",
    "no break and\u0085next　line \x1c\x00 ▁mark ﻿ end",
    "東京は日本の首都です。 🙂🙂 👨‍👩‍👧 é",
    "  two  spaces   and\n\n\nlines \n it's we'll 'RE 12345 !!!  ",
    "<|endoftext|> <s> a<|endoftext|>b </s> \\n \\",
]

deterministic_settings = settings(
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)


def documents(spark, rows, clashing=False):
    """Create a documents DataFrame from ``(doc_id, text)`` tuples, optionally followed by ``lang`` and ``source``."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, "extra") if clashing else {}
    records = [
        dict(zip(("doc_id", "text", "lang", "source"), row))
        | {"n_chars": len(row[1] or "")}
        | extra_columns
        for row in rows
    ]
    return frame(
        spark,
        ", ".join([DOCUMENT_SCHEMA, *(f"`{name}` string" for name in extra_columns)]),
        records,
    )


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(statement, data_dir, tables=("documents", "benchmark")):
    connection = duckdb.connect()
    for table in tables:
        connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
    return connection.sql(statement).fetchall()


def generate_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "ne", "su", "ta", "ri", "vo", "pe", "du"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df):
    return any(node in get_executed_plan(df) for node in ("Python", "Arrow", "Pandas"))
