"""Parquet-to-Parquet CLI jobs for the corpus operators. Each job writes to a new directory and never overwrites."""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscout.cli import add_commands
from dockscout.jobs import Report
from dockscout.llm import (
    byte_bpe,
    chat,
    decontamination,
    filter_audit,
    fragment_bpe,
    html_text,
    language_id,
    quality_rules,
    secret_scan,
    sharding,
    simhash,
    token_counts,
)
from dockscout.llm.manifest import Manifest
from dockscout.llm.secret_seeds import train_corpus_model
from dockscout.session import build_session


def extract_text(spark: SparkSession, pages: str, out: str) -> Report:
    """Replace each page's HTML with its extracted main text."""
    return _write(
        html_text.extract_main_text(spark.read.parquet(pages)).drop("html"), out
    )


def identify_languages(
    spark: SparkSession, documents: str, out: str, *, labelled: str | None = None
) -> Report:
    """Add the predicted language and confidence score to each document."""
    model = language_id.train_language_model(spark.read.parquet(labelled or documents))
    return _write(
        language_id.identify_languages(spark.read.parquet(documents), model), out
    )


def judge_quality(
    spark: SparkSession, documents: str, out: str, *, origin: str = "source"
) -> Report:
    """Compute each document's quality metrics and the classification of its host."""
    return _write(
        quality_rules.apply_quality_rules(spark.read.parquet(documents), origin=origin),
        out,
    )


def drop_near_duplicates(
    spark: SparkSession,
    documents: str,
    out: str,
    *,
    max_distance: int = simhash.MAX_HAMMING_DISTANCE,
) -> Report:
    """Deduplicate documents, keeping the lowest ID in each cluster of near-duplicates."""
    return _write(
        simhash.drop_near_duplicates(
            spark.read.parquet(documents), max_distance=max_distance
        ),
        out,
    )


def drop_contaminated(
    spark: SparkSession,
    documents: str,
    out: str,
    *,
    benchmark: str,
    span: int = decontamination.PASSAGE_WORDS,
) -> Report:
    """Drop documents that share a passage with a benchmark."""
    corpus_df = spark.read.parquet(documents)
    benchmark_df = spark.read.parquet(benchmark)
    return _write(
        decontamination.drop_contaminated(
            corpus_df, benchmark_df, span, min(span, decontamination.NGRAM_SIZE)
        ),
        out,
    )


def list_secrets(
    spark: SparkSession,
    documents: str,
    out: str,
    *,
    findings: str | None = None,
    origin: str = "source",
) -> Report:
    """List all candidate credentials, unmasked, for review. The reviewed output can be passed as --findings."""
    corpus_df = spark.read.parquet(documents)
    return _write(
        secret_scan.list_findings(
            corpus_df, _build_secret_model(corpus_df, findings), origin
        ),
        out,
    )


def mask_secrets(
    spark: SparkSession,
    documents: str,
    out: str,
    *,
    findings: str | None = None,
    origin: str = "source",
) -> Report:
    """Mask the credentials in every document."""
    corpus_df = spark.read.parquet(documents)
    return _write(
        secret_scan.redact_secrets(
            corpus_df, _build_secret_model(corpus_df, findings), origin
        ),
        out,
    )


def format_chats(
    spark: SparkSession,
    turns: str,
    out: str,
    *,
    tokenizer: str,
    turns_per_segment: int | None = None,
    piece_chars: int | None = None,
) -> Report:
    """Format conversations for training, with their loss spans, attachments and token counts."""
    turns_df = spark.read.parquet(turns)
    if "parts" not in turns_df.columns:
        turns_df = turns_df.withColumn("parts", chat.text_to_parts(F.col("text")))
    split_options = {"turns_per_segment": turns_per_segment, "piece_chars": piece_chars}
    return _write(
        chat.format_conversations(
            turns_df, token_counts.TokenCounter.load(tokenizer), **split_options
        ),
        out,
    )


def count_tokens(
    spark: SparkSession, documents: str, out: str, *, tokenizer: str
) -> Report:
    """Count the bytes and tokens in each document."""
    counts_df = token_counts.count_tokens(
        spark.read.parquet(documents), token_counts.TokenCounter.load(tokenizer)
    )
    return _write(counts_df.select("doc_id", "n_bytes", "n_tokens"), out)


def encode(spark: SparkSession, documents: str, out: str, *, ranks: str) -> Report:
    """Replace each document's text with its token IDs, using a tiktoken ranks file."""
    codec = byte_bpe.BytePairCodec.load(ranks)
    return _write(
        byte_bpe.encode_texts(spark.read.parquet(documents), codec).drop("text"), out
    )


def shard(spark: SparkSession, documents: str, out: str, *, shards: int) -> Report:
    """Split the documents into shards of roughly equal byte size, one subdirectory per shard."""
    corpus_df = spark.read.parquet(documents)
    sharding.write_shards(corpus_df, shards, out)
    return {"folder": out, "rows": corpus_df.count()}


def tokenize(
    spark: SparkSession, documents: str, out: str, *, vocabulary: str
) -> Report:
    """Replace each document's text with its token IDs, using a Hugging Face tokenizers vocabulary."""
    codec = fragment_bpe.FragmentCodec.load(vocabulary)
    return _write(
        fragment_bpe.encode_texts(spark.read.parquet(documents), codec).drop("text"),
        out,
    )


def detokenize(
    spark: SparkSession, encoded: str, out: str, *, vocabulary: str
) -> Report:
    """Replace each document's token IDs with the decoded text."""
    decoded_text = fragment_bpe.decode_to_text(
        F.col("token_ids"), fragment_bpe.FragmentCodec.load(vocabulary)
    )
    return _write(
        spark.read.parquet(encoded).withColumn("text", decoded_text).drop("token_ids"),
        out,
    )


def audit_filters(
    spark: SparkSession, documents: str, out: str, *, labels: str, part: str = "lang"
) -> Report:
    """Report what each standard filter removes under every filter ordering."""
    corpus_df = spark.read.parquet(documents)
    labels_df = spark.read.parquet(labels)
    return _write(filter_audit.audit_standard_filters(corpus_df, labels_df, part), out)


def build_manifest(spark: SparkSession, documents: str, out: str) -> Report:
    """Write the Merkle manifest of a corpus and report its root hash."""
    manifest = Manifest.build(spark.read.parquet(documents), out)
    return {"folder": out, "rows": manifest.leaves.count(), "root": manifest.root}


def verify_manifest(
    spark: SparkSession, documents: str, out: str, *, manifest: str
) -> Report:
    """List the documents that were changed, added or removed since a manifest was built."""
    corpus_df = spark.read.parquet(documents)
    stored_manifest = Manifest(spark, manifest)
    unverified_df = stored_manifest.verify(corpus_df).where("NOT verified")
    findings_df = unverified_df.selectExpr(
        "doc_id", "source", "if(leaf IS NULL, 'added', 'changed') AS finding"
    )
    removed_df = stored_manifest.missing(corpus_df).selectExpr(
        "doc_id", "source", "'removed'"
    )
    return {**_write(findings_df.union(removed_df), out), "root": stored_manifest.root}


JOBS = (
    extract_text,
    identify_languages,
    judge_quality,
    drop_near_duplicates,
    drop_contaminated,
    list_secrets,
    mask_secrets,
    format_chats,
    count_tokens,
    encode,
    shard,
    tokenize,
    detokenize,
    audit_filters,
    build_manifest,
    verify_manifest,
)

ARGUMENT_HELP = {
    "pages": "Parquet with the column html",
    "documents": "Parquet with the columns doc_id and text",
    "turns": "Parquet with the columns conv_id, turn, role, and parts or text",
    "out": "a folder that does not exist yet",
    "labelled": "Parquet with doc_id, text and lang to learn from (default: the documents themselves)",
    "origin": "the column with each document's URL, host or path (default %(default)s)",
    "max_distance": "in how many bits the fingerprints of near copies may differ (default %(default)s)",
    "benchmark": "Parquet with the columns item_id and text",
    "span": "how many consecutive words make a passage (default %(default)s)",
    "findings": "reviewed output of list-secrets to learn from (default: made-up findings)",
    "tokenizer": "a .json file of tokenizers or a .model file of sentencepiece",
    "turns_per_segment": "cut conversations at multiples of this turn number (default: never)",
    "piece_chars": "start a new row at the first turn after this many characters (default: never)",
    "ranks": "a .tiktoken file",
    "shards": "how many shards to make",
    "vocabulary": "a .json file of tokenizers with byte-level BPE",
    "encoded": "Parquet with the column token_ids",
    "labels": "Parquet with the columns doc_id, quality and toxic",
    "part": "the column whose values are audited separately (default %(default)s)",
    "manifest": "the folder that build-manifest wrote",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its report as JSON."""
    parser = argparse.ArgumentParser(
        prog="python -m dockscout.llm", description=__doc__
    )
    add_commands(
        parser.add_subparsers(required=True, metavar="COMMAND").add_parser,
        JOBS,
        ARGUMENT_HELP,
    )
    arguments = vars(parser.parse_args(argv))
    job = arguments.pop("job")
    print(json.dumps(job(build_session(), **arguments)))


def _build_secret_model(
    corpus_df: DataFrame, findings: str | None
) -> secret_scan.SecretModel:
    return train_corpus_model(
        corpus_df, corpus_df.sparkSession.read.parquet(findings) if findings else None
    )


def _write(df: DataFrame, out: str) -> Report:
    df.write.parquet(out)
    return {"folder": out, "rows": df.sparkSession.read.parquet(out).count()}
