"""Queries that run each corpus operator on its full table, summarizing texts and token lists as counts and digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscout.llm import fragment_bpe
from dockscout.llm.byte_bpe import BytePairCodec, round_trip
from dockscout.llm.chat import text_to_parts
from dockscout.llm.chat_audit import audit_formatting
from dockscout.llm.decontamination import find_contamination
from dockscout.llm.filter_audit import audit_standard_filters
from dockscout.llm.html_text import extract_main_text
from dockscout.llm.inputs import read_corpus_table, resolve_tokenizer_path
from dockscout.llm.language_id import identify_languages, train_language_model
from dockscout.llm.quality_rules import apply_quality_rules
from dockscout.llm.secret_scan import scan_secrets
from dockscout.llm.secret_seeds import train_corpus_model
from dockscout.llm.sharding import assign_shards, record_size
from dockscout.llm.simhash import find_near_duplicates
from dockscout.llm.token_counts import TokenCounter, count_tokens

COUNTING_VOCABULARY = "byte_bpe_50k.json"
ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 512
NUM_SHARDS = 24


def is_held_out() -> Column:
    """Return a predicate for the third of documents held out from training. A null ``doc_id`` is never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and the benchmark items it matches."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate and secret counts, its secret spans and a digest of its redacted text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return scan_secrets(documents, train_corpus_model(documents)).selectExpr(
        "doc_id",
        "n_candidates",
        "bigint(size(secrets)) AS n_secrets",
        "size(secrets) > 0 AS has_secret",
        "array_join(transform(secrets, secret -> concat(secret.start, '-', secret.stop)), ',') AS secret_spans",
        "sha2(redacted, 256) AS redacted_sha256",
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation and audit what can be parsed back from the result."""
    return format_and_audit(read_corpus_table(spark, data_dir, "conversations"))


def format_and_audit(turns: DataFrame) -> DataFrame:
    """Format plain ``text`` turns and return each conversation's counts and digests of its turns and loss mask."""
    counter = TokenCounter.load(resolve_tokenizer_path(COUNTING_VOCABULARY))
    return audit_formatting(
        turns.withColumn("parts", text_to_parts(F.col("text"))), counter
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the held-out split."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = train_language_model(documents.where(~is_held_out()))
    return identify_languages(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest ID in its connected component.

    Documents are linked when their fingerprints are within a Hamming distance of four.
    """
    groups = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counter = TokenCounter.load(resolve_tokenizer_path(COUNTING_VOCABULARY))
    token_counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), counter
    )
    return token_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document and its source host against the quality rules."""
    return apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of approximately equal byte size."""
    checksum = F.coalesce(F.crc32(F.col("text").cast("string")), F.lit(0))
    columns = [
        "doc_id",
        record_size().alias("size"),
        checksum.alias("text_crc32"),
        F.lit("bytes").alias("law"),
    ]
    assignments = assign_shards(
        read_corpus_table(spark, data_dir, "documents"), NUM_SHARDS, columns
    )
    return assignments.withColumn("grown_shard", F.lit(None).cast("int"))


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token IDs and decoded bytes."""
    return encode_and_verify(read_corpus_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def encode_and_verify(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, digests of the token IDs and decoded bytes, and ``token_ids`` for each row."""
    codec = BytePairCodec.load(resolve_tokenizer_path(ENCODING_VOCABULARY))
    token_ids = F.col("token_ids")
    return round_trip(documents.select("doc_id", "text"), codec).select(
        "doc_id",
        F.size(token_ids).cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(token_ids.cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        token_ids,
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of five quality filters removes per language, for all 120 filter orderings."""
    return audit_standard_filters(
        *(
            read_corpus_table(spark, data_dir, table)
            for table in ("documents", "labels")
        )
    )


def fragment_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token IDs and decoded text, using a ``tokenizers`` vocabulary."""
    codec = fragment_bpe.FragmentCodec.load(resolve_tokenizer_path(COUNTING_VOCABULARY))
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return fragment_bpe.round_trip(documents, codec).selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
