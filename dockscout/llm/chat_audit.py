"""Parse formatted conversations to verify that formatting is lossless and the loss mask covers the right text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockscout.llm.chat import (
    ChatTemplate,
    format_conversations,
    iterate_rows,
    segment_index,
)
from dockscout.llm.token_counts import TokenCounter
from dockscout.operators.frames import materialize_lookup

TURNS_PER_SEGMENT = 1024
PIECE_CHARS = 1 << 20

_DIGEST_SCHEMA = """n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint,
    n_attachments bigint, n_tokens bigint"""
_DIGEST_BATCH_SIZE = 10_000


def audit_formatting(
    turns: DataFrame,
    counter: TokenCounter,
    template: ChatTemplate = ChatTemplate(),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Run ``format_conversations``, parse its output, and return digests and totals for each ``conv_id``.

    ``turns_sha256`` hashes each turn's role and content, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text included in the loss mask. The other columns are totals.

    Hashing requires ordered input, so the few multi-segment conversations are repartitioned by ``conv_id`` after
    formatting and streamed through their task one piece at a time. All others are shuffled only once.
    """
    segment = segment_index(F.col("turn"), turns_per_segment)
    turns = turns.select(
        "conv_id", "turn", "role", "parts", F.struct("conv_id").alias("conversation")
    )
    multi_segment_keys = materialize_lookup(
        turns.where(~segment.eqNullSafe(0)).select("conversation").distinct()
    )

    def format_subset(join_type: str) -> DataFrame:
        subset_df = turns.join(multi_segment_keys, "conversation", join_type)
        return format_conversations(
            subset_df,
            counter,
            template,
            turns_per_segment=turns_per_segment,
            piece_chars=PIECE_CHARS,
        )

    multi_segment_df = format_subset("left_semi").repartition("conv_id")
    multi_segment_df = multi_segment_df.sortWithinPartitions(
        "conv_id", F.asc_nulls_last("segment"), "piece"
    )
    return _compute_digests(format_subset("left_anti"), template).unionByName(
        _compute_digests(multi_segment_df, template)
    )


def _compute_digests(pieces: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute digests per conversation. Its pieces must be contiguous and in order within one partition."""
    schema = StructType([pieces.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(iterate_rows(batches), itemgetter("conv_id"))
        digests = (
            {"conv_id": conv_id} | _digest_conversation(rows, template)
            for conv_id, rows in conversations
        )
        for digest_batch in batched(digests, _DIGEST_BATCH_SIZE):
            yield pa.RecordBatch.from_pylist(digest_batch, arrow_schema)

    return pieces.mapInArrow(digest_partition, schema)


def _digest_conversation(pieces: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(
        ("n_turns", "loss_chars", "formatted_chars", "n_attachments", "n_tokens"), 0
    )
    for piece in pieces:
        for role, content in template.parse(piece["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            totals["n_turns"] += 1
        for span in piece["loss_spans"]:
            loss_text = template.unescape(piece["text"][span["start"] : span["stop"]])
            loss_hash.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(piece["text"])
        totals["n_attachments"] += len(piece["attachments"])
        totals["n_tokens"] += piece["n_tokens"]
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
