"""Format multimodal conversations for training.

A visitor flattens each turn's text, image, audio and document parts into one string with placeholders. It also records
the attachment and expanded token count for each placeholder, and the text spans included in the loss mask.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockscout.llm.text import sanitize_text
from dockscout.llm.token_counts import TokenCounter

PART_FIELDS = "type string, text string, uri string, width int, height int, seconds double, pages int"

_FORMATTED_SCHEMA = """segment bigint, piece int, n_turns int, text string,
    loss_spans array<struct<start: int, stop: int>>,
    attachments array<struct<position: int, type: string, uri: string, n_tokens: bigint>>, n_tokens bigint"""
_ROW_BATCH_SIZE = 256
_BATCH_CHARS = 16 << 20


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that renders each turn as ``turn_start``, role, ``content_start``, content, ``turn_end``.

    Control strings in a role or text are escaped with a backslash after their first character. Literal backslashes
    are doubled.
    """

    turn_start: str = "<|role|>"
    content_start: str = "<|content|>"
    turn_end: str = "</s>"
    image: str = "<|image|>"
    audio: str = "<|audio|>"
    document: str = "<|document|>"
    #: Strings that the template never emits, but that tokenizers treat as special tokens.
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "A control string needs two characters, no backslash and no opener after its first."
            )

    @property
    def placeholders(self) -> tuple[str, ...]:
        return self.image, self.audio, self.document

    @property
    def controls(self) -> tuple[str, ...]:
        return (
            self.turn_start,
            self.content_start,
            self.turn_end,
            *self.placeholders,
            *self.reserved,
        )

    @cached_property
    def _needs_escape(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, ("\\", *self.controls))))

    def escape(self, text: str) -> str:
        return self._needs_escape.sub(
            lambda match: f"{match[0][0]}\\{match[0][1:]}", text
        )

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text into ``(role, content)`` pairs. Attachments appear as their placeholders."""
        for turn in formatted.split(self.turn_end)[:-1]:
            role, _, content = turn.removeprefix(self.turn_start).partition(
                self.content_start
            )
            yield self.unescape(role), self.unescape(content)


@dataclass(frozen=True)
class MediaTokenRates:
    """Token rates of a model's media encoders, with defaults for attachments of unknown size."""

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256
    default_pixels: int = 448
    default_seconds: float = 30.0


@dataclass
class TranscriptBuilder:
    """Visitor that builds a formatted transcript from turns and their parts, in order."""

    template: ChatTemplate
    rates: MediaTokenRates
    n_turns: int = 0
    n_chars: int = 0
    chunks: list[str] = field(default_factory=list)
    loss_spans: list[tuple[int, int]] = field(default_factory=list)
    attachments: list[tuple[int, str, str | None, int]] = field(default_factory=list)
    _texts: list[str] = field(default_factory=list)
    _carries_loss: bool = False

    def visit_turn(self, role: str, parts: Iterable[dict | None]) -> None:
        self.n_turns += 1
        self._carries_loss = role in self.template.loss_roles
        self._write(
            self.template.turn_start
            + self.template.escape(role)
            + self.template.content_start
        )
        for part in filter(None, parts):
            self.visit_part(part)
        self._write_texts()
        self._write(self.template.turn_end)

    def visit_part(self, part: dict) -> None:
        """Dispatch on the part's type. Unknown types fall back to document if there is a ``uri``, otherwise to text."""
        handlers = {
            "text": self.visit_text,
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        handlers.get(
            part.get("type"),
            self.visit_document if part.get("uri") else self.visit_text,
        )(part)

    def visit_text(self, part: dict) -> None:
        self._texts.append(part.get("text") or "")

    def visit_image(self, part: dict) -> None:
        dimensions = (
            _size_or_default(part.get(dim), self.rates.default_pixels)
            for dim in ("width", "height")
        )
        n_patches = math.prod(
            math.ceil(pixels / self.rates.patch_pixels) for pixels in dimensions
        )
        self._attach("image", self.template.image, part, n_patches)

    def visit_audio(self, part: dict) -> None:
        seconds = _size_or_default(part.get("seconds"), self.rates.default_seconds)
        self._attach(
            "audio",
            self.template.audio,
            part,
            math.ceil(seconds * self.rates.tokens_per_second),
        )

    def visit_document(self, part: dict) -> None:
        pages = _size_or_default(part.get("pages"), 1)
        self._attach(
            "document", self.template.document, part, pages * self.rates.tokens_per_page
        )

    def _attach(
        self, media_type: str, placeholder: str, part: dict, n_tokens: int
    ) -> None:
        self._write_texts()
        self.attachments.append((self.n_chars, media_type, part.get("uri"), n_tokens))
        self._write(placeholder)

    def _write_texts(self) -> None:
        """Neighboring text parts are escaped together, or a control string could be smuggled in as two halves."""
        start = self.n_chars
        self._write(self.template.escape("".join(self._texts)))
        self._texts.clear()
        if self._carries_loss and self.n_chars > start:
            self.loss_spans.append((start, self.n_chars))

    def _write(self, text: str) -> None:
        self.chunks.append(text)
        self.n_chars += len(text)


def text_to_parts(text: Column) -> Column:
    """Build the ``parts`` array for a text-only turn. Null is treated as an empty string."""
    return F.array(
        F.struct(F.lit("text").alias("type"), sanitize_text(text).alias("text"))
    )


def segment_index(turn: Column, turns_per_segment: int | None) -> Column:
    return (
        F.floor(turn / turns_per_segment)
        if turns_per_segment
        else F.lit(0).cast("bigint")
    )


def format_conversations(
    turns: DataFrame,
    counter: TokenCounter,
    template: ChatTemplate = ChatTemplate(),
    rates: MediaTokenRates = MediaTokenRates(),
    turns_per_segment: int | None = None,
    piece_chars: int | None = None,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts``, an array of structs with any of ``PART_FIELDS``.

    Returns ``conv_id``, ``segment``, ``piece``, ``n_turns``, ``text``, ``loss_spans``, ``attachments`` and
    ``n_tokens``, which includes the text and the expanded attachments. Positions are zero-based code point offsets
    into ``text``.

    By default, each conversation produces one row regardless of its turn numbers. To split conversations that are too
    long for one task, set ``turns_per_segment`` to bucket turn numbers into independently formatted segments, and
    ``piece_chars`` to start a new piece at the first turn boundary after that many characters. Concatenating the texts
    in segment and piece order gives the full conversation.

    Null roles and texts are treated as empty strings, and null parts are skipped. Null turn numbers sort last. Turns
    with duplicate numbers are all kept, ordered by role and content. Rows with a null ``conv_id`` form a single
    conversation, and empty input returns an empty DataFrame.
    """
    segmented_df = turns.select(
        "conv_id",
        segment_index(F.col("turn"), turns_per_segment).alias("segment"),
        "turn",
        sanitize_text(F.col("role")).alias("role"),
        "parts",
    )
    schema = StructType.fromDDL(
        f"conv_id {segmented_df.schema['conv_id'].dataType.simpleString()}, {_FORMATTED_SCHEMA}"
    )
    arrow_schema = to_arrow_schema(schema)
    builder_factory = partial(TranscriptBuilder, template, rates)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in _batch_by_text_length(
            _format_pieces(
                iterate_rows(batches), builder_factory, piece_chars or math.inf
            )
        ):
            yield _add_text_token_counts(
                pa.RecordBatch.from_pylist(pieces, arrow_schema), template, counter
            )

    sort_keys = ("conv_id", "segment", F.asc_nulls_last("turn"), "role", "parts")
    sorted_df = segmented_df.repartition("conv_id", "segment").sortWithinPartitions(
        *sort_keys
    )
    return sorted_df.drop("turn").mapInArrow(format_partition, schema)


def iterate_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of Arrow batches as dicts, converting a small slice at a time to limit memory use."""
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            yield from batch.slice(start, _ROW_BATCH_SIZE).to_pylist()


def _format_pieces(
    turns: Iterator[dict],
    builder_factory: partial[TranscriptBuilder],
    piece_chars: float,
) -> Iterator[dict]:
    for (conv_id, segment), segment_turns in groupby(
        turns, itemgetter("conv_id", "segment")
    ):
        for piece in count():
            transcript = builder_factory()
            while transcript.n_chars < piece_chars and (
                turn := next(segment_turns, None)
            ):
                transcript.visit_turn(turn["role"], turn["parts"] or ())
            if not transcript.n_turns:
                break
            yield {
                "conv_id": conv_id,
                "segment": segment,
                "piece": piece,
                "n_turns": transcript.n_turns,
                "text": "".join(transcript.chunks),
                "loss_spans": transcript.loss_spans,
                "attachments": transcript.attachments,
                "n_tokens": sum(n_tokens for *_, n_tokens in transcript.attachments),
            }


def _batch_by_text_length(pieces: Iterator[dict]) -> Iterator[list[dict]]:
    batch, n_chars = [], 0
    for piece in pieces:
        batch.append(piece)
        n_chars += len(piece["text"])
        if n_chars >= _BATCH_CHARS:
            yield batch
            batch, n_chars = [], 0
    if batch:
        yield batch


def _add_text_token_counts(
    pieces: pa.RecordBatch, template: ChatTemplate, counter: TokenCounter
) -> pa.RecordBatch:
    text_only = pc.replace_substring_regex(
        pieces["text"], "|".join(map(re.escape, template.placeholders)), ""
    )
    n_tokens = pc.add(pieces["n_tokens"], counter.count(text_only))
    return pieces.set_column(
        pieces.schema.get_field_index("n_tokens"), "n_tokens", n_tokens
    )


def _size_or_default(size: float | None, default: float) -> float:
    """Return ``size``, or ``default`` if it is missing or out of range."""
    return size if size is not None and 0 < size < 2**31 else default
