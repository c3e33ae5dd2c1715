"""Token counts of whole texts, by the tokenizer's own library, without ever keeping the tokens.

Texts are cut at the spaces and line breaks that no token crosses. Each distinct piece of a batch is encoded once, in
library calls that are balanced by bytes, and only the lengths come back. A piece that is still long, as in Chinese or
minified code, is encoded in overlapping windows, which are joined at a token that the tokenizer makes in both. For BPE
that is exact: tokens are the encoding of their text if every two neighbors are that of theirs.
"""

from __future__ import annotations

import os
from abc import ABC, abstractmethod
from itertools import takewhile
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dockscout.llm.batches import split_by_size, map_batches, prefix_sums, utf8_bytes
from dockscout.llm.text import byte_count, sanitize_text

BATCH_BYTES = 32 << 20
_MAX_ENCODE_CALL_BYTES = 256 << 10
_WINDOW_CHARS = 32 << 10
# An overlap holds several of the longest tokens, and may have to move by one of them to fall in step with a long run.
_OVERLAP_CHARS = 1024
_OVERLAP_SHIFTS = 256

# The UTF-8 bytes that can begin white space, a control character or SentencePiece's own mark for a space.
_IS_BLANK_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3, 0xEF]
)
_PROBE_TEXTS = (
    "It's one of the 1,024 naïve tests :  of a (safe) cut. ",
    "I 'll see 東京 and New York",
    "end.\nNext\nline",
)


class TokenCounter(ABC):
    """Counts as the library does with no special tokens added, no truncation and no padding."""

    #: The bytes at which a text may be cut, where they stand alone between two words.
    separators = b" \n"
    #: Whether the library puts a space in front of each text, which then stands in for the space at a cut.
    restores_space = False

    def __init__(self) -> None:
        # A vocabulary whose tokens span a separator shows it on the probes, and is then not cut there.
        probes = pa.array(_PROBE_TEXTS)
        whole = self.lengths(list(_PROBE_TEXTS))
        self.separators = bytes(
            byte
            for byte in self.separators
            if self._count(probes, [byte]).tolist() == whole
        )

    @staticmethod
    def load(path: str) -> TokenCounter:
        """Read a ``.json`` file with tokenizers, or a ``.model`` file with sentencepiece."""
        if path.endswith(".json"):
            return TokenizersCounter(Tokenizer.from_file(path))
        if path.endswith(".model"):
            return SentencePieceCounter(SentencePieceProcessor(model_file=path))
        raise ValueError(f"Expected a .json or .model tokenizer, not {path}")

    @abstractmethod
    def lengths(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text, from one call of the library."""

    @abstractmethod
    def ids(self, text: str) -> list[int]:
        """The tokens of one text, from one call of the library."""

    def count(self, texts: pa.Array) -> pa.Array:
        """The number of tokens of each text, none of which may be null."""
        return pa.array(self._count(texts, list(self.separators)))

    def _count(self, texts: pa.Array, separators: list[int]) -> np.ndarray:
        data, bounds = utf8_bytes(texts)
        cuts = _find_safe_split_points(data, bounds, separators)
        edges = np.sort(
            np.concatenate(
                [bounds, cuts, cuts + 1] if self.restores_space else [bounds, cuts]
            )
        )
        pieces = pa.LargeStringArray.from_buffers(
            len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data)
        )
        pieces = pieces.dictionary_encode()
        calls = split_by_size(pieces.dictionary, _MAX_ENCODE_CALL_BYTES)
        lengths = np.concatenate(
            [self._bounded_lengths(call.to_pylist()) for call in calls]
        )
        lengths = lengths[pieces.indices.to_numpy()]
        if self.restores_space:
            lengths[np.searchsorted(edges, cuts)] = 0
        return np.diff(prefix_sums(lengths)[np.searchsorted(edges, bounds)])

    def _bounded_lengths(self, pieces: list[str]) -> list[int]:
        """A piece that exceeds the bytes of a call comes alone."""
        return (
            self.lengths(pieces)
            if len(pieces) > 1
            else [self._count_in_windows(*pieces)]
        )

    def _count_in_windows(self, text: str) -> int:
        """Add up the windows and take off their overlaps. A window that no overlap agrees with is widened."""
        total, start, stop = 0, 0, _WINDOW_CHARS
        window = self.ids(text[:stop])
        while stop < len(text):
            for cut in range(
                stop - _OVERLAP_CHARS, stop - _OVERLAP_CHARS + _OVERLAP_SHIFTS
            ):
                overlap = self.ids(text[cut:stop])
                if (shared := _common_prefix_length(window[::-1], overlap[::-1])) > len(
                    overlap
                ) // 2:
                    following = self.ids(text[cut : cut + _WINDOW_CHARS])
                    if (
                        shared + _common_prefix_length(overlap, following)
                        > len(overlap) + 1
                    ):
                        total += len(window) - len(overlap)
                        window = following
                        start = cut
                        stop = cut + _WINDOW_CHARS
                        break
            else:
                stop += stop - start
                window = self.ids(text[start:stop])
        return total + len(window)


class TokenizersCounter(TokenCounter):
    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added = tokenizer.get_added_tokens_decoder().values()
        if any(
            token.rstrip or token.content.split() != [token.content] for token in added
        ):
            self.separators = b""
        super().__init__()

    def lengths(self, texts: list[str]) -> list[int]:
        # A task has one core. The library would start a thread for each core of the machine, and double the work.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return [
            len(encoding)
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class SentencePieceCounter(TokenCounter):
    separators = b" "
    restores_space = True

    def __init__(self, processor: SentencePieceProcessor):
        self._processor = processor
        super().__init__()

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self._processor.encode(texts, num_threads=1)]

    def ids(self, text: str) -> list[int]:
        return self._processor.encode(text)


def count_tokens(
    documents: DataFrame, counter: TokenCounter, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` of ``text`` to every row, replacing columns of these names.

    A null or empty text has none of either. Special strings in a text count as the library counts them by default.
    Repeated rows all stay, and an empty table stays empty.
    """
    text = F.col("text")
    n_tokens = map_batches(sanitize_text(text), counter.count, "bigint", batch_bytes)
    return documents.withColumns({"n_bytes": byte_count(text), "n_tokens": n_tokens})


def _common_prefix_length(one: list[int], other: list[int]) -> int:
    return sum(1 for _ in takewhile(bool, map(eq, one, other)))


def _find_safe_split_points(
    data: np.ndarray, bounds: np.ndarray, separators: list[int]
) -> np.ndarray:
    """The positions of separators that stand between two visible characters of one text."""
    is_bound = np.zeros(len(data) + 1, bool)
    is_bound[bounds] = True
    cuts = np.flatnonzero(
        np.isin(np.arange(256), separators)[data] & ~is_bound[:-1] & ~is_bound[1:]
    )
    previous = cuts - 1
    for _ in range(3):
        previous -= data[previous] & 0xC0 == 0x80
    return cuts[
        ~_IS_BLANK_LEAD_BYTE[data[previous]] & ~_IS_BLANK_LEAD_BYTE[data[cuts + 1]]
    ]
