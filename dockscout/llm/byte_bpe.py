"""Byte-level BPE tokenizer that loads a ranks file and produces the same token ids as tiktoken.

The distinct pre-tokenized pieces of a batch are bucketed by length into padded matrices. Each step merges the leftmost
lowest-rank pair in every row, shrinks the matrix by one column and drops finished rows. Only the two pairs adjacent to
each merge are looked up again in a hash table.
"""

from __future__ import annotations

import base64
import heapq
import sys
from array import array
from collections.abc import Iterator, Mapping
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockscout.kernels.arrays import group_into_lists
from dockscout.llm.batches import map_batches, prefix_sums
from dockscout.llm.text import code_points, all_unicode_chars, sanitize_text
from dockscout.operators.frames import with_columns_evaluated_once

# GPT-2 pre-tokenization pattern: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BATCH_BYTES = 1 << 20

# Matrix merging takes one step per column, so the rare pieces longer than the largest bucket use a heap instead.
_BUCKET_WIDTHS = np.array([4, 8, 12, 16, 24, 32, 64, 128, 256, 512])
_PIECE_BATCH_SIZE = 1 << 16
_NO_RANK = np.iinfo(np.int32).max
_PADDING = -1
_CHARACTER_CLASS = regex.compile(r"\\[pP]\{\w+\}|\\[sdw]")


class MergeRankTable:
    """Linear-probing hash table that maps a pair of token ids to the rank of the merged token."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray):
        self._bits = (4 * len(ranks) + 1).bit_length()
        self._keys = np.zeros(1 << self._bits, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_RANK, np.int32)
        keys, slots = self._hash(left, right)
        while len(keys):
            is_free = self._ranks[slots] == _NO_RANK
            self._keys[slots[is_free]] = keys[is_free]
            inserted = is_free & (self._keys[slots] == keys)
            self._ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = self._next(slots[~inserted])

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``_NO_RANK`` if the pair cannot be merged or includes padding."""
        keys, slots = self._hash(left.ravel(), right.ravel())
        pending = np.arange(len(keys))
        while len(pending):
            probe_slots = slots[pending]
            pending = pending[
                (self._keys[probe_slots] != keys[pending])
                & (self._ranks[probe_slots] != _NO_RANK)
            ]
            slots[pending] = self._next(slots[pending])
        return self._ranks[slots].reshape(left.shape)

    def _hash(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return keys, (hashes >> np.uint64(64 - self._bits)).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) % len(self._keys)


class BytePairCodec:
    """BPE encoder and decoder for Arrow arrays. A token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._stand_ins = _stand_ins(set(_CHARACTER_CLASS.findall(pattern)))
        self._is_disputed = np.isin(
            np.arange(sys.maxunicode + 1), list(self._stand_ins)
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
        )
        merges = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        self._pairs = MergeRankTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
        """Load a ``.tiktoken`` file, in which each line holds a base64-encoded token and its rank."""
        with open(path, "rb") as lines:
            entries = [line.split() for line in lines if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text into a list of token ids. Texts must not be null."""
        chunks_per_text = [list(self._split(text)) for text in texts.to_pylist()]
        pieces = pa.chunked_array(
            [chunk for chunks in chunks_per_text for chunk in chunks], pa.string()
        )
        pieces = pieces.combine_chunks().dictionary_encode()
        ids = self._encode_pieces(pieces.dictionary.cast(pa.binary())).take(
            pieces.indices
        )
        piece_offsets = prefix_sums(
            [sum(map(len, chunks)) for chunks in chunks_per_text]
        )
        return pa.ListArray.from_arrays(ids.offsets.take(piece_offsets), ids.values)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. A null list, or one with a null or unknown id, decodes to null."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        offsets = prefix_sums(id_lists.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )

    def _split(self, text: str) -> Iterator[pa.Array]:
        """Pre-tokenize a text into pieces. Long texts are batched to limit the number of Python objects in memory."""
        needs_substitution = (
            not text.isascii() and np.take(self._is_disputed, code_points(text)).any()
        )
        if len(text) <= _PIECE_BATCH_SIZE and not needs_substitution:
            yield pa.array(self._pattern.findall(text), pa.string())
        else:
            matches = self._pattern.finditer(
                text.translate(self._stand_ins) if needs_substitution else text
            )
            for pieces in batched(
                (text[match.start() : match.end()] for match in matches),
                _PIECE_BATCH_SIZE,
            ):
                yield pa.array(pieces, pa.string())

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode pieces with BPE. A piece in the vocabulary maps directly to its id, even if merges cannot reach it."""
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        lengths = pc.binary_length(pieces).to_numpy()
        buckets = np.searchsorted(_BUCKET_WIDTHS, lengths)
        piece_indices = [np.flatnonzero(vocab_ids >= 0)]
        ids = [vocab_ids[vocab_ids >= 0]]
        for bucket in np.unique(buckets[vocab_ids < 0]):
            bucket_rows = np.flatnonzero((buckets == bucket) & (vocab_ids < 0))
            merge = (
                self._merge_in_matrix
                if bucket < len(_BUCKET_WIDTHS)
                else self._merge_with_heaps
            )
            for rows, tokens in merge(pieces.take(bucket_rows)):
                piece_indices.append(bucket_rows[rows])
                ids.append(tokens)
        piece_indices = np.concatenate(piece_indices)
        ids = np.concatenate(ids)
        order = np.argsort(piece_indices, kind="stable")
        return group_into_lists(
            piece_indices[order], pa.array(ids[order], pa.int32()), len(pieces)
        )

    def _merge_in_matrix(
        self, pieces: pa.BinaryArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply vectorized merges, yielding parallel arrays of piece indices and token ids as pieces finish."""
        tokens = self._padded_bytes(pieces)
        piece_indices = np.arange(len(pieces))
        ranks = self._pairs.rank_of(tokens[:, :-1], tokens[:, 1:])
        while len(tokens):
            merge_pos = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(ranks)), merge_pos]
            active = merged_ids != _NO_RANK
            finished = tokens[~active]
            rows, columns = np.nonzero(finished != _PADDING)
            yield piece_indices[~active][rows], finished[rows, columns]

            tokens = _compact(tokens, active, merge_pos)
            ranks = _compact(ranks, active, merge_pos)
            piece_indices = piece_indices[active]
            merge_pos = merge_pos[active]
            merged_ids = merged_ids[active]
            rows = np.arange(len(tokens))
            tokens[rows, merge_pos] = merged_ids
            ranks[rows, merge_pos - 1] = self._pairs.rank_of(
                tokens[rows, merge_pos - 1], merged_ids
            )
            ranks[rows, merge_pos] = self._pairs.rank_of(
                merged_ids, tokens[rows, merge_pos + 1]
            )

    def _padded_bytes(self, pieces: pa.BinaryArray) -> np.ndarray:
        """Build a matrix with one row of byte ids per piece, padded on both sides so every token has two neighbors."""
        lengths = pc.binary_length(pieces).to_numpy()
        tokens = np.full((len(pieces), lengths.max() + 2), _PADDING, np.int32)
        data = np.frombuffer(pieces.buffers()[2], np.uint8, lengths.sum())
        tokens[:, 1:-1][np.arange(lengths.max()) < lengths[:, None]] = self._byte_ids[
            data
        ]
        return tokens

    def _merge_with_heaps(
        self, pieces: pa.BinaryArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for row, piece in enumerate(pieces.to_pylist()):
            ids = np.fromiter(_merge_long_piece(piece, self._ranks), np.int32)
            yield np.full(len(ids), row), ids


def encode_texts(
    documents: DataFrame, codec: BytePairCodec, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, replacing any existing column of that name.

    Null or empty text yields an empty array. Special tokens are encoded as ordinary text. Duplicate rows are
    preserved, and empty input returns an empty DataFrame.
    """
    token_ids = map_batches(
        sanitize_text(F.col("text")), codec.encode, "array<int>", batch_bytes
    )
    return with_columns_evaluated_once(documents.drop("token_ids"), token_ids=token_ids)


def decode_to_bytes(
    token_ids: Column, codec: BytePairCodec, batch_bytes: int = BATCH_BYTES
) -> Column:
    """Decode an array of token ids to bytes. Returns null if the array is null or has an out-of-vocabulary id."""
    return map_batches(token_ids, codec.decode, "binary", batch_bytes // 4)


def round_trip(
    documents: DataFrame, codec: BytePairCodec, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``token_ids`` as ``encode_texts`` does, and decode them into a binary ``decoded`` column in the same pass."""

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        token_ids = codec.encode(texts)
        return pa.StructArray.from_arrays(
            [token_ids, codec.decode(token_ids)], ["token_ids", "decoded"]
        )

    result = map_batches(
        sanitize_text(F.col("text")),
        encode_and_decode,
        "token_ids array<int>, decoded binary",
        batch_bytes,
    )
    return documents.drop("token_ids", "decoded").select("*", F.inline(F.array(result)))


def _stand_ins(char_classes: set[str]) -> dict[int, int]:
    """Map each code point that ``regex`` and tiktoken classify differently to a substitute for pre-tokenization.

    Both libraries put the substitute in the character classes that tiktoken assigns to the original. They follow
    different Unicode versions, so each is probed at runtime.
    """
    characters = all_unicode_chars()
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    regex_masks, tiktoken_masks = np.zeros((2, sys.maxunicode + 1), np.int64)
    for bit, char_class in enumerate(char_classes):
        probe = tiktoken.Encoding(
            "probe", pat_str=char_class, mergeable_ranks=byte_ranks, special_tokens={}
        )
        tiktoken_masks[
            code_points(probe.decode(probe.encode_ordinary(characters)))
        ] |= (1 << bit)
        regex_masks[
            code_points("".join(regex.findall(f"{char_class}+", characters)))
        ] |= (1 << bit)
    # Pick the highest code point for each class bitmask, as it is the least likely to be a literal in the pattern.
    candidates = np.flatnonzero(regex_masks == tiktoken_masks)[::-1]
    unique_masks, first_indices = np.unique(
        tiktoken_masks[candidates], return_index=True
    )
    substitutes = dict(zip(unique_masks.tolist(), candidates[first_indices].tolist()))
    return {
        cp: substitutes[tiktoken_masks[cp]]
        for cp in np.flatnonzero(regex_masks != tiktoken_masks).tolist()
    }


def _compact(
    matrix: np.ndarray, row_mask: np.ndarray, drop_columns: np.ndarray
) -> np.ndarray:
    """Select the rows in ``row_mask`` and remove one cell from each, at the row's index in ``drop_columns``."""
    width = matrix.shape[1]
    cell_mask = row_mask[:, None] & (np.arange(width) != drop_columns[:, None])
    return matrix[cell_mask].reshape(-1, width - 1)


def _merge_long_piece(piece: bytes, ranks: Mapping[bytes, int]) -> Iterator[int]:
    """Merge with a heap in ``O(n log n)``, in the same order as the matrix path. Tokens are keyed by start offset."""
    size = len(piece)
    token_end = array("q", range(1, size + 2))
    prev_start = array("q", range(-1, size))

    def get_priority(start: int) -> int | None:
        """Pack the rank and offset of the current pair at ``start`` into one int, or return None if it cannot merge."""
        is_pair = start >= 0 and start < token_end[start] < size
        rank = (
            ranks.get(piece[start : token_end[token_end[start]]]) if is_pair else None
        )
        return None if rank is None else rank * size + start

    heap = sorted(
        entry for entry in map(get_priority, range(size)) if entry is not None
    )
    while heap:
        entry = heapq.heappop(heap)
        if get_priority(start := entry % size) == entry:
            middle = token_end[start]
            stop = token_end[token_end[start]]
            token_end[start], token_end[middle], prev_start[stop] = stop, middle, start
            for new_entry in {get_priority(prev_start[start]), get_priority(start)} - {
                None
            }:
                heapq.heappush(heap, new_entry)
    return (
        ranks[piece[start : token_end[start]]]
        for start in range(size)
        if start < token_end[start]
    )
