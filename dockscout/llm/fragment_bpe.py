"""Byte-level BPE that loads a ``tokenizers`` file and reproduces the library's ids by splitting at forced boundaries.

Two bytes that are never adjacent in any vocabulary token can never be merged, so it is always safe to split between
them. Together with the pre-tokenizer's splits, this yields short fragments that repeat far more often than words do,
especially in scripts without spaces and in encoded data. Each batch's fragments are deduplicated and encoded
independently, and the resulting ids are concatenated.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockscout.kernels.arrays import group_into_lists, run_start_mask, flatten_lists
from dockscout.llm.batches import map_batches, utf8_bytes
from dockscout.llm.pretokenizer import ByteLevelSplitter
from dockscout.llm.text import sanitize_text
from dockscout.operators.frames import with_columns_evaluated_once

BATCH_BYTES = 4 << 20

# Bytes that a byte-level vocabulary maps to their own code point. The rest map, in order, to code points from 256 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class FragmentCodec:
    """BPE encoder and decoder for Arrow arrays. ``merges`` are in priority order; ``added_tokens`` are never split."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        added_tokens: Mapping[bytes, int],
    ):
        if any(bytes([byte]) not in ids for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        rank_by_token = {
            left + right: rank for rank, (left, right) in enumerate(merges)
        }
        if any(
            rank_by_token.get(token, -1) > rank
            for rank, pair in enumerate(merges)
            for token in pair
        ):
            raise ValueError("A merge must come after those that make its two halves.")

        self._splitter = ByteLevelSplitter()
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        self._may_join = np.zeros((256, 256), bool)
        for first, second in {pair for token in ids for pair in pairwise(token)}:
            self._may_join[first, second] = True

        merge_rules = [
            (ids[left], ids[right], ids[left + right]) for left, right in merges
        ]
        left, right, self._merged_ids = np.array(merge_rules, np.int32).reshape(-1, 3).T
        # Append a sentinel key that sorts last and ranks after all merges; it represents every unmergeable pair.
        keys = np.append(_pair_keys(left, right), np.iinfo(np.int64).max)
        self._pair_ranks = np.argsort(keys).astype(np.int32)
        self._no_merge = len(merges)
        self._pair_keys = keys[self._pair_ranks]

        self._added_ids = dict(added_tokens)
        self._added_pattern = re.compile(
            b"|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
        )
        token_by_id = {
            token_id: token
            for vocab in (ids, added_tokens)
            for token, token_id in vocab.items()
        }
        self._tokens = pa.array(
            [
                token_by_id.get(token_id, b"")
                for token_id in range(max(token_by_id) + 1)
            ],
            pa.binary(),
        )

    @classmethod
    def load(cls, path: str) -> FragmentCodec:
        """Load a plain byte-level BPE ``.json`` file, ignoring its truncation, padding and template settings."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        if unsupported := _find_unsupported_settings(config):
            raise ValueError(
                f"{path} is not plain byte-level BPE: {', '.join(unsupported)}"
            )
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        byte_by_code_point = dict(enumerate(non_printable, start=256))
        alphabet = set(map(chr, (*_PRINTABLE_BYTES, *byte_by_code_point)))

        def to_bytes(token: str) -> bytes:
            return token.translate(byte_by_code_point).encode("latin-1")

        model = config["model"]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            {
                to_bytes(token): token_id
                for token, token_id in model["vocab"].items()
                if alphabet.issuperset(token)
            },
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            {token.encode(): token_id for token, token_id in added_tokens.items()},
        )

    def fragments(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into byte fragments at its forced boundaries. Texts must not be null."""
        data, offsets = utf8_bytes(texts)
        added_spans = self._added_spans(data, offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[added_spans] = True
        is_boundary[:-1] = self._splitter.piece_starts(data, is_boundary[:-1])
        is_boundary[1:-1] |= ~self._may_join[data[:-1], data[1:]]
        for start, stop in added_spans:
            is_boundary[start + 1 : stop] = False
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        values = pa.Array.from_buffers(
            pa.binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(boundaries, offsets).astype(np.int32), values
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. Texts must not be null."""
        fragments = self.fragments(texts)
        distinct = fragments.values.dictionary_encode()
        ids = self._encode_fragments(distinct.dictionary).take(distinct.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(fragments.offsets), ids.values)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids. As in ``tokenizers``, unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        row_idx, ids = flatten_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        is_known = (ids >= 0) & (ids < len(self._tokens))
        joined = pc.binary_join(
            group_into_lists(
                row_idx[is_known], self._tokens.take(ids[is_known]), len(id_lists)
            ),
            b"",
        )
        texts = [data.decode(errors="replace") for data in joined.to_pylist()]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    def _added_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the ``(start, stop)`` byte spans of added tokens, using leftmost-longest matching."""
        text_spans = pairwise(offsets.tolist()) if self._added_ids else ()
        spans = [
            match.span()
            for start, stop in text_spans
            for match in self._added_pattern.finditer(data, start, stop)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _encode_fragments(self, fragments: pa.BinaryArray) -> pa.ListArray:
        """Run BPE on all fragments in one flat array, removing each fragment once it has no mergeable pair left."""
        added_idx = (
            pc.index_in(fragments, pa.array(list(self._added_ids), pa.binary()))
            .fill_null(-1)
            .to_numpy()
        )
        finished = [
            (
                np.flatnonzero(added_idx >= 0),
                np.array(list(self._added_ids.values()), np.int32)[
                    added_idx[added_idx >= 0]
                ],
            )
        ]
        data, offsets = utf8_bytes(fragments.filter(added_idx < 0))
        fragment_idx = np.repeat(
            np.flatnonzero(added_idx < 0).astype(np.int32), np.diff(offsets)
        )
        ids = self._byte_ids[data]
        ranks = self._ranks_at(np.arange(len(ids)), fragment_idx, ids)
        while len(ids):
            starts = np.flatnonzero(run_start_mask(fragment_idx))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ids))
            )
            active = min_ranks != self._no_merge
            finished.append((fragment_idx[~active], ids[~active]))
            pos = _drop_overlapping_pairs(np.flatnonzero(active & (ranks == min_ranks)))
            ids[pos], ranks[pos], ranks[pos - 1], active[pos + 1] = (
                self._merged_ids[ranks[pos]],
                -1,
                -1,
                False,
            )
            fragment_idx = fragment_idx[active]
            ids = ids[active]
            ranks = ranks[active]
            stale = np.flatnonzero(ranks < 0)
            ranks[stale] = self._ranks_at(stale, fragment_idx, ids)
        fragment_idx, ids = map(np.concatenate, zip(*finished))
        order = np.argsort(fragment_idx, kind="stable")
        return group_into_lists(
            fragment_idx[order], pa.array(ids[order]), len(fragments)
        )

    def _ranks_at(
        self, positions: np.ndarray, fragment_idx: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of each token at ``positions`` paired with the next token in the same fragment."""
        next_positions = np.minimum(positions + 1, len(ids) - 1)
        keys = _pair_keys(ids[positions], ids[next_positions])
        key_idx = np.searchsorted(self._pair_keys, keys)
        can_merge = (
            (self._pair_keys[key_idx] == keys)
            & (fragment_idx[positions] == fragment_idx[next_positions])
            & (positions < next_positions)
        )
        return np.where(can_merge, self._pair_ranks[key_idx], self._no_merge)


def encode_texts(
    documents: DataFrame, codec: FragmentCodec, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Tokenize the full ``text`` of each row into a ``token_ids`` column, replacing any existing one.

    Null or empty text produces no ids, and invalid UTF-8 is read as U+FFFD. An added token in the text is encoded as
    its id. Duplicate rows are preserved, empty input gives empty output, and no shuffle is needed.
    """
    token_ids = map_batches(
        sanitize_text(F.col("text")), codec.encode, "array<int>", batch_bytes
    )
    return with_columns_evaluated_once(documents.drop("token_ids"), token_ids=token_ids)


def decode_to_text(
    token_ids: Column, codec: FragmentCodec, batch_bytes: int = BATCH_BYTES
) -> Column:
    """Decode an array of token ids to text, including added tokens. The result is null only if the array is null."""
    return map_batches(token_ids, codec.decode, "string", batch_bytes // 4)


def round_trip(
    documents: DataFrame, codec: FragmentCodec, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Like ``encode_texts``, but add the ids as ``packed_ids`` (little-endian uint32) and their ``decoded`` text."""

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = codec.encode(texts)
        buffers = (4 * ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4"))
        packed = pa.Array.from_buffers(
            pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
        )
        return pa.StructArray.from_arrays(
            [packed, codec.decode(ids)], ["packed_ids", "decoded"]
        )

    result = map_batches(
        sanitize_text(F.col("text")),
        encode_and_decode,
        "packed_ids binary, decoded string",
        batch_bytes,
    )
    return documents.drop("packed_ids", "decoded").select(
        "*", F.inline(F.array(result))
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each run of consecutive positions (as in ``aaaa``)."""
    indices = np.arange(len(positions))
    run_start = np.maximum.accumulate(
        np.where(run_start_mask(positions - indices), indices, 0)
    )
    return positions[(indices - run_start) % 2 == 0]


def _find_unsupported_settings(config: dict) -> list[str]:
    """List the settings that would make ``tokenizers`` encode or decode differently from this module."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    checks = {
        "normalizer": config["normalizer"],
        "pre_tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
        "decoder": (config["decoder"] or {}).get("type") != "ByteLevel",
        "model": model.get("type", "BPE") != "BPE",
        **{option: model.get(option) for option in model_options},
        **{
            option: any(token[option] for token in config["added_tokens"])
            for option in token_options
        },
    }
    return [name for name, is_unsupported in checks.items() if is_unsupported]
