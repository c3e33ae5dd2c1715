"""Locate item boundaries in a JSON document whose chunks are processed by independent tasks.

A chunk may start inside or outside a string, at any nesting depth. It is first summarized for both cases, then split
once running totals over the preceding chunks determine which case applies. Splits occur at *marks*: the brackets and
commas of the containers directly under the document root. The text from one mark to the next is a *segment*.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dockscout.kernels.arrays import run_start_mask

RECORD_SEPARATOR = "{"
MARKER_DEPTH = 2

CHUNK_SCHEMA = pa.schema(
    {
        "file_url": pa.string(),
        "split_start": pa.int64(),
        "text": pa.binary(),
        "quotes": pa.int64(),
        "readings": pa.list_(
            pa.struct(
                {"rise": pa.int64(), "signs_by_depth": pa.map_(pa.int64(), pa.int64())}
            )
        ),
    }
)
PIECE_SCHEMA = pa.schema(
    {
        "map_name": pa.string(),
        "chunk_no": pa.int32(),
        "segment": pa.int64(),
        "in_frame": pa.bool_(),
        "is_whole": pa.bool_(),
        "bytes": pa.int32(),
        "text": pa.binary(),
    }
)

_ESCAPE_PATTERN = re.compile(rb"\\.", re.DOTALL)
_IS_STRUCTURAL_CHAR = np.isin(np.arange(256), list(b'"[]{},'))
_DEPTH_DELTA = np.isin(np.arange(256), list(b"[{")).astype(np.int64) - np.isin(
    np.arange(256), list(b"]}")
)


def summarize_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Reassemble each file split's records into chunks, and summarize each as if it started outside and inside a string."""
    prev_split_key = None
    for batch in batches:
        file_ids = batch["file_url"].dictionary_encode().indices.to_numpy()
        split_starts = batch["split_start"].to_numpy()
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + 1, dtype=np.int64
        )
        chunks = []
        for start, stop in pairwise(
            [
                *np.flatnonzero(
                    run_start_mask(
                        file_ids, split_starts, cumulative_bytes // chunk_bytes
                    )
                ),
                len(batch),
            ]
        ):
            split_key = {
                name: batch[name][start].as_py() for name in ("file_url", "split_start")
            }
            is_file_start = (
                split_key["split_start"] == 0 and split_key != prev_split_key
            )
            prev_split_key = split_key
            records = batch["text"][start:stop].to_pylist()
            text = RECORD_SEPARATOR.encode().join(
                records if is_file_start else [b"", *records]
            )
            chunks.append(split_key | {"text": text} | _summarize_chunk(text))
        yield pa.RecordBatch.from_pylist(chunks, CHUNK_SCHEMA)


def cut_at_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split chunks into segment pieces, given each chunk's initial ``quoted`` state, ``depth`` and ``segment``.

    ``is_whole`` is false if a piece's segment may span chunks. ``in_frame`` is true if it lies outside the containers.
    """
    for chunk in (chunk for batch in batches for chunk in batch.to_pylist()):
        positions, depth_deltas, depths = _StructuralIndex(chunk["text"]).unquoted(
            chunk["quoted"]
        )
        is_mark = chunk["depth"] + depths == MARKER_DEPTH
        offsets = np.r_[0, positions[is_mark], len(chunk["text"])].astype(np.int32)
        piece_idx, buffers = np.arange(len(offsets) - 1), [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(chunk["text"]),
        ]
        pieces = {
            **{
                name: pa.repeat(chunk[name], len(piece_idx))
                for name in ("map_name", "chunk_no")
            },
            "segment": chunk["segment"] + piece_idx,
            "in_frame": np.r_[chunk["depth"] < MARKER_DEPTH, depth_deltas[is_mark] < 0],
            "is_whole": (piece_idx > 0) & (piece_idx < piece_idx[-1]),
            "bytes": np.diff(offsets),
            "text": pa.Array.from_buffers(pa.binary(), len(piece_idx), buffers),
        }
        yield pa.record_batch(pieces).cast(PIECE_SCHEMA)


class _StructuralIndex:
    """Index of the brackets, commas and unescaped quotes in JSON text."""

    def __init__(self, text: bytes):
        data = np.frombuffer(_ESCAPE_PATTERN.sub(b"  ", text), np.uint8)
        self._at = np.flatnonzero(_IS_STRUCTURAL_CHAR[data])
        self._signs = data[self._at]
        self.is_quote = self._signs == ord('"')

    def unquoted(self, starts_quoted: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, depth delta and container depth of each structural character outside strings."""
        is_unquoted = ~self.is_quote & (np.cumsum(self.is_quote) % 2 == starts_quoted)
        depth_deltas = _DEPTH_DELTA[self._signs[is_unquoted]]
        return (
            self._at[is_unquoted],
            depth_deltas,
            np.cumsum(depth_deltas) + (depth_deltas < 0),
        )


def _summarize_chunk(text: bytes) -> dict:
    index, summaries = _StructuralIndex(text), []
    for starts_quoted in (0, 1):
        _, depth_deltas, depths = index.unquoted(starts_quoted)
        summaries.append(
            {
                "rise": depth_deltas.sum(),
                "signs_by_depth": list(zip(*np.unique(depths, return_counts=True))),
            }
        )
    return {"quotes": index.is_quote.sum(), "readings": summaries}
