"""Arrow UDF helpers that limit batches by byte size, since row counts are a poor proxy for the size of text data."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed size added to every row, so that batches of empty strings are also bounded.
ROW_OVERHEAD = 32


def split_by_size(values: pa.Array, max_size: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of roughly equal size, each at most ``max_size`` bytes of text or list elements.

    A value larger than ``max_size`` gets its own slice.
    """
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    offsets = prefix_sums(
        lengths.fill_null(0).to_numpy().astype(np.int64) + ROW_OVERHEAD
    )
    start = 0
    while start < len(values):
        remaining = offsets[-1] - offsets[start]
        target_size = remaining / np.ceil(remaining / max_size)
        target_stop = np.searchsorted(offsets, offsets[start] + target_size)
        max_stop = np.searchsorted(offsets, offsets[start] + max_size, side="right") - 1
        stop = max(start + 1, min(target_stop, max_stop))
        yield values.slice(start, stop - start)
        start = stop


def map_batches(
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_size: int,
) -> Column:
    """Apply ``func``, which must return one result per value, to a column in batches from ``split_by_size``."""

    @F.arrow_udf(result_type)
    def apply_in_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, split_by_size(batch, max_size))

    return apply_in_batches(column)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts``, and each text's start offset followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of ``values``, followed by the total."""
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
