"""Conversions between nested Arrow lists and flat NumPy arrays. Points are complex numbers, ``x + iy``."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list array, returning each item's parent list index and the items."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten()


def group_into_lists(
    parent_idx: np.ndarray, items: pa.Array, num_lists: int
) -> pa.ListArray:
    """Group items sorted by ``parent_idx`` into ``num_lists`` lists. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_idx, np.arange(num_lists + 1)).astype(np.int32), items
    )


def to_points(vertices: pa.ListArray, offset: int = 0) -> np.ndarray:
    """Convert the coordinate pair at position ``offset`` of each list to a point."""
    coords = vertices.values.to_numpy(zero_copy_only=False)
    x_idx = vertices.offsets.to_numpy()[:-1] + offset
    return coords[x_idx] + 1j * coords[x_idx + 1]


def from_points(*points: np.ndarray) -> pa.ListArray:
    """Build ``[x, y]`` lists from one array of points, or ``[x1, y1, x2, y2]`` lists from two."""
    coords = np.column_stack(points).astype(complex).view(float).ravel()
    return pa.ListArray.from_arrays(
        np.arange(0, len(coords) + 1, 2 * len(points), dtype=np.int32), coords
    )


def cross_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the 2D cross product, which is positive where ``b`` points to the left of ``a``."""
    return a.real * b.imag - a.imag * b.real


def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.real * b.real + a.imag * b.imag


def expand_ranges(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs ``(i, n)`` with ``start[i] <= n < stop[i]``."""
    sizes = (stop - start).astype(np.int64)
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_idx,
        np.arange(len(range_idx))
        - (np.cumsum(sizes) - stop.astype(np.int64))[range_idx],
    )


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any key differs from its previous value."""
    starts = np.ones(len(keys[0]), dtype=bool)
    starts[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return starts


def apply_in_chunks(
    rows: pa.Array, chunk_size: int, func: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Apply ``func`` to ``chunk_size`` rows at a time to limit the size of its temporary arrays."""
    return pa.concat_arrays(
        [
            func(rows.slice(offset, chunk_size))
            for offset in range(0, max(len(rows), 1), chunk_size)
        ]
    )


def rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup a stream of batches into tables of ``batch_size`` rows; the last table may be smaller."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        while sum(map(len, buffered)) >= batch_size:
            table = pa.Table.from_batches(buffered)
            yield table.slice(0, batch_size)
            buffered = table.slice(batch_size).to_batches()
    if any(map(len, buffered)):
        yield pa.Table.from_batches(buffered)
