"""Vectorized convex hulls of point sets, using the monotone chain algorithm (Andrew, 1979)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from dockscout.kernels.arrays import (
    cross_product,
    from_points,
    group_into_lists,
    run_start_mask,
    to_points,
    flatten_lists,
)


def hull_per_row(vertex_lists: pa.Array) -> pa.Array:
    """Return the convex hull of each list of vertices."""
    row_idx, vertices = flatten_lists(vertex_lists)
    return _compute_convex_hulls(row_idx, to_points(vertices), len(vertex_lists))


def hull_per_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each batch of (key, vertices) to one hull per key."""
    for batch in batches:
        keys = batch.column(0).dictionary_encode(null_encoding="encode")
        row_idx, vertices = flatten_lists(batch.column(1))
        hulls = _compute_convex_hulls(
            keys.indices.to_numpy()[row_idx], to_points(vertices), len(keys.dictionary)
        )
        yield pa.record_batch([keys.dictionary, hulls], names=batch.schema.names)


def _compute_convex_hulls(
    group: np.ndarray, points: np.ndarray, num_groups: int
) -> pa.ListArray:
    """Return each group's convex hull as a closed counterclockwise ring."""
    order = np.lexsort((points.imag, points.real, group))
    order = order[run_start_mask(group[order], points[order])]
    lower = _prune_to_convex_chain(order, group, points)
    upper = _prune_to_convex_chain(order[::-1], group, points)
    ring = np.concatenate([lower, upper[~run_start_mask(group[upper])]])
    ring = ring[np.argsort(group[ring], kind="stable")]
    return group_into_lists(group[ring], from_points(points[ring]), num_groups)


def _prune_to_convex_chain(
    chain: np.ndarray, group: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Repeatedly drop concave and collinear points until each group's chain only turns left."""
    convex_chains = [chain[:0]]
    while len(chain):
        chain_points = points[chain]
        chain_groups = group[chain]
        is_nonconvex = np.zeros(len(chain), dtype=bool)
        is_nonconvex[1:-1] = (chain_groups[:-2] == chain_groups[2:]) & (
            cross_product(
                chain_points[1:-1] - chain_points[:-2],
                chain_points[2:] - chain_points[:-2],
            )
            <= 0
        )
        in_nonconvex_group = np.isin(chain_groups, chain_groups[is_nonconvex])
        convex_chains.append(chain[~in_nonconvex_group])
        chain = chain[in_nonconvex_group & ~is_nonconvex]
    return np.concatenate(convex_chains)
