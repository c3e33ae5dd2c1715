"""Outward buffers, computed as the positive-winding region of a shape's raw offset curve (Chen and McMains, 2005)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from dockscout.kernels.arrays import expand_ranges
from dockscout.kernels.boundaries import (
    RESOLUTION,
    Edges,
    compute_union_boundary,
    extract_edges,
)
from dockscout.kernels.outlines import polygonize


def buffer_per_row(
    shapes: pa.Array, distance: float, quarter_segments: int
) -> pa.Array:
    """Buffer each shape by offsetting its edges, joined by an arc at convex corners and via the vertex at concave ones."""
    edges, ring = extract_edges(shapes)
    traversal_order = np.lexsort((np.arange(len(ring)) * edges.weight, ring))
    edges = edges.flipped(edges.weight < 0).take(traversal_order)
    ring_start = np.searchsorted(ring, ring)
    ring_size = np.bincount(ring)[ring]

    def shift_in_ring(corner: np.ndarray, steps: int) -> np.ndarray:
        return (
            ring_start[corner]
            + (corner - ring_start[corner] + steps) % ring_size[corner]
        )

    corners = np.arange(len(ring))
    next_offset = (
        -1j * distance * (edges.end - edges.start) / np.abs(edges.end - edges.start)
    )
    prev_offset = next_offset[shift_in_ring(corners, -1)]
    turn_angle = np.angle(next_offset / prev_offset)
    is_straight = np.abs(turn_angle) * distance < 100 * RESOLUTION * np.abs(edges.start)
    angle_step = np.pi / 2 / quarter_segments
    num_segments = np.select(
        [is_straight, turn_angle > 0],
        [0, np.ceil(turn_angle / angle_step - 1e-9)],
        default=4,
    ).astype(np.int64)

    # Points within this fraction of the distance from a corner are inside the buffer, even with arcs approximated by chords.
    inner_ratio = np.cos(angle_step / 2) * (1 - 1e-4)
    corner, k = expand_ranges(np.zeros_like(num_segments), num_segments + 1)
    convex_offset = prev_offset[corner] * np.exp(
        1j * turn_angle[corner] * k / np.maximum(num_segments[corner], 1)
    )
    concave_offset = (
        np.where(k < 2, prev_offset[corner], next_offset[corner])
        * np.array([1, inner_ratio, 0, inner_ratio, 1])[np.minimum(k, 4)]
    )
    start = edges.start[corner] + np.where(
        turn_angle[corner] > 0, convex_offset, concave_offset
    )
    end = np.roll(start, -1)
    end[k == num_segments[corner]] = start[k == 0][shift_in_ring(corners, 1)]

    # Most of the curve lies inside the buffer of some corner, so it can be pruned from the intersection search.
    candidate_idx = np.flatnonzero((turn_angle[corner] > 0) | (k == 0) | (k > 2))
    for stride in np.unique(
        np.geomspace(1, ring_size.max(initial=2) / 2, 16).astype(int)
    ):
        for steps in (stride, -stride):
            probe = edges.start[shift_in_ring(corner[candidate_idx], steps)]
            max_distance = np.maximum(
                np.abs(start[candidate_idx] - probe), np.abs(end[candidate_idx] - probe)
            )
            candidate_idx = candidate_idx[max_distance > inner_ratio * distance]
    is_candidate = np.zeros(len(start), dtype=bool)
    is_candidate[candidate_idx] = True
    return polygonize(
        compute_union_boundary(
            Edges(edges.group[corner], start, end, np.ones_like(k)), is_candidate
        ),
        len(shapes),
    )
