"""Vectorized Douglas-Peucker (1973) simplification of arcs, with obstacle avoidance."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from dockscout.kernels.arrays import (
    cross_product,
    dot,
    group_into_lists,
    run_start_mask,
    to_points,
    flatten_lists,
)

# Safety margin, as a fraction of the tolerance. Applied to both the obstacle check and the tolerance check.
_MARGIN = 1e-6


def simplify_arcs(
    arcs: pa.Array, obstacles: pa.Array, forced_splits: pa.Array, tolerance: float
) -> pa.Array:
    """Simplify arcs, keeping endpoints and enough vertices that no chord exceeds the tolerance or sweeps over an obstacle.

    An obstacle is a ``vertex`` near the arc's segment ``segment_no``. Chords in the first ``forced_splits``
    recursion levels are always split. An arc and its reverse keep the same vertices.
    """
    arc_idx, vertices = flatten_lists(arcs)
    points = to_points(vertices)
    index = np.arange(len(points))
    keep = run_start_mask(arc_idx) | np.roll(run_start_mask(arc_idx), -1)
    forced_levels = forced_splits.to_numpy()[arc_idx]

    obstacle_arc_idx, obstacle_rows = flatten_lists(obstacles)
    segment = (
        np.searchsorted(arc_idx, obstacle_arc_idx)
        + obstacle_rows.field("segment_no").to_numpy()
    )
    obstacle = to_points(obstacle_rows.field("vertex"))
    has_obstacles = np.isin(arc_idx, obstacle_arc_idx)
    vertex_lookup = dict(
        zip(
            zip(arc_idx[has_obstacles].tolist(), points[has_obstacles].tolist()),
            index[has_obstacles].tolist(),
        )
    )
    obstacle_vertex_idx = np.array(
        [
            vertex_lookup.get(key, -1)
            for key in zip(obstacle_arc_idx.tolist(), obstacle.tolist())
        ],
        dtype=np.int64,
    )

    for level in range(len(points)):
        first = np.maximum.accumulate(np.where(keep, index, 0))
        last = np.roll(
            np.minimum.accumulate(np.where(keep, index, len(points))[::-1])[::-1], -1
        )
        origin = np.minimum(points[first], points[last])
        target = np.maximum(points[first], points[last])
        length = np.sqrt(dot(target - origin, target - origin))
        direction = np.where(length > 0, target - origin, 1)
        scale = np.where(length > 0, length, 1)
        parallel = dot(direction, points - origin) / scale
        perpendicular = cross_product(direction, points - origin) / scale
        overshoot = parallel - np.clip(parallel, 0, length)
        deviation = np.where(
            keep, -1, np.sqrt(perpendicular * perpendicular + overshoot * overshoot)
        )

        needs_split = np.zeros(len(points), dtype=bool)
        needs_split[
            first[(deviation > tolerance * (1 - _MARGIN)) | (forced_levels > level)]
        ] = True
        is_external = (obstacle_vertex_idx < first[segment]) | (
            obstacle_vertex_idx > last[segment]
        )
        is_external &= (obstacle != origin[segment]) & (obstacle != target[segment])
        relative_points = (
            np.array([points[segment], points[segment + 1], obstacle]) - origin[segment]
        )
        margin = tolerance * _MARGIN * scale[segment]
        is_swept = _in_strip(
            dot(direction[segment], relative_points),
            cross_product(direction[segment], relative_points),
            margin,
        )
        needs_split[first[segment[is_external & is_swept]]] = True

        candidates = np.flatnonzero(needs_split[first] & ~keep)
        if not len(candidates):
            break
        candidates = candidates[
            np.lexsort(
                (
                    points[candidates].imag,
                    points[candidates].real,
                    -deviation[candidates],
                    first[candidates],
                )
            )
        ]
        keep[candidates[run_start_mask(first[candidates])]] = True
    return group_into_lists(arc_idx[keep], vertices.filter(keep), len(arcs))


def _in_strip(
    parallel: np.ndarray, perpendicular: np.ndarray, margin: np.ndarray
) -> np.ndarray:
    """Check whether point 2 is in the chord-aligned bounding box of segment 0-1 and its projection onto the chord."""
    within_span = (parallel[:2].min(0) - margin <= parallel[2]) & (
        parallel[2] <= parallel[:2].max(0) + margin
    )
    low = np.minimum(perpendicular[:2].min(0), 0)
    high = np.maximum(perpendicular[:2].max(0), 0)
    return (
        within_span
        & (low - margin <= perpendicular[2])
        & (perpendicular[2] <= high + margin)
    )
