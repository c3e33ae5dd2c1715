"""Compute the boundary of the union of overlapping rings.

Edges are split at every intersection (noded), and a segment is on the boundary if the winding number is positive on
exactly one side. Each edge belongs to a group, and groups are independent, so one call handles a batch of tiles or zones.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from dockscout.kernels.arrays import (
    cross_product,
    expand_ranges,
    from_points,
    group_into_lists,
    run_start_mask,
    to_points,
    flatten_lists,
)

# Snapping tolerance, relative to the coordinate magnitude: about a micrometer for coordinates in degrees.
RESOLUTION = 2.0**-43
# One pass finds every true intersection. Later passes only resolve those introduced by rounding in the previous pass.
_MAX_NODING_PASSES = 100


class Edges(NamedTuple):
    """Directed edges. Crossing an edge from right to left increases the winding number by its weight."""

    group: np.ndarray
    start: np.ndarray
    end: np.ndarray
    weight: np.ndarray

    def take(self, indexer: np.ndarray) -> Edges:
        return self._make(column[indexer] for column in self)

    def plus(self, other: Edges) -> Edges:
        return self._make(np.concatenate(columns) for columns in zip(self, other))

    def flipped(self, mask: np.ndarray) -> Edges:
        start = np.where(mask, self.end, self.start)
        end = np.where(mask, self.start, self.end)
        return self._replace(
            start=start, end=end, weight=np.where(mask, -self.weight, self.weight)
        )


def extract_edges(shapes: pa.ListArray) -> tuple[Edges, np.ndarray]:
    """Return edges grouped by shape and weighted so interiors have winding number 1, plus each edge's ring index."""
    shape_idx, polygons = flatten_lists(shapes)
    polygon_idx, rings = flatten_lists(polygons)
    ring_idx, vertices = flatten_lists(rings)
    points = to_points(vertices)
    start_idx = np.flatnonzero(
        (ring_idx[1:] == ring_idx[:-1]) & (points[1:] != points[:-1])
    )
    ring = ring_idx[start_idx]
    start = points[start_idx]
    end = points[start_idx + 1]
    interior_on_left = (ring_areas(ring, start, end, len(rings)) > 0) == run_start_mask(
        polygon_idx
    )
    return (
        Edges(
            shape_idx[polygon_idx[ring]],
            start,
            end,
            np.where(interior_on_left, 1, -1)[ring],
        ),
        ring,
    )


def ring_areas(
    ring: np.ndarray, start: np.ndarray, end: np.ndarray, num_rings: int
) -> np.ndarray:
    """Return the signed area of each ring. Edges must be sorted by ring."""
    origin = start[np.searchsorted(ring, ring)]
    return np.bincount(ring, cross_product(start - origin, end - origin), num_rings) / 2


def tile_boundaries(tiles: pa.StructArray) -> pa.ListArray:
    """Return the boundary edges ``[x1, y1, x2, y2]`` of the union of each tile's weighted members, clipped to the tile."""
    tile_idx, members = flatten_lists(tiles.field("members"))
    edges, _ = extract_edges(members.field("shape"))
    weight = edges.weight * members.field("weight").to_numpy()[edges.group]
    edges = edges._replace(group=tile_idx[edges.group], weight=weight).flipped(
        edges.start > edges.end
    )

    west, south, east, north = (
        tiles.field(side).to_numpy() for side in ("west", "south", "east", "north")
    )
    split_idx, split_points = [], []
    for bound, axis in (
        (west, np.real),
        (east, np.real),
        (south, np.imag),
        (north, np.imag),
    ):
        start_offset = axis(edges.start) - bound[edges.group]
        end_offset = axis(edges.end) - bound[edges.group]
        crossing_idx = np.flatnonzero(start_offset * end_offset < 0)
        split_idx.append(crossing_idx)
        split_points.append(
            _interpolate_zero_crossing(
                edges.take(crossing_idx),
                start_offset[crossing_idx],
                end_offset[crossing_idx],
            )
        )
    segments = _split(edges, np.concatenate(split_idx), np.concatenate(split_points))

    midpoint = (segments.start + segments.end) / 2
    tile = segments.group
    in_tile = (west[tile] <= midpoint.real) & (midpoint.real < east[tile])
    in_tile &= (south[tile] <= midpoint.imag) & (midpoint.imag < north[tile])
    boundary = compute_union_boundary(segments, in_tile)
    return group_into_lists(
        boundary.group, from_points(boundary.start, boundary.end), len(tiles)
    )


def compute_union_boundary(edges: Edges, is_candidate: np.ndarray) -> Edges:
    """Return the boundary along candidate edges, interior on the left. Other edges only affect winding numbers."""
    segments = node_edges(edges.take(is_candidate))
    all_edges = segments.plus(edges.take(~is_candidate))
    all_edges = all_edges.flipped(all_edges.start.imag > all_edges.end.imag)
    segments = all_edges.take(slice(len(segments.group)))

    # Cast a ray east from each segment's midpoint and sum the weights of the edges it crosses.
    midpoint = (segments.start + segments.end) / 2
    y_order = np.lexsort((midpoint.imag, segments.group))
    y_keys = (segments.group + 1j * midpoint.imag)[y_order]
    start_rank, stop_rank = (
        np.searchsorted(y_keys, all_edges.group + 1j * end.imag)
        for end in (all_edges.start, all_edges.end)
    )
    edge, rank = expand_ranges(start_rank, stop_rank)
    segment = y_order[rank]
    crosses_ray = (edge != segment) & (
        cross_product(
            (all_edges.end - all_edges.start)[edge],
            midpoint[segment] - all_edges.start[edge],
        )
        > 0
    )
    winding = np.bincount(
        segment[crosses_ray], all_edges.weight[edge[crosses_ray]], len(midpoint)
    )

    # The ray from a horizontal segment passes just above it, which is the left side if the segment points east.
    ray_on_left = (midpoint.imag >= segments.end.imag) & (
        segments.end.real > segments.start.real
    )
    right_winding = winding - segments.weight * ray_on_left
    boundary = segments.flipped(right_winding > 0).take(
        (right_winding > 0) != (right_winding + segments.weight > 0)
    )
    return boundary._replace(weight=np.ones_like(boundary.weight))


def node_edges(edges: Edges) -> Edges:
    """Split edges until they meet only at endpoints, or raise. Coincident edges are summed, and dropped at weight zero."""
    tolerance = RESOLUTION * np.abs(edges.start).max(initial=0)
    edges = _merge(edges, tolerance)
    for _ in range(_MAX_NODING_PASSES):
        if not len(edges.group):
            return edges
        split_idx, split_points = _find_intersections(edges, tolerance)
        if not len(split_idx):
            return edges
        edges = _merge(_split(edges, split_idx, split_points), tolerance)
    raise ArithmeticError(
        f"Edges keep crossing near ({split_points[0].real}, {split_points[0].imag})."
    )


def _merge(edges: Edges, tolerance: float) -> Edges:
    """Snap nearly coincident endpoints together, then merge duplicate edges by summing their weights."""
    node = np.tile(edges.group, 2)
    endpoints = np.concatenate([edges.start, edges.end])
    for coordinate in (endpoints.real, endpoints.imag):
        order = np.lexsort((coordinate, node))
        is_new_node = run_start_mask(node[order]) | (
            np.diff(coordinate[order], prepend=-np.inf) > 2 * tolerance
        )
        node[order] = np.cumsum(is_new_node) - 1
    position = endpoints[order[is_new_node]]
    source, target = np.split(node, 2)
    low = np.minimum(source, target)
    high = np.maximum(source, target)
    _, first, inverse = np.unique(
        low * len(position) + high, return_index=True, return_inverse=True
    )
    weight = np.bincount(
        inverse, edges.weight * np.sign(target - source), len(first)
    ).astype(np.int64)
    return Edges(
        edges.group[first], position[low[first]], position[high[first]], weight
    ).take(weight != 0)


def _find_intersections(
    edges: Edges, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of edges that another edge crosses or ends on, and the intersection points."""
    a, b = _find_bbox_overlaps(edges, tolerance)
    length = np.abs(edges.end - edges.start)
    to_local_frame = np.conj(edges.end - edges.start) / length
    split_idx, split_points, sides = [], [], []
    for edge, point in (
        (a, edges.start[b]),
        (a, edges.end[b]),
        (b, edges.start[a]),
        (b, edges.end[a]),
    ):
        local_point = (point - edges.start[edge]) * to_local_frame[edge]
        on_line = np.abs(local_point.imag) <= tolerance
        on_edge = (
            on_line
            & (local_point.real > tolerance)
            & (local_point.real < length[edge] - tolerance)
        )
        split_idx.append(edge[on_edge])
        split_points.append(point[on_edge])
        sides.append(np.where(on_line, 0, local_point.imag))
    crossing = (sides[0] * sides[1] < 0) & (sides[2] * sides[3] < 0)
    point = _interpolate_zero_crossing(
        edges.take(b[crossing]), sides[0][crossing], sides[1][crossing]
    )
    return np.concatenate([*split_idx, a[crossing], b[crossing]]), np.concatenate(
        [*split_points, point, point]
    )


def _find_bbox_overlaps(
    edges: Edges, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Find same-group edge pairs with overlapping bounding boxes, using an eastward sweep within horizontal bands."""
    xs = np.array([edges.start.real, edges.end.real])
    ys = np.array([edges.start.imag, edges.end.imag])
    west = xs.min(0)
    east = xs.max(0) + tolerance
    south = ys.min(0)
    north = ys.max(0) + tolerance
    band_height = 3 * np.abs(edges.end - edges.start).mean()
    first_band = south // band_height
    edge, band = expand_ranges(first_band, north // band_height + 1)
    order = np.lexsort((west[edge], band, edges.group[edge]))
    edge, band = edge[order], band[order]
    bucket = np.cumsum(run_start_mask(edges.group[edge], band))
    sweep_stop = np.searchsorted(
        bucket + 1j * west[edge], bucket + 1j * east[edge], side="right"
    )
    i, j = expand_ranges(np.arange(len(edge)) + 1, sweep_stop)
    a, b = edge[i], edge[j]
    overlaps = (
        (south[a] <= north[b])
        & (south[b] <= north[a])
        & (np.maximum(first_band[a], first_band[b]) == band[i])
    )
    return a[overlaps], b[overlaps]


def _interpolate_zero_crossing(
    edges: Edges, start_value: np.ndarray, end_value: np.ndarray
) -> np.ndarray:
    """Return the point on each edge where the linearly interpolated value is zero."""
    return edges.start + (edges.end - edges.start) * (
        start_value / (start_value - end_value)
    )


def _split(edges: Edges, split_idx: np.ndarray, split_points: np.ndarray) -> Edges:
    edge = np.concatenate([np.arange(len(edges.group)), split_idx])
    start = np.concatenate([edges.start, split_points])
    order = np.lexsort((np.abs(start - edges.start[edge]), edge))
    edge, start = edge[order], start[order]
    end = np.where(
        np.roll(run_start_mask(edge), -1), edges.end[edge], np.roll(start, -1)
    )
    return Edges(edges.group[edge], start, end, edges.weight[edge])
