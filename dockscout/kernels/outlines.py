"""Assemble boundary edges into polygons with holes."""

from __future__ import annotations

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
from dockscout.kernels.boundaries import Edges, ring_areas, node_edges

# Largest gap treated as rounding error, relative to the coordinate magnitude. Under 2 cm for coordinates in degrees.
MAX_GAP = 2.0**-29


def outline_per_row(edge_lists: pa.Array) -> pa.Array:
    """Build one multipolygon from each list of directed edges ``[x1, y1, x2, y2]`` with the interior on their left."""
    row_idx, edges = flatten_lists(edge_lists)
    return polygonize(
        node_edges(
            Edges(row_idx, to_points(edges), to_points(edges, 2), np.ones_like(row_idx))
        ),
        len(edge_lists),
    )


def polygonize(boundary: Edges, num_groups: int) -> pa.ListArray:
    """Build one multipolygon per group. Rings never self-touch, and parts meeting only at points are separate polygons."""
    node_group, node_coords, source, target = _build_graph(
        boundary.flipped(boundary.weight < 0)
    )
    source, target = _close_gaps(node_group, node_coords, source, target)
    rings = _find_simple_cycles(
        source.tolist(), _find_next_edges(node_coords, source, target).tolist()
    )

    ring_ids = np.repeat(np.arange(len(rings)), [len(ring) for ring in rings])
    nodes = np.array([node for ring in rings for node in ring], dtype=np.int64)
    points = node_coords[nodes]
    edge_starts = np.flatnonzero(ring_ids[1:] == ring_ids[:-1])
    area = ring_areas(
        ring_ids[edge_starts], points[edge_starts], points[edge_starts + 1], len(rings)
    )
    group = node_group[nodes[run_start_mask(ring_ids)]]
    shell = _assign_shells(
        group, area, points, np.searchsorted(ring_ids, np.arange(len(rings) + 1))
    )

    order = np.lexsort((area < 0, shell, group))
    ring_rank = np.argsort(order)[ring_ids]
    vertices = from_points(points[np.argsort(ring_rank, kind="stable")])
    is_polygon_start = run_start_mask(shell[order])
    polygons = group_into_lists(
        np.cumsum(is_polygon_start) - 1,
        group_into_lists(np.sort(ring_rank), vertices, len(rings)),
        is_polygon_start.sum(),
    )
    return group_into_lists(group[order][is_polygon_start], polygons, num_groups)


def _build_graph(edges: Edges) -> tuple[np.ndarray, ...]:
    """Return each node's group and coordinates, and each edge's source and target node. Nodes are sorted by group."""
    group = np.tile(edges.group, 2)
    endpoints = np.concatenate([edges.start, edges.end])
    order = np.lexsort((endpoints.imag, endpoints.real, group))
    is_new_node = run_start_mask(group[order], endpoints[order])
    node_ids = np.empty_like(order)
    node_ids[order] = np.cumsum(is_new_node) - 1
    return (
        group[order[is_new_node]],
        endpoints[order[is_new_node]],
        *np.split(node_ids, 2),
    )


def _close_gaps(
    group: np.ndarray, node_coords: np.ndarray, source: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Connect each dangling end to the nearest unmatched start, closing rounding gaps at tile borders.

    Raises ``ValueError`` if a gap exceeds the tolerance, since the edges then do not enclose an area.
    """
    tolerance = MAX_GAP * np.abs(node_coords).max(initial=0)
    net_in_degree = np.bincount(target, minlength=len(node_coords)) - np.bincount(
        source, minlength=len(node_coords)
    )
    ends, starts = (
        np.repeat(np.arange(len(node_coords)), np.maximum(excess, 0))
        for excess in (net_in_degree, -net_in_degree)
    )
    for num_matched, end in enumerate(ends):
        unmatched = starts[num_matched:]
        gaps = np.where(
            group[unmatched] == group[end],
            np.abs(node_coords[unmatched] - node_coords[end]),
            np.inf,
        )
        nearest = np.argmin(gaps)
        if gaps[nearest] > tolerance:
            raise ValueError(
                f"The boundary is open at ({node_coords[end].real}, {node_coords[end].imag})."
            )
        unmatched[[0, nearest]] = unmatched[[nearest, 0]]
    return np.concatenate([source, ends]), np.concatenate([target, starts])


def _find_next_edges(
    node_coords: np.ndarray, source: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Return each edge's successor around the same face. Incoming and outgoing edges alternate around a node."""
    out_angle = np.angle(node_coords[target] - node_coords[source])
    in_angle = np.angle(node_coords[source] - node_coords[target])
    outgoing = np.lexsort((out_angle, source))
    incoming = np.lexsort((in_angle, target))
    node = source[outgoing]
    first = np.searchsorted(node, node)
    degree = np.bincount(node)[node]
    shift = out_angle[outgoing[first]] > in_angle[incoming[first]]
    next_edge = np.empty_like(outgoing)
    next_edge[incoming] = outgoing[
        first + (np.arange(len(node)) - first - shift) % degree
    ]
    return next_edge


def _find_simple_cycles(
    source: list[int], next_edge: list[int | None]
) -> list[list[int]]:
    """Traverse every face, closing a ring whenever the path revisits a node."""
    rings = []
    for edge in range(len(source)):
        path: dict[int, None] = {}
        while edge is not None and (path or next_edge[edge] is not None):
            node = source[edge]
            if node in path:
                ring = [node]
                while node in path:
                    ring.append(path.popitem()[0])
                if len(ring) > 3:
                    rings.append(ring[::-1])
            path[node] = None
            next_edge[edge], edge = None, next_edge[edge]
    return rings


def _assign_shells(
    group: np.ndarray, area: np.ndarray, points: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each ring's shell: itself if counterclockwise, otherwise the smallest enclosing counterclockwise ring."""
    shell = np.arange(len(area))
    west, south = (
        np.minimum.reduceat(axis, offsets[:-1]) for axis in (points.real, points.imag)
    )
    east, north = (
        np.maximum.reduceat(axis, offsets[:-1]) for axis in (points.real, points.imag)
    )
    outer = np.flatnonzero(area > 0)
    outer = outer[np.lexsort((area[outer], group[outer]))]
    start, stop = (
        np.searchsorted(group[outer], group, side=side) for side in ("left", "right")
    )
    for hole in np.flatnonzero((area < 0) & (start < stop)):
        point = points[offsets[hole] : offsets[hole] + 2].mean()
        candidates = outer[start[hole] : stop[hole]]
        in_bbox = (west[candidates] <= point.real) & (point.real <= east[candidates])
        in_bbox &= (south[candidates] <= point.imag) & (point.imag <= north[candidates])
        *smaller, largest = candidates[in_bbox] if in_bbox.any() else candidates
        enclosing = (
            ring
            for ring in smaller
            if _ring_contains(points[offsets[ring] : offsets[ring + 1]], point)
        )
        shell[hole] = next(enclosing, largest)
    return shell


def _ring_contains(ring: np.ndarray, point: complex) -> bool:
    start, end = ring[:-1] - point, ring[1:] - point
    crosses_ray = ((start.imag > 0) != (end.imag > 0)) & (
        (cross_product(start, end) > 0) == (end.imag > 0)
    )
    return crosses_ray.sum() % 2 == 1
