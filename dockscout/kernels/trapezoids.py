"""Decompose the polygons in a set of grid rows into trapezoids, and index the trapezoids by grid cell."""

from __future__ import annotations

from collections import defaultdict
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from dockscout.kernels.arrays import expand_ranges, group_into_lists, run_start_mask
from dockscout.kernels.overlaps import (
    STRICT_MARGIN,
    ConvexRegion,
    HalfPlane,
    subtract_regions,
)

# Padding that absorbs rounding error in interpolated positions, as a fraction of the cell size.
_RELATIVE_TOLERANCE = 2.0**-20
_PAIR_BATCH_SIZE = 1 << 20


class LineSegments(NamedTuple):
    """Edges stored as a lower endpoint ``(x, y)`` and an offset ``(dx, dy)`` to the upper endpoint."""

    x: np.ndarray
    y: np.ndarray
    dx: np.ndarray
    dy: np.ndarray

    def x_at(self, edge: np.ndarray, y: np.ndarray) -> np.ndarray:
        return self.x[edge] + self.dx[edge] * ((y - self.y[edge]) / self.dy[edge])

    def ends_at(self, edge: np.ndarray, y: np.ndarray) -> np.ndarray:
        return (y == self.y[edge]) | (y - self.y[edge] == self.dy[edge])

    def numbers_of(self, edge: int) -> list[float]:
        return [float(component[edge]) for component in self]


class Trapezoids(NamedTuple):
    """Trapezoids by ``strip`` (one polygon in one grid row). ``west`` and ``east`` are edge indices, or -1 if unbounded."""

    strip: np.ndarray
    south: np.ndarray
    north: np.ndarray
    west: np.ndarray
    east: np.ndarray

    def take(self, indices: np.ndarray) -> Trapezoids:
        return self._make(column[indices] for column in self)


def build_cell_index(
    edges: pa.Table,
    cell_size: float,
    passthrough_cols: list[str],
    west_is_inside: bool,
    keep_overlaps: bool,
) -> pa.Table:
    """Build per-cell trapezoids from all upward edges in a set of grid rows, keeping the polygons' ``passthrough_cols``.

    Unless ``keep_overlaps`` is set, areas covered by earlier polygons are clipped by extra half-planes in ``cuts``.
    """
    strip_key = ["cell_y", "zone_pos", "polygon_no"]
    edges = edges.sort_by([(name, "ascending") for name in strip_key])
    is_strip_start = run_start_mask(*(edges[name].to_numpy() for name in strip_key))
    cell_y, fence, x1, y1, x2, y2 = (
        edges[name].to_numpy() for name in ("cell_y", "fence", "x1", "y1", "x2", "y2")
    )
    segments = LineSegments(x1, y1, x2 - x1, y2 - y1)
    y_min = np.maximum(y1, cell_y * cell_size)
    y_max = np.minimum(y2, (cell_y + 1) * cell_size)

    trapezoids, cell_x = _assign_to_cells(
        _decompose_into_trapezoids(
            segments, np.cumsum(is_strip_start) - 1, y_min, y_max, fence
        ),
        segments,
        cell_size,
    )
    first_edge = np.flatnonzero(is_strip_start)[trapezoids.strip]
    order = np.lexsort((trapezoids.south, cell_x, cell_y[first_edge]))
    trapezoids, cell_x, first_edge = (
        trapezoids.take(order),
        cell_x[order],
        first_edge[order],
    )
    cell_ids = np.cumsum(run_start_mask(cell_y[first_edge], cell_x))
    tolerance = cell_size * _RELATIVE_TOLERANCE
    overlap_candidates = (
        {}
        if keep_overlaps
        else _find_overlap_candidates(trapezoids, cell_ids, segments, tolerance)
    )
    source_idx, trapezoids, cuts = _resolve_overlaps(
        trapezoids, overlap_candidates, segments, west_is_inside, tolerance
    )

    result = {
        name: edges[name].take(first_edge[source_idx])
        for name in ("cell_y", *passthrough_cols)
    }
    result |= {
        "cell_x": cell_x[source_idx],
        "south": trapezoids.south,
        "north": trapezoids.north,
        "cuts": cuts,
    }
    for name, edge in (("west", trapezoids.west), ("east", trapezoids.east)):
        result |= {
            f"{name}_{field}": pa.array(values[edge], mask=edge < 0)
            for field, values in segments._asdict().items()
        }
    return pa.table(result)


def _decompose_into_trapezoids(
    segments: LineSegments,
    strip: np.ndarray,
    y_min: np.ndarray,
    y_max: np.ndarray,
    fence: np.ndarray,
) -> Trapezoids:
    """Split strips into slabs at every edge endpoint, and find each slab's interior spans with the even-odd rule."""
    slab_bounds, bound_idx = np.unique(
        np.concatenate([strip + 1j * y_min, strip + 1j * y_max]), return_inverse=True
    )
    edge, slab = expand_ranges(*np.split(bound_idx, 2))
    order = np.lexsort(
        (
            segments.x_at(
                edge, (slab_bounds.imag[slab] + slab_bounds.imag[slab + 1]) / 2
            ),
            slab,
        )
    )
    edge, slab = edge[order], slab[order]

    def cumsum_by_slab(values: np.ndarray) -> np.ndarray:
        total = np.cumsum(values)
        return total - (total - values)[np.searchsorted(slab, slab)]

    is_inside = (cumsum_by_slab(fence[edge] == 0) % 2 == 1) & (
        cumsum_by_slab(fence[edge]) == 0
    )
    west_idx = np.flatnonzero(is_inside[:-1] & (slab[1:] == slab[:-1]))
    return Trapezoids(
        strip[edge[west_idx]],
        slab_bounds.imag[slab[west_idx]],
        slab_bounds.imag[slab[west_idx] + 1],
        edge[west_idx],
        edge[west_idx + 1],
    )


def _assign_to_cells(
    trapezoids: Trapezoids, segments: LineSegments, cell_size: float
) -> tuple[Trapezoids, np.ndarray]:
    """Explode trapezoids by grid column, drop sides outside the cell, and merge adjacent slabs with the same sides.

    A cell in the interior of a large zone ends up with a single trapezoid that has no sides to test.
    """

    def get_column_range(edge: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        endpoint_x = (
            np.array(
                [
                    segments.x_at(edge, trapezoids.south),
                    segments.x_at(edge, trapezoids.north),
                ]
            )
            / cell_size
        )
        return np.floor(endpoint_x.min(0) - _RELATIVE_TOLERANCE), np.floor(
            endpoint_x.max(0) + _RELATIVE_TOLERANCE
        )

    (west_min, west_max), (east_min, east_max) = get_column_range(
        trapezoids.west
    ), get_column_range(trapezoids.east)
    source_idx, cell_x = expand_ranges(west_min, east_max + 1)
    order = np.lexsort((cell_x, trapezoids.strip[source_idx]))
    source_idx = source_idx[order]
    cell_x = cell_x[order]
    exploded = trapezoids.take(source_idx)
    exploded.west[cell_x > west_max[source_idx]] = -1
    exploded.east[cell_x < east_min[source_idx]] = -1
    is_run_start = run_start_mask(
        exploded.strip, cell_x, exploded.west, exploded.east
    ) | (exploded.south != np.roll(exploded.north, 1))
    return (
        exploded.take(is_run_start)._replace(
            north=exploded.north[np.roll(is_run_start, -1)]
        ),
        cell_x[is_run_start],
    )


def _find_overlap_candidates(
    trapezoids: Trapezoids,
    cell_ids: np.ndarray,
    segments: LineSegments,
    tolerance: float,
) -> dict[int, list[int]]:
    """Map each trapezoid to those of earlier polygons that it may overlap. Input must be sorted by cell and ``south``."""
    start = np.arange(len(cell_ids)) + 1
    stop = np.maximum(
        np.searchsorted(
            cell_ids + 1j * trapezoids.south, cell_ids + 1j * trapezoids.north
        ),
        start,
    )
    overlap_candidates = defaultdict(list)
    for batch_start, batch_stop in pairwise(
        [
            *np.flatnonzero(
                run_start_mask(np.cumsum(stop - start) // _PAIR_BATCH_SIZE)
            ),
            len(cell_ids),
        ]
    ):
        a, b = expand_ranges(
            start[batch_start:batch_stop], stop[batch_start:batch_stop]
        )
        a, b = np.where(
            trapezoids.strip[a + batch_start] < trapezoids.strip[b],
            (a + batch_start, b),
            (b, a + batch_start),
        )
        a, b = (
            indices[trapezoids.strip[a] != trapezoids.strip[b]] for indices in (a, b)
        )
        may_overlap = ~_are_disjoint(
            trapezoids.take(a), trapezoids.take(b), segments, tolerance
        )
        for earlier, later in zip(a[may_overlap].tolist(), b[may_overlap].tolist()):
            overlap_candidates[later].append(earlier)
    return overlap_candidates


def _are_disjoint(
    a: Trapezoids, b: Trapezoids, segments: LineSegments, tolerance: float
) -> np.ndarray:
    y_bounds = np.maximum(a.south, b.south), np.minimum(a.north, b.north)

    def is_west_of(east: np.ndarray, west: np.ndarray) -> np.ndarray:
        """Check that one trapezoid's east side stays west of another's west side. Distinct edges may touch only at a shared vertex."""
        gaps = [segments.x_at(west, y) - segments.x_at(east, y) for y in y_bounds]
        min_gaps = [
            tolerance * ~(segments.ends_at(west, y) & segments.ends_at(east, y))
            for y in y_bounds
        ]
        same_edge = np.all(
            [component[east] == component[west] for component in segments], axis=0
        )
        return (
            (east >= 0)
            & (west >= 0)
            & (same_edge | np.greater_equal(gaps, min_gaps).all(axis=0))
        )

    return is_west_of(a.east, b.west) | is_west_of(b.east, a.west)


def _resolve_overlaps(
    trapezoids: Trapezoids,
    overlap_candidates: dict[int, list[int]],
    segments: LineSegments,
    west_is_inside: bool,
    tolerance: float,
) -> tuple[np.ndarray, Trapezoids, pa.ListArray]:
    """Subtract each trapezoid's overlap candidates from it. Return the source index, trapezoid and cuts of each part."""

    def to_convex_region(idx: int) -> ConvexRegion:
        west = trapezoids.west[idx]
        east = trapezoids.east[idx]
        sides = (
            [
                HalfPlane(
                    *segments.numbers_of(west), 0.0 if west_is_inside else STRICT_MARGIN
                )
            ]
            if west >= 0
            else []
        )
        sides += (
            [HalfPlane(*segments.numbers_of(east), 0.0).opposite()] if east >= 0 else []
        )
        return ConvexRegion(
            float(trapezoids.south[idx]), float(trapezoids.north[idx]), tuple(sides)
        )

    unclipped_idx = np.delete(
        np.arange(len(trapezoids.strip)), np.fromiter(overlap_candidates, int)
    )
    clipped_idx = []
    y_bounds = []
    cut_rows = []
    cuts = []
    for idx, earlier in overlap_candidates.items():
        region = to_convex_region(idx)
        for part in subtract_regions(region, map(to_convex_region, earlier), tolerance):
            new_sides = [side for side in part.sides if side not in region.sides]
            cuts += new_sides
            cut_rows += [len(unclipped_idx) + len(clipped_idx)] * len(new_sides)
            clipped_idx.append(idx)
            y_bounds.append((part.south, part.north))
    source_idx = np.concatenate([unclipped_idx, np.array(clipped_idx, int)])
    result = trapezoids.take(source_idx)
    result.south[len(unclipped_idx) :], result.north[len(unclipped_idx) :] = np.reshape(
        y_bounds, (-1, 2)
    ).T
    cuts = pa.StructArray.from_arrays(
        np.reshape(cuts, (-1, len(HalfPlane._fields))).T, HalfPlane._fields
    )
    return (
        source_idx,
        result,
        group_into_lists(np.array(cut_rows, int), cuts, len(source_idx)),
    )
