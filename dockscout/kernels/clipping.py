"""Clip shapes to axis-aligned rectangles by clipping their edges and reassembling them into valid polygons."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from dockscout.kernels.boundaries import Edges, extract_edges, node_edges
from dockscout.kernels.outlines import polygonize

# For each rectangle side: the exact rotation that maps it to the east side, and the sign of its rotated coordinate.
_ROTATIONS = {"east": (1, 1), "north": (-1j, 1), "west": (-1, -1), "south": (1j, -1)}


def clip_shapes(framed: pa.StructArray) -> pa.ListArray:
    """Clip each ``shape`` to its ``west``, ``south``, ``east`` and ``north`` bounds; empty if nothing remains."""
    edges, _ = extract_edges(framed.field("shape"))
    for side, (rotation, sign) in _ROTATIONS.items():
        edges = _rotate_edges(
            _clip_to_west(
                _rotate_edges(edges, rotation), sign * framed.field(side).to_numpy()
            ),
            np.conj(rotation),
        )
    if not len(edges.group):
        return pa.array([[]] * len(framed), framed.field("shape").type)
    return polygonize(node_edges(edges), len(framed)).cast(framed.field("shape").type)


def _rotate_edges(edges: Edges, rotation: complex) -> Edges:
    return edges._replace(start=edges.start * rotation, end=edges.end * rotation)


def _clip_to_west(edges: Edges, max_x: np.ndarray) -> Edges:
    """Clip edges to the half-plane west of each group's ``max_x``, and close the boundary along the clip line."""
    edges = edges.take(
        np.minimum(edges.start.real, edges.end.real) < max_x[edges.group]
    )
    edges = edges.flipped(edges.start.real > edges.end.real)
    reaches_line = edges.end.real >= max_x[edges.group]
    clipped = edges.take(reaches_line)
    clip_x = max_x[clipped.group]
    delta = clipped.end - clipped.start
    clipped = clipped._replace(
        end=clip_x
        + 1j
        * (clipped.end.imag - delta.imag * ((clipped.end.real - clip_x) / delta.real))
    )

    # Going north along the clip line, the cumulative weight of the clipped edges is the winding number just west of it.
    clipped = clipped.take(np.lexsort((clipped.end.imag, clipped.group)))
    closing = Edges(
        clipped.group[:-1],
        clipped.end[:-1],
        clipped.end[1:],
        np.cumsum(clipped.weight)[:-1],
    )
    return (
        edges.take(~reaches_line)
        .plus(clipped)
        .plus(closing.take((closing.weight != 0) & (closing.start != closing.end)))
    )
