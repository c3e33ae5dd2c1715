"""Planar geometry functions. Measurements are in the units of the input coordinates.

A *shape* is an array of polygons, a polygon is an array of closed rings (the exterior ring first, then its holes), and
a ring is an array of ``[x, y]`` vertices. Either winding order is accepted. Arguments are column names or SQL
expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

RING_TYPE = "array<array<double>>"
SHAPE_TYPE = f"array<array<{RING_TYPE}>>"


def vertex_count(shape: str) -> Column:
    """Return the number of stored vertices, including closing and duplicate vertices."""
    return F.expr(f"size(flatten(flatten({shape})))")


def bounding_box(shape: str) -> dict[str, Column]:
    """Return the bounding box as the columns ``min_x``, ``min_y``, ``max_x`` and ``max_y``."""
    vertices = f"flatten(flatten({shape}))"
    y_coords = f"transform({vertices}, vertex -> vertex[1])"
    return {
        "min_x": F.expr(f"array_min({vertices})[0]"),
        "min_y": F.expr(f"array_min({y_coords})"),
        "max_x": F.expr(f"array_max({vertices})[0]"),
        "max_y": F.expr(f"array_max({y_coords})"),
    }


def signed_ring_area(ring: str) -> Column:
    """Return the signed area of a ring: positive if counterclockwise, negative if clockwise."""
    return F.expr(_signed_area_sql(ring))


def area(shape: str) -> Column:
    """Return the area of the exterior rings minus the area of the holes."""
    return F.expr(
        _sum_over_rings_sql(
            shape, f"if(ring_no = 0, 1, -1) * abs({_signed_area_sql('ring')})"
        )
    )


def perimeter(shape: str) -> Column:
    """Return the total length of all rings, including holes."""
    edge_length = "hypot(ring[i][0] - ring[i - 1][0], ring[i][1] - ring[i - 1][1])"
    return F.expr(_sum_over_rings_sql(shape, _sum_over_edges_sql("ring", edge_length)))


def centroid(shape: str, shape_area: str) -> tuple[Column, Column]:
    """Return the x and y of the centroid, accounting for holes, given the shape's precomputed ``area``."""

    def centroid_coordinate(axis: int) -> Column:
        origin = f"{shape}[0][0][0][{axis}]"
        vertex_sum = " + ".join(
            f"(ring[{idx}][{axis}] - {origin})" for idx in ("0", "i - 1", "i")
        )
        moment = _sum_over_edges_sql(
            "ring", f"{_fan_triangle_area_sql('ring')} * ({vertex_sum}) / 3"
        )
        total = _sum_over_rings_sql(
            shape,
            f"if(ring_no = 0, 1, -1) * signum({_signed_area_sql('ring')}) * {moment}",
        )
        return F.expr(f"{origin} + try_divide({total}, {shape_area})")

    return centroid_coordinate(0), centroid_coordinate(1)


def strictly_contains(shape: str, x: str, y: str) -> Column:
    """Check whether a point is inside a shape, excluding its boundary and holes.

    Intended for a small number of points; use a spatial index for larger inputs.
    """
    ax, ay, bx, by = (
        f"(ring[{idx}][{axis}] - {origin})"
        for idx in ("i - 1", "i")
        for axis, origin in enumerate((x, y))
    )
    on_edge = f"{ax} * {by} = {bx} * {ay} AND {ax} * {bx} + {ay} * {by} <= 0"
    crosses_ray = (
        f"({ay} > 0) != ({by} > 0) AND ({ax} * {by} > {bx} * {ay}) = ({by} > 0)"
    )
    crossings = _sum_over_rings_sql(
        shape,
        _sum_over_edges_sql(
            "ring", f"if({on_edge}, double('NaN'), double({crosses_ray}))"
        ),
    )
    return F.expr(f"{crossings} % 2 = 1")


def hole_count(shape: str) -> Column:
    """Return the total number of holes across all polygons."""
    return F.expr(f"size(flatten({shape})) - size({shape})")


def geometry_type(shape: str) -> Column:
    """Return the GeoJSON geometry type of a computed shape: Polygon or MultiPolygon."""
    return F.expr(f"if(size({shape}) = 1, 'Polygon', 'MultiPolygon')")


def approximate_circle(x: str, y: str, radius: float, num_sides: int) -> Column:
    """Approximate a circle with a regular polygon of equal area, returned as a shape."""
    step = 2 * math.pi / num_sides
    circumradius = f"{radius * math.sqrt(step / math.sin(step))}d"
    angle = f"corner % {num_sides} * {step}d"
    vertex = f"array({x} + {circumradius} * cos({angle}), {y} + {circumradius} * sin({angle}))"
    return F.expr(
        f"array(array(transform(sequence(0, {num_sides}), corner -> {vertex})))"
    )


def _fan_triangle_area_sql(ring: str) -> str:
    """Return SQL for the signed area of the triangle formed by edge ``i`` and the ring's first vertex.

    Coordinates are taken relative to that vertex to preserve precision for small shapes.
    """
    ax, ay, bx, by = (
        f"({ring}[{idx}][{axis}] - {ring}[0][{axis}])"
        for idx in ("i - 1", "i")
        for axis in (0, 1)
    )
    return f"({ax} * {by} - {bx} * {ay}) / 2"


def _signed_area_sql(ring: str) -> str:
    return _sum_over_edges_sql(ring, _fan_triangle_area_sql(ring))


def _sum_over_edges_sql(ring: str, term: str) -> str:
    return f"aggregate(sequence(1, size({ring}) - 1), 0d, (total, i) -> total + {term})"


def _sum_over_rings_sql(shape: str, term: str) -> str:
    terms = f"flatten(transform({shape}, polygon -> transform(polygon, (ring, ring_no) -> {term})))"
    return f"aggregate({terms}, 0d, (total, term) -> total + term)"
