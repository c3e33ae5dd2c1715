"""Resolve zone overlaps by subtracting the convex regions of earlier zones from those of later ones.

The remainder is defined by the same edges and cross products that test the earlier regions, with the result negated.
No intersection points are computed, so rounding can neither drop a point nor assign it to two zones.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations
from typing import NamedTuple

# The smallest positive float, so ``difference >= STRICT_MARGIN`` is equivalent to ``difference > 0``.
STRICT_MARGIN = math.ulp(0.0)


class HalfPlane(NamedTuple):
    """The points with ``dy * (px - x) - dx * (py - y) >= margin``: east of an edge if ``dy`` is positive, else west.

    ``(x, y)`` is the edge's lower endpoint. The half-plane includes the edge unless the margin is ``STRICT_MARGIN``.
    """

    x: float
    y: float
    dx: float
    dy: float
    margin: float

    def opposite(self) -> HalfPlane:
        return HalfPlane(
            self.x, self.y, -self.dx, -self.dy, STRICT_MARGIN - self.margin
        )

    def x_at(self, y: float) -> float:
        return self.x + self.dx * ((y - self.y) / self.dy)

    def ends_at(self, y: float) -> bool:
        return y - self.y in (0, abs(self.dy))


class ConvexRegion(NamedTuple):
    """The intersection of the half-planes in ``sides``, restricted to ``south <= y < north``."""

    south: float
    north: float
    sides: tuple[HalfPlane, ...]


def subtract_regions(
    region: ConvexRegion, clip_regions: Iterable[ConvexRegion], tolerance: float
) -> list[ConvexRegion]:
    """Return disjoint parts that cover exactly the points of ``region`` outside all ``clip_regions``."""
    parts = [region]
    for clip_region in clip_regions:
        if not (
            parts := [
                remainder
                for part in parts
                for remainder in _subtract(part, clip_region, tolerance)
            ]
        ):
            break
    return parts


def _subtract(
    region: ConvexRegion, clip_region: ConvexRegion, tolerance: float
) -> Iterator[ConvexRegion]:
    south = max(region.south, clip_region.south)
    north = min(region.north, clip_region.north)
    if _is_empty(
        ConvexRegion(south, north, region.sides + clip_region.sides), tolerance
    ):
        yield region
        return
    side_parts = (
        ConvexRegion(
            south, north, (*region.sides, *clip_region.sides[:i], side.opposite())
        )
        for i, side in enumerate(clip_region.sides)
    )
    for remainder in (
        region._replace(north=south),
        region._replace(south=north),
        *side_parts,
    ):
        if not _is_empty(remainder, tolerance):
            yield _drop_redundant_sides(remainder, tolerance)


def _is_empty(region: ConvexRegion, tolerance: float) -> bool:
    return region.south >= region.north or any(
        _are_sides_disjoint(*pair, region, tolerance)
        for pair in combinations(region.sides, 2)
    )


def _drop_redundant_sides(region: ConvexRegion, tolerance: float) -> ConvexRegion:
    """Drop sides implied by another side, starting with the most recently added."""
    sides = list(dict.fromkeys(region.sides))
    for side in sides[::-1]:
        if any(
            _are_sides_disjoint(other, side.opposite(), region, tolerance)
            for other in sides
            if other != side
        ):
            sides.remove(side)
    return region._replace(sides=tuple(sides))


def _are_sides_disjoint(
    a: HalfPlane, b: HalfPlane, region: ConvexRegion, tolerance: float
) -> bool:
    """Return whether two sides are provably disjoint in the region's y range. False negatives only add redundant parts."""
    if (a.dy > 0) == (b.dy > 0):
        return False
    western, eastern = (b, a) if a.dy > 0 else (a, b)
    may_touch = STRICT_MARGIN in (a.margin, b.margin)
    if a.x == b.x and (a.dx == b.dx == 0 or a[:4] == b.opposite()[:4]):
        return may_touch
    return all(
        eastern.x_at(y) - western.x_at(y)
        >= (0 if allow_touch and a.ends_at(y) and b.ends_at(y) else tolerance)
        for y, allow_touch in ((region.south, may_touch), (region.north, True))
    )
