"""Range joins on bounding boxes, implemented as equi-joins on grid cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockscout.functions import shapes
from dockscout.functions.grid import Grid
from dockscout.operators.frames import materialize_lookup

BBOX_COLUMNS = ("min_x", "min_y", "max_x", "max_y")


def with_zone_bounds(zones: DataFrame, shape: str = "coordinates") -> DataFrame:
    """Add ``min_x``, ``min_y``, ``max_x`` and ``max_y`` over all polygons of each zone."""
    return zones.withColumns(shapes.bounding_box(shape))


def with_segment_bbox(
    df: DataFrame, start: tuple[str, str], end: tuple[str, str], margin: float
) -> DataFrame:
    """Add the bounding box of the segment from ``start`` to ``end``, padded by ``margin``."""
    min_exprs = (
        f"least({a}, {b}) - {margin}d AS min_{axis}"
        for axis, a, b in zip("xy", start, end)
    )
    max_exprs = (
        f"greatest({a}, {b}) + {margin}d AS max_{axis}"
        for axis, a, b in zip("xy", start, end)
    )
    return df.selectExpr("*", *min_exprs, *max_exprs)


def build_grid_for_boxes(boxes: DataFrame, boxes_per_side: float) -> Grid:
    """Build a grid scaled to the root mean square box size, so that the boxes cover O(n) cells in total."""
    rms_size = boxes.selectExpr(
        "sqrt(avg(pow(greatest(max_x - min_x, max_y - min_y), 2)))"
    ).first()[0]
    return Grid.near(rms_size and rms_size * boxes_per_side)


def bbox_join(
    points: DataFrame, x: str, y: str, zones: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Join each point to the ``attributes`` of every zone whose bounding box contains it, boundary included."""
    boxes = with_zone_bounds(zones).select(*attributes, *BBOX_COLUMNS)
    grid = build_grid_for_boxes(boxes, boxes_per_side=0.4)
    in_bbox = F.expr(f"{x} BETWEEN min_x AND max_x AND {y} BETWEEN min_y AND max_y")
    joined = points.join(
        materialize_lookup(grid.cover(boxes)),
        (grid.cell_of(x, y) == F.col("cell")) & in_bbox,
    )
    return joined.select(*points.columns, *attributes)


def join_overlapping_boxes(left: DataFrame, right: DataFrame, grid: Grid) -> DataFrame:
    """Return each pair of intersecting boxes once, as the structs ``a`` (from ``left``) and ``b`` (from ``right``).

    Two boxes may share many cells. To avoid duplicates, a pair is emitted only for the cell that contains the
    south-west corner of their intersection.
    """
    a, b = (
        grid.cover(boxes).select("cell", F.struct(*boxes.columns).alias(name))
        for boxes, name in ((left, "a"), (right, "b"))
    )
    intersects = F.expr(
        "a.min_x <= b.max_x AND b.min_x <= a.max_x AND a.min_y <= b.max_y AND b.min_y <= a.max_y"
    )
    reference_cell = grid.cell_of(
        "greatest(a.min_x, b.min_x)", "greatest(a.min_y, b.min_y)"
    )
    return (
        a.join(materialize_lookup(b), "cell")
        .where(intersects & (F.col("cell") == reference_cell))
        .drop("cell")
    )
