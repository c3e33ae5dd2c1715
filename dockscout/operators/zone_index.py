"""Point-in-polygon join backed by a grid index.

All polygon processing happens once, on the zone side. Each polygon is split into horizontal slabs at the y coordinates
of its vertices, so that each slab is a row of trapezoids (Dobkin and Lipton, 1976), and the trapezoids are indexed by
grid cell. Locating a point then takes one hash lookup on its cell and a few comparisons per trapezoid in that cell.
This is a plain equi-join with a residual condition: it stays in whole-stage codegen and, as long as the index can be
broadcast, the points are never shuffled, regardless of skew. Where zones overlap, the later zone's pieces are clipped
when the index is built, so a lookup is a single join for any layer.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockscout.functions import shapes
from dockscout.functions.geodesy import LambertConformalConic, is_valid_coordinate
from dockscout.functions.grid import Grid, cell_key
from dockscout.kernels.overlaps import HalfPlane
from dockscout.kernels.trapezoids import build_cell_index
from dockscout.operators.edges import ring_edges, rings
from dockscout.operators.frames import (
    add_codegen_barrier,
    estimate_total_bytes,
    with_columns_evaluated_once,
    with_join_hint,
)
from dockscout.operators.projection import project_layer
from dockscout.storage import materialize

# Adding this fraction of a number's magnitude gives the next larger double (Rump et al., 2009).
_NEXT_FLOAT_EPSILON = 2.0**-53 * (1 + 2.0**-52)
_VERTICES_PER_SHARD = 10_000


class ContainmentRule(Enum):
    """How holes and boundaries are treated when testing whether a zone contains a point."""

    OUTER_RING = "holes are ignored, and west and south edges are inside, so touching zones never share a point"
    INTERIOR = "holes and all edges are outside"


@dataclass(frozen=True)
class ZoneIndex:
    """A spatial index for point-in-polygon lookups. Build it once and reuse it across batch or streaming DataFrames."""

    pieces: DataFrame
    max_cuts: int
    attributes: tuple[str, ...]
    containment: ContainmentRule
    grid: Grid
    plane: LambertConformalConic | None

    @classmethod
    def build(
        cls,
        zones: DataFrame,
        attributes: Sequence[str],
        containment: ContainmentRule,
        cell_size: float | None = None,
        plane: LambertConformalConic | None = None,
        keep_overlaps: bool = False,
    ) -> ZoneIndex:
        """Index ``zones`` (``zone_pos``, ``coordinates``) so that their ``attributes`` can be joined to points.

        Overlapping areas are assigned to the first zone in the layer, or to all of them with ``keep_overlaps``.
        Results do not depend on ``cell_size``, which defaults to about one cell per vertex. Edges are straight lines
        in the zones' own coordinates, unless ``plane`` is given, in which case zones and points are projected first.
        """
        if plane:
            zones = project_layer(zones, plane)
        num_vertices, spacing = _vertex_count_and_spacing(zones)
        grid = Grid.near(cell_size or spacing)
        num_shards = math.ceil((num_vertices + 1) / _VERTICES_PER_SHARD)
        labeled = zones.select(
            "zone_pos", "coordinates", F.struct(*attributes).alias("label")
        )
        pieces = materialize(
            _build_index_entries(
                _upward_edges(labeled, containment),
                grid,
                num_shards,
                containment,
                keep_overlaps,
            )
        )
        size_bytes, max_cuts = pieces.agg(
            estimate_total_bytes(pieces), F.expr("nvl(max(size(cuts)), 0)")
        ).first()
        pieces = pieces.selectExpr(
            "* EXCEPT (cuts)", *(f"get(cuts, {i}) AS cut_{i}" for i in range(max_cuts))
        )
        return cls(
            with_join_hint(pieces, size_bytes),
            max_cuts,
            tuple(attributes),
            containment,
            grid,
            plane,
        )

    def place(self, points: DataFrame, x: str, y: str, prefix: str = "") -> DataFrame:
        """Add the attributes of the zone that contains each point, or nulls if no zone does.

        Returns exactly one row per point, unless the index keeps overlaps, in which case a point in several zones
        gets one row for each.
        """
        if self.plane:
            easting, northing = (
                F.when(is_valid_coordinate(x, y), value)
                for value in self.plane.point(x, y)
            )
            points = with_columns_evaluated_once(points, _x=easting, _y=northing)
        else:
            points = points.selectExpr("*", f"{x} AS _x", f"{y} AS _y")
        joined = (
            add_codegen_barrier(points)
            .alias("point")
            .join(self.pieces.alias("piece"), self._holds(), "left")
        )
        attribute_exprs = [
            f"piece.label.{name} AS {prefix}{name}" for name in self.attributes
        ]
        return joined.selectExpr("point.*", *attribute_exprs).drop("_x", "_y")

    def _holds(self) -> Column:
        """Build the join condition. Side tests use cross products, which are exact at vertices and on vertical edges."""

        def build_side_predicate(side: str, comparison: str) -> str:
            edge = f"piece.{side}"
            return f"({edge}_x IS NULL OR {edge}_dy * (_x - {edge}_x) {comparison} {edge}_dx * (_y - {edge}_y))"

        west_predicate = build_side_predicate(
            "west", ">=" if self.containment is ContainmentRule.OUTER_RING else ">"
        )
        is_inside = f"piece.south <= _y AND _y < piece.north AND {west_predicate} AND {build_side_predicate('east', '<')}"
        for cut in (f"piece.cut_{i}" for i in range(self.max_cuts)):
            is_inside += f" AND ({cut} IS NULL OR {cut}.dy * (_x - {cut}.x) - {cut}.dx * (_y - {cut}.y) >= {cut}.margin)"
        return (self.grid.cell_of("_x", "_y") == F.col("piece.cell")) & F.expr(
            is_inside
        )


def _vertex_count_and_spacing(zones: DataFrame) -> tuple[int, float | None]:
    """Return the vertex count and average spacing: the square root of the polygons' bounding box area per vertex."""
    polygons = zones.selectExpr("explode(coordinates) AS polygon").selectExpr(
        "array(polygon) AS shape"
    )
    boxes = polygons.withColumns(
        {"vertices": shapes.vertex_count("shape"), **shapes.bounding_box("shape")}
    )
    spacing = "sqrt(sum((max_x - min_x) * (max_y - min_y)) / sum(vertices))"
    return boxes.selectExpr("coalesce(sum(vertices), 0)", spacing).first()


def _upward_edges(zones: DataFrame, containment: ContainmentRule) -> DataFrame:
    """Return the edges that bound slabs, oriented from lower endpoint ``(x1, y1)`` to upper endpoint ``(x2, y2)``.

    A slab includes its southern boundary. Under ``INTERIOR``, horizontal edges and local maxima on that boundary must
    be excluded, so each is enclosed by two vertical sentinel edges one ULP high, marked with ``fence`` +1 and -1.
    """
    ring_rows = rings(zones, ["zone_pos", "label"])
    if containment is ContainmentRule.OUTER_RING:
        ring_rows = ring_rows.where("ring_no = 0")
    stack_rows = [
        "ay != by, 0, if(ay < by, ax, bx), least(ay, by), if(ay < by, bx, ax), greatest(ay, by)"
    ]
    if containment is ContainmentRule.INTERIOR:
        is_horizontal_or_peak = (
            "ay = by OR (ay < by AND by > ring[vertex_no % (size(ring) - 1) + 1][1])"
        )
        next_float_y = f"by + (abs(by) * {_NEXT_FLOAT_EPSILON}d + 1e-150d)"
        for sign, x_expr in (
            (1, "if(ay = by, least(ax, bx), bx)"),
            (-1, "if(ay = by, greatest(ax, bx), bx)"),
        ):
            stack_rows.append(
                f"{is_horizontal_or_peak}, {sign}, {x_expr}, by, {x_expr}, {next_float_y}"
            )
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (needed, fence, x1, y1, x2, y2)"
    return (
        ring_edges(ring_rows)
        .selectExpr("zone_pos", "polygon_no", "label", stack_expr)
        .where("needed")
    )


def _build_index_entries(
    edges: DataFrame,
    grid: Grid,
    num_shards: int,
    containment: ContainmentRule,
    keep_overlaps: bool,
) -> DataFrame:
    """Build each cell's trapezoids. Grid rows are independent, so they are partitioned into shards of bounded size."""
    passthrough_cols = ["label"]
    cut_ddl = ", ".join(f"{name}: double" for name in HalfPlane._fields)
    sides_ddl = ", ".join(
        f"{side}_{part} double"
        for side in ("west", "east")
        for part in ("x", "y", "dx", "dy")
    )
    geometry_ddl = f"cell_x bigint, cell_y bigint, south double, north double, {sides_ddl}, cuts array<struct<{cut_ddl}>>"
    schema = StructType(
        [*edges.select(*passthrough_cols).schema, *StructType.fromDDL(geometry_ddl)]
    )
    cell_size = grid.side
    west_is_inside = containment is ContainmentRule.OUTER_RING
    pieces = (
        edges.withColumn("cell_y", grid.span("y1", "y2"))
        .selectExpr("*", f"int(pmod(cell_y, {num_shards})) AS shard")
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: build_cell_index(
                shard, cell_size, passthrough_cols, west_is_inside, keep_overlaps
            ),
            schema,
        )
    )
    return pieces.withColumn("cell", cell_key("cell_x", "cell_y")).drop(
        "cell_x", "cell_y"
    )
