"""Splitting straight-line paths into segments at zone borders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockscout.functions.grid import Grid
from dockscout.operators.edges import ring_edges, rings, rms_edge_length
from dockscout.operators.frames import materialize_lookup

# Tolerance that biases the intersection tests toward false positives, since an extra split only subdivides a segment.
_EPSILON_SQL = "1e-9d"


def split_paths_at_borders(paths: DataFrame, zones: DataFrame) -> DataFrame:
    """Split each distinct path ``x1, y1, x2, y2`` (with ``x1 <= x2``) at zone borders, returning one row per segment.

    Adds the segment's ``share`` of the path length and its midpoint as ``longitude`` and ``latitude``. A path is joined
    only to edges in the grid cells it passes through, so its cost scales with its length, not its bounding box area.
    """
    edges = ring_edges(rings(zones, [])).select("ax", "ay", "bx", "by")
    cell_size = f"{Grid.near(rms_edge_length(edges) or None).side}d"

    def explode_cells_sql(start: str, end: str, alias: str) -> str:
        low = f"least({start}, {end}) - {_EPSILON_SQL}"
        high = f"greatest({start}, {end}) + {_EPSILON_SQL}"
        return f"explode(sequence(floor(({low}) / {cell_size}), floor(({high}) / {cell_size}))) AS {alias}"

    def interpolate_y_sql(x: str, y_if_vertical: str) -> str:
        return f"nvl(y1 + (y2 - y1) * try_divide(least(greatest({x}, x1), x2) - x1, x2 - x1), {y_if_vertical})"

    edge_cells = edges.selectExpr(
        "*", explode_cells_sql("ax", "bx", "edge_x")
    ).selectExpr("*", explode_cells_sql("ay", "by", "edge_y"))
    path_cells = paths.selectExpr(
        "*", explode_cells_sql("x1", "x2", "cell_x")
    ).selectExpr(
        "*",
        explode_cells_sql(
            interpolate_y_sql(f"cell_x * {cell_size}", "y1"),
            interpolate_y_sql(f"(cell_x + 1) * {cell_size}", "y2"),
            "cell_y",
        ),
    )
    cross_product = "(x2 - x1) * (by - ay) - (y2 - y1) * (bx - ax)"
    path_fraction = (
        f"try_divide((ax - x1) * (by - ay) - (ay - y1) * (bx - ax), {cross_product})"
    )
    edge_fraction = (
        f"try_divide((ax - x1) * (y2 - y1) - (ay - y1) * (x2 - x1), {cross_product})"
    )
    intersects = f"abs({path_fraction} - 0.5d) < 0.5d AND abs({edge_fraction} - 0.5d) <= 0.5d + {_EPSILON_SQL}"
    return (
        path_cells.join(
            materialize_lookup(edge_cells),
            F.expr(f"cell_x = edge_x AND cell_y = edge_y AND {intersects}"),
            "left",
        )
        .groupBy(*paths.columns)
        .agg(
            F.expr(
                f"concat(array(0d), sort_array(collect_set({path_fraction})), array(1d)) AS cuts"
            )
        )
        .selectExpr("*", "explode(sequence(1, size(cuts) - 1)) AS cut")
        .selectExpr(
            *paths.columns,
            "cuts[cut] - cuts[cut - 1] AS share",
            "(cuts[cut] + cuts[cut - 1]) / 2 AS middle",
        )
        .selectExpr(
            "* EXCEPT (middle)",
            "x1 + middle * (x2 - x1) AS longitude",
            "y1 + middle * (y2 - y1) AS latitude",
        )
    )
