"""Clip zones to Web Mercator map tiles.

A tile is a rectangle in longitude and latitude. Each zoom level clips the previous level's output, so a large zone's
full geometry is replicated only for its few coarsest tiles. Zones are processed independently, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockscout.functions import shapes
from dockscout.kernels.arrays import apply_in_chunks
from dockscout.kernels.clipping import clip_shapes
from dockscout.operators.frames import with_columns_evaluated_once
from dockscout.storage import materialize_as_parquet

TILE_COLUMNS = ("zoom", "tile_x", "tile_y")
MAX_ZOOM = 30
# Pieces below this fraction of their zone's area are slivers, too small to render.
MIN_SHARE = 1e-6

_SHAPE_BATCH_SIZE = 500


def clip_to_tiles(
    zones: DataFrame, keep: Sequence[str], zooms: Sequence[int]
) -> DataFrame:
    """Return one row per zone and tile, with the clipped ``outline`` and its ``share`` of the zone's area.

    Rows below ``MIN_SHARE`` are dropped. Disjoint pieces become separate polygons, and holes are preserved. Areas
    outside the Web Mercator bounds have no tile.
    """
    if not zooms or not all(0 <= zoom <= MAX_ZOOM for zoom in zooms):
        raise ValueError(
            f"Zoom levels run from 0 to {MAX_ZOOM}, and one is needed: {list(zooms)}"
        )
    pieces = zones.selectExpr(*keep, "coordinates AS outline")
    pieces = with_columns_evaluated_once(
        pieces, zone_area=shapes.area("outline")
    ).where("zone_area > 0")
    levels = []
    for zoom in sorted(set(zooms)):
        pieces = materialize_as_parquet(
            _clip_at_zoom(pieces.select(*keep, "zone_area", "outline"), zoom),
            "tile-pieces",
        )
        levels.append(pieces.select(*TILE_COLUMNS, *keep, "share", "outline"))
    return reduce(DataFrame.union, levels)


def _clip_at_zoom(pieces: DataFrame, zoom: int) -> DataFrame:
    """Assign pieces to the tiles at ``zoom``, clipping only those that cross a tile boundary."""
    tiles_per_axis = 2**zoom

    def explode_tile_range(low: str, high: str) -> str:
        first, last = (
            f"int(least(greatest(floor({tiles_per_axis} * {fraction}), 0), {tiles_per_axis - 1}))"
            for fraction in (low, high)
        )
        return f"explode(sequence({first}, {last}))"

    def to_mercator_y(latitude: str) -> str:
        return f"(1 - asinh(tan(radians(least(greatest({latitude}, -89), 89)))) / pi()) / 2"

    sides = {"west": "tile_x", "east": "tile_x + 1"}
    tile_bounds = [
        f"360d * ({column}) / {tiles_per_axis} - 180 AS {side}"
        for side, column in sides.items()
    ]
    sides = {"north": "tile_y", "south": "tile_y + 1"}
    tile_bounds += [
        f"degrees(atan(sinh(pi() * (1 - 2d * ({row}) / {tiles_per_axis})))) AS {side}"
        for side, row in sides.items()
    ]

    @F.arrow_udf(shapes.SHAPE_TYPE)
    def clip_udf(shapes_with_bounds: pa.Array) -> pa.Array:
        return apply_in_chunks(shapes_with_bounds, _SHAPE_BATCH_SIZE, clip_shapes)

    within_tile = F.expr(
        "west <= min_x AND max_x <= east AND south <= min_y AND max_y <= north"
    )
    clip_input = F.struct(
        F.when(~within_tile, F.col("outline")).alias("shape"),
        "west",
        "south",
        "east",
        "north",
    )
    tiled = (
        with_columns_evaluated_once(pieces, **shapes.bounding_box("outline"))
        .selectExpr(
            "*",
            f"{explode_tile_range('(min_x + 180) / 360', '(max_x + 180) / 360')} AS tile_x",
        )
        .selectExpr(
            "*",
            f"{explode_tile_range(to_mercator_y('max_y'), to_mercator_y('min_y'))} AS tile_y",
        )
        .selectExpr("*", f"{zoom} AS zoom", *tile_bounds)
        .withColumn(
            "outline",
            F.when(within_tile, F.col("outline")).otherwise(clip_udf(clip_input)),
        )
        .select(*TILE_COLUMNS, *pieces.columns)
    )
    return with_columns_evaluated_once(
        tiled, share=shapes.area("outline") / F.col("zone_area")
    ).where(F.col("share") >= MIN_SHARE)
