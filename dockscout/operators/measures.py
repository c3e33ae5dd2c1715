"""Areas, centroids, convex hulls and buffers of a layer's zones, in the layer's coordinate units."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockscout.functions import shapes
from dockscout.kernels.arrays import apply_in_chunks
from dockscout.kernels.buffers import buffer_per_row
from dockscout.kernels.hulls import hull_per_key, hull_per_row
from dockscout.operators.frames import spread

_HULL_SALT_BUCKETS = 1024
_BUFFER_BATCH_SIZE = 128


def with_zone_areas(
    zones: DataFrame, geometry_col: str = "coordinates", name: str = "area"
) -> DataFrame:
    """Add each zone's area, excluding holes."""
    return zones.withColumn(name, shapes.area(geometry_col))


def total_area(zones: DataFrame) -> DataFrame:
    """Return one row with ``n_zones`` and ``total_area``. Overlapping areas are double-counted."""
    return with_zone_areas(zones).selectExpr(
        "count(*) AS n_zones", "coalesce(sum(area), 0d) AS total_area"
    )


def with_zone_centroids(
    zones: DataFrame, geometry_col: str = "coordinates"
) -> DataFrame:
    """Add each zone's ``area`` and its centroid, as ``centroid_x`` and ``centroid_y``."""
    x, y = shapes.centroid(geometry_col, "area")
    return with_zone_areas(zones, geometry_col).withColumns(
        {"centroid_x": x, "centroid_y": y}
    )


def with_hulls(zones: DataFrame) -> DataFrame:
    """Add ``hull``, the convex hull of all of a zone's vertices, as one closed ring."""
    return zones.withColumn(
        "hull", _convex_hull(F.expr("flatten(flatten(coordinates))"))
    )


def hull_layer(zones: DataFrame) -> DataFrame:
    """Replace each zone's geometry with its convex hull."""
    return (
        with_hulls(zones)
        .withColumn("coordinates", F.expr("array(array(hull))"))
        .drop("hull")
    )


def layer_hull(zones: DataFrame, group_col: str | None = None) -> DataFrame:
    """Compute the convex ``hull`` of all zones, or one hull per value of ``group_col``.

    Partial hulls can be merged exactly, so the aggregation runs per batch, then per salt bucket, then per group.
    """
    key = group_col or "layer"
    vertices = zones.selectExpr(
        group_col or f"0 AS {key}", "flatten(flatten(coordinates)) AS hull"
    )
    hulls = vertices.mapInArrow(hull_per_key, vertices.schema.toNullable())
    hulls = hulls.withColumn("salt", F.spark_partition_id() % _HULL_SALT_BUCKETS)
    for keys in ([key, "salt"], [key]):
        merged_df = hulls.groupBy(*keys).agg(
            F.expr("flatten(collect_list(hull)) AS hull")
        )
        hulls = merged_df.withColumn("hull", _convex_hull(F.col("hull")))
    return hulls if group_col else hulls.drop(key)


def buffer_layer(
    zones: DataFrame, distance: float = 0.01, quarter_segments: int = 16
) -> DataFrame:
    """Buffer each zone's geometry by ``distance``, keeping the other columns.

    Corners are rounded with ``quarter_segments`` segments per quarter circle. A zone's polygons merge where their
    buffers overlap and its holes shrink or close, but different zones never merge.
    """
    if distance <= 0:
        raise ValueError("The buffer distance must be positive.")
    buffer_fn = partial(
        buffer_per_row, distance=distance, quarter_segments=quarter_segments
    )
    buffer_udf = F.arrow_udf(
        lambda batch: apply_in_chunks(batch, _BUFFER_BATCH_SIZE, buffer_fn),
        shapes.SHAPE_TYPE,
    )
    buffered_df = spread(zones).withColumn("coordinates", buffer_udf("coordinates"))
    return (
        buffered_df.withColumn("geom_type", shapes.geometry_type("coordinates"))
        if "geom_type" in zones.columns
        else buffered_df
    )


def _convex_hull(vertices: Column) -> Column:
    return F.arrow_udf(hull_per_row, shapes.RING_TYPE)(vertices)
