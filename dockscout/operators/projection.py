"""Projection of points and zone layers from degrees to a planar coordinate system."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockscout.functions.geodesy import (
    WGS84_SRID,
    STATE_PLANE,
    LambertConformalConic,
    is_valid_coordinate,
)


def as_points(
    df: DataFrame, x_col: str, y_col: str, srid: int = WGS84_SRID
) -> DataFrame:
    """Copy two coordinate columns to ``x`` and ``y`` and add ``srid``, without transforming the coordinates."""
    return df.withColumns({"x": F.col(x_col), "y": F.col(y_col), "srid": F.lit(srid)})


def project_points(
    points: DataFrame, projection: LambertConformalConic = STATE_PLANE
) -> DataFrame:
    """Project the ``x`` and ``y`` columns from degrees. Invalid coordinates become null."""
    x, y = (
        F.when(is_valid_coordinate("x", "y"), value)
        for value in projection.point("x", "y")
    )
    return points.withColumns({"x": x, "y": y, "srid": F.lit(projection.srid)})


def project_layer(
    zones: DataFrame, projection: LambertConformalConic = STATE_PLANE
) -> DataFrame:
    """Project every vertex of a layer's ``coordinates``."""
    return zones.withColumn("coordinates", projection.shape("coordinates"))
