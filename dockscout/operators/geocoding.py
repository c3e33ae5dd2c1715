"""Reverse geocoding of points, trips and stations against the block, borough and neighborhood layers.

Input coordinates are in degrees. With ``srid`` 2263, points and layers are projected to state-plane feet before the
point-in-polygon test. This shifts edges by about a centimeter, so it only affects points right on a boundary.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from dockscout.functions.geodesy import WGS84_SRID, get_projection
from dockscout.operators.trips import TRIP_ENDS, filter_geocoded
from dockscout.operators.zone_index import ContainmentRule, ZoneIndex
from dockscout.session import run_in_parallel


def block_index(blocks: DataFrame, srid: int = WGS84_SRID) -> ZoneIndex:
    """Build an index that maps a point to the ``block_id`` of the first block whose outer ring contains it."""
    renamed_df = blocks.withColumnRenamed("objectid", "block_id")
    return ZoneIndex.build(
        renamed_df, ["block_id"], ContainmentRule.OUTER_RING, plane=get_projection(srid)
    )


def borough_index(
    zones: DataFrame, name: str = "boroname", srid: int = WGS84_SRID
) -> ZoneIndex:
    """Build an index that maps a point to the ``borough`` (column ``name``) of the first zone strictly containing it."""
    renamed_df = zones.selectExpr("zone_pos", "coordinates", f"{name} AS borough")
    return ZoneIndex.build(
        renamed_df, ["borough"], ContainmentRule.INTERIOR, plane=get_projection(srid)
    )


def build_neighborhood_index(
    neighborhoods: DataFrame, srid: int = WGS84_SRID
) -> ZoneIndex:
    """Build an index that maps a point to the ``neighborhood`` of the first zone strictly containing it."""
    return ZoneIndex.build(
        neighborhoods,
        ["neighborhood"],
        ContainmentRule.INTERIOR,
        plane=get_projection(srid),
    )


class CityLayers(NamedTuple):
    """The block and borough indexes used to geocode trips for the rankings."""

    blocks: ZoneIndex
    boroughs: ZoneIndex

    @classmethod
    def build(
        cls, blocks: DataFrame, boroughs: DataFrame, srid: int = WGS84_SRID
    ) -> CityLayers:
        builders = partial(block_index, blocks, srid), partial(
            borough_index, boroughs, srid=srid
        )
        return cls(*run_in_parallel(blocks.sparkSession, *builders))


def geocode_points(
    points: DataFrame, layers: Sequence[ZoneIndex], prefix: str = ""
) -> DataFrame:
    """Add each layer's attributes for the point at ``longitude`` and ``latitude``, or nulls if no zone matches."""
    for layer in layers:
        points = layer.place(points, f"{prefix}longitude", f"{prefix}latitude", prefix)
    return points


def geocode_and_filter_points(
    points: DataFrame, layers: Sequence[ZoneIndex]
) -> DataFrame:
    """Geocode points and keep those that match a zone in every layer."""
    return geocode_points(points, layers).where(
        " AND ".join(f"{name} IS NOT NULL" for name in _attribute_names(layers))
    )


def geocode_trips(
    trips: DataFrame, layers: Sequence[ZoneIndex], endpoints: Sequence[str] = TRIP_ENDS
) -> DataFrame:
    """Geocode trip endpoints against each layer independently, adding columns such as ``pickup_block_id``."""
    for endpoint in endpoints:
        trips = geocode_points(trips, layers, f"{endpoint}_")
    return trips


def geocode_and_filter_trips(
    trips: DataFrame, layers: Sequence[ZoneIndex]
) -> DataFrame:
    """Geocode trips and keep those where both endpoints match a zone in every layer."""
    return filter_geocoded(geocode_trips(trips, layers), _attribute_names(layers))


def assign_block(points: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add ``block_id`` to points. To geocode several DataFrames, call ``block_index`` once and reuse the index."""
    return geocode_points(points, [block_index(blocks)])


def assign_borough(
    points: DataFrame, zones: DataFrame, name: str = "boroname"
) -> DataFrame:
    """Add ``borough`` to points, from a borough layer or from the column ``name`` of another layer."""
    return geocode_points(points, [borough_index(zones, name)])


def assign_neighborhood(points: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Add ``neighborhood`` to points."""
    return geocode_points(points, [build_neighborhood_index(neighborhoods)])


def join_within(
    points: DataFrame, zones: DataFrame, attributes: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join each point to every zone that strictly contains it, adding the zone's ``zone_pos`` and ``attributes``."""
    if how not in ("left", "inner"):
        raise ValueError(f"how must be 'left' or 'inner', not {how!r}")
    index = ZoneIndex.build(
        zones, ["zone_pos", *attributes], ContainmentRule.INTERIOR, keep_overlaps=True
    )
    joined_df = index.place(points, "longitude", "latitude")
    return joined_df if how == "left" else joined_df.where("zone_pos IS NOT NULL")


def station_block_ids(stations: DataFrame, blocks: ZoneIndex) -> DataFrame:
    """Return the ``block_id`` of each station located in a block. Blocks with several stations are not deduplicated."""
    return geocode_and_filter_points(stations, [blocks]).select("block_id")


def _attribute_names(layers: Sequence[ZoneIndex]) -> list[str]:
    return [name for layer in layers for name in layer.attributes]
