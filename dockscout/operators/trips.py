"""Filters and reshaping for trips. Columns that describe a trip end are prefixed with ``pickup_`` or ``dropoff_``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockscout.functions.geodesy import (
    EARTH_RADIUS_MILES,
    haversine,
    is_valid_coordinate,
)
from dockscout.operators.frames import materialize_lookup

TRIP_ENDS = ("pickup", "dropoff")
FEEDS = ("taxi", "bike")
POSITION_COLUMNS = ("longitude", "latitude")
COORDINATE_COLUMNS = tuple(
    f"{end}_{axis}" for end in TRIP_ENDS for axis in POSITION_COLUMNS
)


def is_metered_within(max_miles: float = 1.0, positive: bool = True) -> Column:
    """Check that the metered distance is at most ``max_miles``. The defaults match trips short enough to cycle."""
    return F.expr(
        f"trip_distance <= {max_miles}d"
        + (" AND trip_distance > 0" if positive else "")
    )


def filter_by_metered_distance(
    trips: DataFrame, max_miles: float = 1.0, positive: bool = True
) -> DataFrame:
    """Keep trips whose metered distance is at most ``max_miles`` and, if ``positive`` is set, greater than 0."""
    return trips.where(is_metered_within(max_miles, positive))


def straight_line_distance(radius: float = EARTH_RADIUS_MILES) -> Column:
    """Return the great-circle distance between pickup and dropoff."""
    return haversine(*COORDINATE_COLUMNS, radius=radius)


def filter_by_straight_line_distance(
    trips: DataFrame, max_miles: float = 2.0
) -> DataFrame:
    """Keep trips whose pickup and dropoff are strictly less than ``max_miles`` apart."""
    return trips.where(straight_line_distance() < max_miles)


def elapsed_seconds() -> Column:
    """Return whole wall-clock seconds from pickup to dropoff, independent of the session time zone."""
    return F.expr("bigint(dropoff_datetime - pickup_datetime)")


def filter_non_null_coordinates(trips: DataFrame) -> DataFrame:
    """Keep trips whose four coordinates are non-null, even if they are (0, 0) or out of range."""
    return trips.where(
        " AND ".join(f"{name} IS NOT NULL" for name in COORDINATE_COLUMNS)
    )


def filter_valid_coordinates(
    trips: DataFrame, ends: Sequence[str] = TRIP_ENDS
) -> DataFrame:
    """Keep trips with valid coordinates at each of the given ``ends``."""
    for end in ends:
        trips = trips.where(is_valid_coordinate(f"{end}_longitude", f"{end}_latitude"))
    return trips


def filter_geocoded(
    trips: DataFrame, attributes: Sequence[str], ends: Sequence[str] = TRIP_ENDS
) -> DataFrame:
    """Keep geocoded trips whose zone ``attributes`` are all non-null at each of the given ``ends``."""
    return trips.where(
        " AND ".join(f"{end}_{name} IS NOT NULL" for end in ends for name in attributes)
    )


def select_trip_end(
    trips: DataFrame,
    end: str,
    columns: Sequence[str] = POSITION_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the ``columns`` of one trip end, with the prefix removed."""
    return trips.selectExpr(*keep, *(f"{end}_{name} AS {name}" for name in columns))


def unpivot_trip_ends(
    trips: DataFrame,
    columns: Sequence[str] = POSITION_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot each trip into two rows in a single scan, with ``trip_end`` and that end's unprefixed ``columns``."""
    exploded = trips.selectExpr("*", "explode(array(true, false)) AS _is_pickup")
    end_exprs = (
        f"if(_is_pickup, pickup_{name}, dropoff_{name}) AS {name}" for name in columns
    )
    return exploded.selectExpr(
        *keep, "if(_is_pickup, 'pickup', 'dropoff') AS trip_end", *end_exprs
    )


def trip_end_counts(
    pickups_alias: str = "pickups", dropoffs_alias: str = "dropoffs"
) -> list[Column]:
    """Return aggregate expressions that count the pickups and dropoffs among unpivoted trip ends."""
    return [
        F.expr(f"count_if(trip_end = '{end}') AS {name}")
        for end, name in zip(TRIP_ENDS, (pickups_alias, dropoffs_alias))
    ]


def head_trips(trips: DataFrame, n: int, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n`` rows, for a trial run. Each task keeps at most ``n`` rows, which avoids a full sort."""
    return (trips.orderBy(*order_by) if order_by else trips).limit(n)


def rides_as_trips(rides: DataFrame) -> DataFrame:
    """Rename bike ride columns to match the taxi trip schema, so that the same operators work on both feeds."""
    column_mapping = {"start_time": "pickup_datetime", "stop_time": "dropoff_datetime"}
    for ride_end, end in zip(("start", "end"), TRIP_ENDS):
        column_mapping |= {
            f"{ride_end}_{name}": f"{end}_{name}"
            for name in (*POSITION_COLUMNS, "station_id", "station_name")
        }
    return rides.toDF(*(column_mapping.get(name, name) for name in rides.columns))


def union_feeds(
    trips: DataFrame, rides: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Union taxi trips and bike rides, returning ``feed``, the four coordinates and the ``keep`` columns."""
    taxi = trips.selectExpr("'taxi' AS feed", *COORDINATE_COLUMNS, *keep)
    return taxi.unionByName(
        rides_as_trips(rides).selectExpr("'bike' AS feed", *COORDINATE_COLUMNS, *keep)
    )


def feed_counts(taxi_alias: str = "taxi", bike_alias: str = "bike") -> list[Column]:
    """Return aggregate expressions that count the rows of ``union_feeds`` by feed."""
    return [
        F.expr(f"count_if(feed = '{feed}') AS {name}")
        for feed, name in zip(FEEDS, (taxi_alias, bike_alias))
    ]


def filter_to_common_months(
    trips: DataFrame, rides: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter both feeds to the ``file_month`` values they have in common."""
    months = materialize_lookup(
        trips.select("file_month")
        .distinct()
        .join(rides.select("file_month").distinct(), "file_month")
    )
    return trips.join(months, "file_month", "left_semi"), rides.join(
        months, "file_month", "left_semi"
    )
