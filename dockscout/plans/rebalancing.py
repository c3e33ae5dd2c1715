"""Plan the nightly van moves that restore each station's bike inventory after the day's rides."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscout.functions.geodesy import EARTH_RADIUS_MILES, is_valid_coordinate
from dockscout.kernels.transport import MOVE_FIELDS, plan_moves
from dockscout.operators.frames import spread
from dockscout.operators.trips import (
    COORDINATE_COLUMNS,
    TRIP_ENDS,
    rides_as_trips,
    unpivot_trip_ends,
)
from dockscout.sources.tables import read_table


def compute_daily_surpluses(rides: DataFrame) -> DataFrame:
    """Compute ``surplus`` (arrivals minus departures) and mean coordinates per ``ride_date`` and station.

    Rides are deduplicated, assigned to their start date, and must have a station and valid coordinates at both ends,
    so each day's surpluses sum to 0.
    """
    required_columns = (
        "ride_id",
        "date(pickup_datetime) AS ride_date",
        "pickup_station_id",
        "dropoff_station_id",
        *COORDINATE_COLUMNS,
    )
    valid_rides = rides_as_trips(rides).selectExpr(*required_columns).dropna()
    for end in TRIP_ENDS:
        valid_rides = valid_rides.where(
            is_valid_coordinate(f"{end}_longitude", f"{end}_latitude")
        )
    trip_ends = unpivot_trip_ends(
        valid_rides.distinct(),
        ["station_id", "longitude", "latitude"],
        keep=["ride_date"],
    )
    return trip_ends.groupBy("ride_date", "station_id").agg(
        F.expr("sum(if(trip_end = 'dropoff', 1, -1)) AS surplus"),
        F.avg("longitude").alias("longitude"),
        F.avg("latitude").alias("latitude"),
    )


def plan_rebalancing(surpluses: DataFrame) -> DataFrame:
    """Compute each day's ``moves`` that bring every surplus to zero while minimizing ``bike_miles``.

    Days are solved in parallel. Each day's input has one entry per unbalanced station, regardless of ride volume.
    """

    @F.arrow_udf(f"bike_miles double, moves array<struct<{MOVE_FIELDS}>>")
    def plan_moves_udf(stations_by_day: pa.Array) -> pa.Array:
        return plan_moves(stations_by_day, EARTH_RADIUS_MILES)

    unbalanced_station = F.when(
        F.col("surplus") != 0,
        F.struct("station_id", "surplus", "longitude", "latitude"),
    )
    daily_stations = (
        spread(surpluses, "ride_date")
        .groupBy("ride_date")
        .agg(
            F.expr("sum(greatest(surplus, 0)) AS bikes_moved"),
            F.sort_array(F.collect_list(unbalanced_station)).alias("stations"),
        )
    )
    return daily_stations.select(
        "ride_date", "bikes_moved", F.inline(F.array(plan_moves_udf("stations")))
    )


def bike_rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the van moves that rebalance the stations after each day's rides with the fewest bike-miles."""
    return plan_rebalancing(
        compute_daily_surpluses(read_table(spark, data_dir, "bike_trips"))
    )
