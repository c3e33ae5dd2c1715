"""Tests for the planning queries and models on small inputs with hand-computed results."""

import math

import pytest

from dockscout.models.bike_demand import predict_block_demand
from dockscout.models.cycling_time import predict_cycling_times
from dockscout.models.forecast import forecast_pickups
from dockscout.models.gravity import fit_gravity
from dockscout.models.station_profiles import cluster_station_profiles
from dockscout.plans.access import with_nearest_station
from dockscout.plans.expansion import (
    ExpansionConstraints,
    find_kmeans_sites,
    plan_expansion,
)
from dockscout.plans.reconcile import UNASSIGNED, build_zone_hierarchy
from tests.helpers import (
    assert_same_rows,
    box,
    layer,
    make_ride,
    sorted_rows,
    table,
    trip,
)

WIDTH = 2.0**-8


def strip(first, last, height=1):
    """Return a rectangle covering blocks ``first`` to ``last`` in a row of square blocks, each 0.2 miles wide."""
    return [
        [
            box(
                -74 + (first - 1) * WIDTH,
                40.75,
                -74 + last * WIDTH,
                40.75 + height * WIDTH,
            )
        ]
    ]


def center(block):
    return -74 + (block - 0.5) * WIDTH, 40.75 + WIDTH / 2


def make_ride_between(ride_id, start, end, **columns):
    names = ("start_longitude", "start_latitude", "end_longitude", "end_latitude")
    return make_ride(
        ride_id,
        time="2014-01-06 08:00",
        **dict(zip(names, (*center(start), *center(end)))),
        **columns,
    )


@pytest.fixture(scope="module")
def street(spark):
    return layer(spark, [strip(block, block) for block in range(1, 13)])


def test_expansion_plan_adds_linked_stations_toward_busiest_block(spark, street):
    trips = table(
        spark,
        "taxi_trips",
        [trip(i, center(block)) for i, block in enumerate([1, 3, 5, *[7] * 9, 12])],
    )
    rides = table(spark, "bike_trips", [make_ride_between(1, 1, 1)])
    stations = [
        (1, "A", 0, 10, *center(1)[::-1], "In Service", 0),
        (2, "B", 0, 99, *center(7)[::-1], "Planned", 0),
    ]
    limits = ExpansionConstraints(
        budget=350,
        station_cost=100,
        dock_cost=1,
        min_docks=5,
        max_docks=40,
        link_miles=0.45,
    )
    plan = plan_expansion(
        trips, rides, table(spark, "stations", stations), street, limits
    )
    steps = plan.select(
        "build_order",
        "block_id",
        "linked_station_id",
        "linked_block_id",
        "docks",
        "total_cost",
    )
    assert sorted_rows(steps) == [
        (1, 3, 1, None, 10, 110),
        (2, 5, None, 3, 10, 220),
        (3, 7, None, 5, 30, 350),
    ]

    cold_start_plan = plan_expansion(
        trips, rides, table(spark, "stations", []), street, limits
    )
    assert sorted_rows(cold_start_plan.select("build_order", "block_id", "docks")) == [
        (1, 7, 5),
        (2, 5, 5),
        (3, 3, 5),
    ]


def test_zone_hierarchy_fills_gaps_and_ignores_boundary_overshoot(spark):
    blocks = layer(
        spark,
        [strip(1, 12), strip(13, 13), strip(14, 14), strip(15, 15), strip(30, 30)],
    )
    borough_shapes = [strip(1, 12, height=1.25), strip(13, 14) + strip(20, 20)]
    boroughs = layer(spark, borough_shapes, "boroughs", boroname=["West", "East"])
    neighborhoods = layer(
        spark,
        [strip(1, 13), strip(14, 14)],
        "neighborhoods",
        neighborhood=["Spills", "Harbor"],
    )
    block_zones = build_zone_hierarchy(blocks, neighborhoods, boroughs).where(
        "zone_level = 'block'"
    )
    assert_same_rows(
        block_zones.select(
            "block_id", "borough", "neighborhood", block_zones.area / WIDTH**2
        ),
        [
            (1, "West", "Spills", 15),
            *((block, "East", "Harbor", 1) for block in (2, 3, 4)),
            (5, UNASSIGNED, UNASSIGNED, 1),
            (-3, "East", UNASSIGNED, 1),
        ],
    )


def test_no_stations_yields_null_nearest_and_one_site_per_position(spark, street):
    trips = table(
        spark,
        "taxi_trips",
        [trip(1, center(2)), trip(1, center(2)), trip(2, center(1)), trip(3, (0, 0))],
    )
    stations = table(spark, "stations", [{"station_id": 1}])
    assert sorted_rows(with_nearest_station(trips, stations)) == [
        (1, None, None),
        (1, None, None),
        (2, None, None),
    ]
    assert sorted_rows(
        find_kmeans_sites(trips, stations, street).drop("x_ft", "y_ft")
    ) == [(1, 1, 0), (2, 2, 0)]


def test_identical_profiles_share_a_cluster(spark):
    hours = {9: 8, 5: 17, 7: 8, 6: 8, 8: 17}
    rides = [
        make_ride(0, station, time=f"2014-01-06 {hour:02d}:00")
        for station, hour in hours.items()
    ] * 10
    clusters = cluster_station_profiles(table(spark, "bike_trips", rides))
    assert sorted_rows(clusters) == sorted(
        (station, 10, hour, 1 + (hour == 8), 0) for station, hour in hours.items()
    )


def test_models_handle_one_or_zero_training_rows(spark, street, tmp_path):
    trips = table(
        spark, "taxi_trips", [trip(1, center(1), center(3), time="2014-01-06")]
    )
    one_training_row = table(
        spark, "bike_trips", [make_ride_between(1, 1, 5, trip_duration=300)] * 2
    )
    no_training_rows = table(
        spark, "bike_trips", [make_ride_between(5, 5, 10, trip_duration=300)]
    )
    for rides, seconds, log_ends in (
        (one_training_row, 300, math.log(2)),
        (no_training_rows, None, None),
    ):
        times = predict_cycling_times(rides, trips, str(tmp_path)).rows
        assert_same_rows(times.where("feed = 'taxi'"), [("taxi", 1, None, seconds)])
        demand = predict_block_demand(trips, rides, street, str(tmp_path)).rows
        assert_same_rows(demand.select("predicted_log_ends"), [(log_ends,)] * 12)


def test_gravity_fit_is_null_with_too_few_flows(spark):
    neighborhoods = layer(
        spark, [strip(1, 1), strip(2, 2)], "neighborhoods", neighborhood=["A", "B"]
    )
    trips = table(
        spark,
        "taxi_trips",
        [trip(1, center(1), center(2)), trip(2, center(2), center(1))],
    )
    fits = fit_gravity(trips, table(spark, "bike_trips", []), neighborhoods)
    assert sorted_rows(fits) == [("bike", 0, *[None] * 5), ("taxi", 2, *[None] * 5)]


def test_forecast_repeats_weekly_pattern_without_data_leakage(spark):
    days = ["2013-12-16", "2013-12-23", "2013-12-30"] * 2 + ["2014-01-01"] * 50 + [None]
    trips = table(
        spark,
        "taxi_trips",
        [trip(i, center(1), time=day) for i, day in enumerate(days)],
    )
    rows = forecast_pickups(
        trips, layer(spark, [strip(1, 1)], "neighborhoods", neighborhood=["A"])
    ).rows.collect()
    assert len(rows) == 28 and sum(row.actual for row in rows) == 50
    assert [row.forecast for row in rows] == pytest.approx(
        [2 * (row.trip_date.weekday() == 0) for row in rows]
    )
