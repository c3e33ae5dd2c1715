"""Check that rebalancing plans clear each station's daily surplus or deficit at minimum cost."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import permutations

import numpy as np
import pytest

from dockscout.kernels.transport import solve_min_cost_flow
from dockscout.plans.rebalancing import (
    bike_rebalancing_plan,
    compute_daily_surpluses,
    plan_rebalancing,
)
from dockscout.plans.stations_sql import DAILY_SURPLUSES
from tests import brute_force
from tests.helpers import also_on_odd_city, make_ride, sorted_rows, table


def has_negative_cycle(miles, flows):
    """Return whether the residual graph has a negative-cost cycle, using Floyd-Warshall."""
    cost = miles.copy()
    for source, sink in flows:
        cost[sink, source] = -miles[source, sink]
    cost += 1e-9
    for k in range(len(cost)):
        cost = np.minimum(cost, cost[:, k, None] + cost[k])
    return bool((cost.diagonal() < 0).any())


@also_on_odd_city
def test_daily_plans_balance_stations_with_minimum_miles(spark, data_dir, duck):
    stations_by_day = defaultdict(list)
    for day, *station in duck.sql(DAILY_SURPLUSES).fetchall():
        stations_by_day[day].append(station)
    plans = bike_rebalancing_plan(spark, data_dir).collect()
    assert sorted(plan.ride_date for plan in plans) == sorted(stations_by_day)
    for day, bikes_moved, bike_miles, moves in plans:
        ids, surplus, lon, lat = map(np.array, zip(*stations_by_day[day]))
        miles, index_by_id = brute_force.miles(
            lon[:, None], lat[:, None], lon, lat
        ), dict(zip(ids, range(len(ids))))
        assert (
            bikes_moved
            == surplus[surplus > 0].sum()
            == sum(move.bikes for move in moves)
        )
        assert [move[:2] for move in moves] == sorted(
            {move[:2] for move in moves if move.bikes > 0}
        )
        flows = {
            (index_by_id[source], index_by_id[sink]): bikes
            for source, sink, bikes in moves
        }
        for (source, sink), bikes in flows.items():
            surplus[[source, sink]] += -bikes, bikes
        assert not surplus.any() and not has_negative_cycle(miles, flows)
        assert bike_miles == pytest.approx(
            sum(miles[pair] * bikes for pair, bikes in flows.items())
        )


@pytest.mark.parametrize("seed", range(30))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    sources, sinks = ([0, 1, 2, *rng.choices(range(3), k=4)] for _ in range(2))
    costs = np.array([[rng.randint(0, 6) for _ in range(3)] for _ in range(3)], float)
    inflows = solve_min_cost_flow(
        np.bincount(sources), np.bincount(sinks), costs.__getitem__
    )
    assert sum(inflows, Counter()) == Counter(sources) and [
        inflow.total() for inflow in inflows
    ] == [*np.bincount(sinks)]
    total_cost = sum(
        costs[source, sink] * amount
        for sink, inflow in enumerate(inflows)
        for source, amount in inflow.items()
    )
    assert total_cost == min(
        costs[sources, assignment].sum() for assignment in set(permutations(sinks))
    )


def test_handles_duplicates_round_trips_and_incomplete_rides(spark):
    northbound = {
        "start_longitude": 1.0,
        "start_latitude": 1.0,
        "end_longitude": 1.0,
        "end_latitude": 2.0,
    }
    rides = [make_ride(1, 7, 8, "2014-01-01 23:59", **northbound)] * 2 + [
        make_ride(2, 7, 7, "2014-01-02", **northbound),
        make_ride(3, 7, None, "2014-01-03", **northbound),
        make_ride(
            4,
            7,
            8,
            "2014-01-03",
            **northbound | {"end_longitude": 0.0, "end_latitude": 0.0}
        ),
    ]
    plans_df = plan_rebalancing(
        compute_daily_surpluses(table(spark, "bike_trips", rides))
    )
    miles_per_degree = pytest.approx(np.radians(3956))
    assert sorted_rows(plans_df) == [
        (date(2014, 1, 1), 1, miles_per_degree, [(8, 7, 1)]),
        (date(2014, 1, 2), 0, 0, []),
    ]
