"""Check graph, clustering and planning queries on the sample tables against brute-force results or their invariants."""

import math
from collections import Counter

import numpy as np
import pytest

from dockscout.operators.geocoding import assign_block
from dockscout.plans import access, demand, expansion, flows, stations, validation
from dockscout.plans.common_sql import (
    DEMAND_CTES,
    SERVED_BLOCKS_SUBQUERY,
    SHORT_TAXI_TRIPS,
    docked,
    neighbors_cte,
    placed,
    to_state_plane,
    usable,
)
from dockscout.plans.flows_sql import CORRIDORS
from dockscout.sources.tables import read_table
from tests import brute_force
from tests.helpers import also_on_odd_city, assert_same_rows


@pytest.fixture(scope="module")
def borders(duck):
    return duck.sql(f"WITH {neighbors_cte()} SELECT a, b FROM neighbors").fetchall()


@pytest.fixture(scope="module")
def served(duck):
    return {
        block
        for (block,) in duck.sql(
            f"WITH {docked()} FROM {SERVED_BLOCKS_SUBQUERY}"
        ).fetchall()
    }


@pytest.fixture(scope="module")
def trip_ends(duck):
    return dict(duck.sql(f"WITH {DEMAND_CTES} FROM demand").fetchall())


@also_on_odd_city
def test_hops_to_service(spark, data_dir, borders, served, trip_ends):
    paths = brute_force.best_paths([(a, b, 1) for a, b in borders], served)
    expected = [(block, *paths.get(block, [None] * 3)[1:]) for block in trip_ends]
    assert_same_rows(access.hops_to_service(spark, data_dir), expected)


@also_on_odd_city
def test_greedy_station_placement(spark, data_dir, borders, served, trip_ends):
    adjacency = brute_force.build_adjacency(borders)
    covered, expected, total_gain = (
        served.union(*(adjacency[block] for block in served)),
        [],
        0,
    )
    for pick_no in range(1, 21):
        gains = {
            site: sum(
                trip_ends[block] for block in (adjacency[site] | {site}) - covered
            )
            for site in trip_ends
        }
        site = min(gains, key=lambda block: (-gains[block], block))
        total_gain += gains[site]
        covered |= adjacency[site] | {site}
        expected.append((pick_no, site, gains[site], total_gain))
    assert_same_rows(
        expansion.greedy_station_placement(spark, data_dir),
        [row for row in expected if row[2]],
    )


@also_on_odd_city
def test_expansion_zones(spark, data_dir, borders, served, trip_ends):
    mean = np.mean(list(trip_ends.values()))
    zones = brute_force.components(
        {block for block, count in trip_ends.items() if count > mean} - served, borders
    )
    expected = []
    for block, zone in zones.items():
        counts = [trip_ends[other] for other in zones if zones[other] == zone]
        expected.append((block, trip_ends[block], zone, len(counts), sum(counts)))
    assert_same_rows(expansion.expansion_zones(spark, data_dir), expected)


def test_expansion_plan_stays_connected_and_within_budget(spark, data_dir, duck):
    constraints = expansion.ExpansionConstraints()
    plan = (
        expansion.station_expansion_plan(spark, data_dir).sort("build_order").collect()
    )
    in_service_filter = (
        f"status_value = 'In Service' AND {usable('longitude', 'latitude')}"
    )
    network = duck.sql(
        f"SELECT longitude, latitude FROM stations WHERE {in_service_filter}"
    ).fetchall()
    total_cost = 0
    for order, site in enumerate(plan, start=1):
        assert (
            brute_force.miles(site.longitude, site.latitude, *np.array(network).T).min()
            <= constraints.link_miles
        )
        assert site.linked_station_id is not None or site.linked_block_id in [
            row.block_id for row in plan[: order - 1]
        ]
        assert (
            constraints.min_docks <= site.docks <= constraints.max_docks
            and site.trip_ends > 0
        )
        total_cost += constraints.station_cost + site.docks * constraints.dock_cost
        assert (site.build_order, site.total_cost) == (order, total_cost)
        network.append((site.longitude, site.latitude))
    assert (
        0
        <= constraints.budget - total_cost
        < constraints.station_cost + constraints.min_docks * constraints.dock_cost
    )


@also_on_odd_city
def test_kmeans_station_sites(spark, data_dir, duck):
    pickups = duck.sql(
        f"""
        WITH {placed(SHORT_TAXI_TRIPS, "block")}, {docked()}
        SELECT block1, {to_state_plane("x1", "y1")} FROM placed WHERE block1 NOT IN {SERVED_BLOCKS_SUBQUERY}"""
    ).fetchall()
    blocks, points = (np.array(column) for column in zip(*pickups))
    sites = (
        expansion.kmeans_station_sites(spark, data_dir).sort("x_ft", "y_ft").collect()
    )
    assert [site.site_no for site in sites] == list(range(1, 26))
    squared_distances = (
        (points[:, None] - [(site.x_ft, site.y_ft) for site in sites]) ** 2
    ).sum(axis=2)
    for i, site in enumerate(sites):
        in_cluster = squared_distances.argmin(axis=1) == i
        assert site.pickups == in_cluster.sum()
        assert site.squared_feet == pytest.approx(
            squared_distances[in_cluster, i].sum(), rel=1e-12, abs=1e-3
        )
        assert math.dist(points[in_cluster].mean(axis=0), (site.x_ft, site.y_ft)) <= 100
    busiest_blocks = [block for block, _ in Counter(sorted(blocks)).most_common(25)]
    baseline_centroids = [
        points[blocks == block].mean(axis=0) for block in busiest_blocks
    ]
    assert (
        squared_distances.min(axis=1).sum()
        <= ((points[:, None] - baseline_centroids) ** 2).sum(axis=2).min(axis=1).sum()
    )


@also_on_odd_city
def test_pickup_density_clusters(spark, data_dir, duck):
    points = duck.sql(
        f"SELECT DISTINCT trip_id, x1, y1 FROM {SHORT_TAXI_TRIPS} WHERE {usable('x1', 'y1')}"
    ).fetchall()
    expected = brute_force.dbscan(points, 0.05, max(5, math.ceil(len(points) / 2000)))
    assert_same_rows(demand.pickup_density_clusters(spark, data_dir), expected)


@also_on_odd_city
def test_station_pagerank(spark, data_dir, duck):
    pairs = duck.sql(
        "SELECT start_station_id a, end_station_id b, 1 FROM bike_trips WHERE a + b IS NOT NULL"
    )
    rides = pairs.fetchall()
    departures, arrivals = (
        Counter(ride[endpoint] for ride in rides) for endpoint in (0, 1)
    )
    expected = [
        (node, departures[node], arrivals[node], score)
        for node, score in brute_force.pagerank(rides).items()
    ]
    assert_same_rows(stations.station_pagerank(spark, data_dir), expected)


@also_on_odd_city
def test_ride_time_paths(spark, data_dir, duck):
    rides_sql = "(SELECT start_station_id a, end_station_id b, trip_duration t FROM bike_trips WHERE a <> b AND t > 0)"
    edges = duck.sql(
        f"SELECT a, b, list(t ORDER BY t)[(count(*) + 1) // 2] FROM {rides_sql} GROUP BY a, b"
    ).fetchall()
    [(source,)] = duck.sql(
        f"SELECT a FROM {rides_sql} GROUP BY a ORDER BY count(*) DESC, a LIMIT 1"
    ).fetchall()
    paths = brute_force.best_paths(edges, [source])
    expected = [
        (node, source, *paths.get(node, [None] * 2)[:2])
        for node in {endpoint for edge in edges for endpoint in edge[:2]}
    ]
    assert_same_rows(stations.ride_time_paths(spark, data_dir), expected)


@also_on_odd_city
def test_flow_communities(spark, data_dir, duck):
    edges = duck.sql(f"SELECT block_a, block_b, trips FROM ({CORRIDORS})").fetchall()
    rows = flows.flow_communities(spark, data_dir).collect()
    community = {row.block_id: row.community_id for row in rows}
    assert {row.block_id: row.trips for row in rows} == Counter(
        node for *endpoints, trips in edges for node in endpoints * trips
    )
    assert community == brute_force.components(
        community, [(a, b) for a, b, _ in edges if community[a] == community[b]]
    )
    assert brute_force.best_modularity_gain(edges, community) <= 1e-9
    counties = dict(duck.sql("SELECT objectid, geoid[:5] FROM blocks").fetchall())
    assert brute_force.modularity(edges, community) >= brute_force.modularity(
        edges, counties
    )


@also_on_odd_city
def test_through_traffic_matches_points_sampled_along_paths(spark, data_dir, duck):
    paths = duck.sql(
        f"""
        WITH {placed(SHORT_TAXI_TRIPS, "block")} SELECT x1, y1, x2, y2, trip_distance FROM placed
        WHERE block1 IS NOT NULL AND block2 IS NOT NULL AND (x1 <> x2 OR y1 <> y2)"""
    ).to_arrow_table()
    steps_df = spark.createDataFrame(paths).selectExpr(
        "*", "explode(sequence(0, 999)) AS step"
    )
    points_df = steps_df.selectExpr(
        "x1 + (step + 0.5d) / 1000 * (x2 - x1) AS longitude",
        "y1 + (step + 0.5d) / 1000 * (y2 - y1) AS latitude",
        "trip_distance / 1000 AS miles",
    )
    geocoded_df = assign_block(points_df, read_table(spark, data_dir, "blocks"))
    sampled_miles = dict(geocoded_df.groupBy("block_id").sum("miles").collect())
    for row in validation.block_through_traffic(spark, data_dir).collect():
        assert row.miles == pytest.approx(
            sampled_miles.get(row.block_id, 0), abs=0.002 * row.trips
        )
