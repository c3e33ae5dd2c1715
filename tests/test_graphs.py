"""Test the graph, distance and clustering operators against brute-force reference implementations."""

import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest

from dockscout import settings
from dockscout.operators import frames
from dockscout.operators.communities import find_communities
from dockscout.operators.covering import greedy_cover
from dockscout.operators.density import find_density_clusters
from dockscout.operators.graphs import connected_components, pagerank, shortest_paths
from dockscout.operators.kmeans import fit_initial_centers, refine_centers
from dockscout.operators.proximity import NearestSiteIndex, SiteRadiusIndex
from dockscout.storage import get_checkpoint_dir
from tests import brute_force
from tests.helpers import assert_same_rows, frame


def random_links(seed, num_nodes, count):
    """Generate random weighted edges, skewed so that a third of them start at node 0."""
    rng = random.Random(seed)
    return [
        (
            rng.randrange(num_nodes) if i % 3 else 0,
            rng.randrange(num_nodes),
            rng.randint(1, 4),
        )
        for i in range(count)
    ]


@pytest.mark.parametrize("links_at_once", [10**6, 20])
def test_connected_components(spark, configure, links_at_once):
    configure(settings.ROWS_PER_TASK, links_at_once)
    edges = [
        *pairwise(range(1000, 1200)),
        *((a - 5, b - 5) for a, b, _ in random_links(1, 300, 150)),
    ]
    nodes = [*range(-5, 300), *range(1000, 1200)]
    result_df = connected_components(
        frame(spark, "node long", zip(nodes)),
        frame(spark, "source long, target long", edges),
    )
    labels = brute_force.components(nodes, edges)
    assert_same_rows(
        result_df,
        [
            (node, label, [*labels.values()].count(label))
            for node, label in labels.items()
        ],
    )


def test_shortest_paths(spark, either_join):
    detour = [(3, 514, 20), *((a, b, 1) for a, b in pairwise([3, *range(500, 515)]))]
    edges = random_links(2, 120, 290) + detour
    origins = [3, 4, 4, 999]
    result_df = shortest_paths(
        frame(spark, "source long, target long, cost int", edges),
        frame(spark, "node long", zip(origins)),
    )
    assert_same_rows(
        result_df,
        [
            (node, *path)
            for node, path in brute_force.best_paths(edges, origins).items()
        ],
    )


def test_iteration_checkpoints_are_cleaned_up(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_checkpoints = set(checkpoint_dir.glob("pass-*"))
    chain_df = spark.range(8).selectExpr(
        "id AS source", "id + 1 AS target", "1 AS cost"
    )
    assert shortest_paths(chain_df, spark.range(1).toDF("node")).count() == 9
    assert set(checkpoint_dir.glob("pass-*")) == existing_checkpoints


def test_pagerank_with_dangling_nodes_and_self_loops(spark):
    edges = [*random_links(3, 90, 120), (200, 200, 1)]
    result_df = pagerank(frame(spark, "source long, target long, weight long", edges))
    assert_same_rows(result_df, brute_force.pagerank(edges).items())


def test_communities_recover_planted_partition(spark):
    cliques = [(a, b, 3) for a in range(24) for b in range(a) if a // 6 == b // 6]
    edges = [*cliques, (0, 6, 1), (7, 12, 1), (13, 18, 1), (100, 101, 1)]
    result_df = find_communities(
        frame(spark, "source long, target long, weight long", edges)
    )
    assert_same_rows(
        result_df.drop("degree"),
        [*((node, node // 6 * 6) for node in range(24)), (100, 100), (101, 100)],
    )


def test_communities_converge_to_same_result_regardless_of_config(spark, configure):
    edges = [(a, b, weight) for a, b, weight in random_links(12, 150, 400) if a != b]
    baseline = find_communities(
        frame(spark, "source long, target long, weight long", edges)
    ).collect()
    assert (
        brute_force.best_modularity_gain(
            edges, {row.node: row.community for row in baseline}
        )
        <= 1e-8
    )
    configure(settings.ROWS_PER_TASK, 10)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_same_rows(
        find_communities(
            frame(spark, "source long, target long, weight long", edges[::-1])
        ),
        baseline,
    )


def test_communities_with_high_degree_hubs_and_empty_graph(spark, either_join):
    stars = [(hub, hub + leaf, 1) for hub in (0, 1000) for leaf in range(1, 300)]
    edges_df = frame(
        spark, "source long, target long, weight long", [*stars, (0, 1000, 1)]
    )
    expected = [(hub + node, hub) for hub in (0, 1000) for node in range(300)]
    assert_same_rows(find_communities(edges_df).drop("degree"), expected)
    assert find_communities(edges_df.limit(0)).isEmpty()


def test_community_modularity_is_no_worse_than_known_partition(spark):
    ring = [(node, (node + 1) % 36, 1) for node in range(36)]
    known_communities = {node: node // 6 for node in range(36)}
    edges_df = frame(spark, "source long, target long, weight long", ring)
    result_df = find_communities(
        edges_df, frame(spark, "node long, community long", known_communities.items())
    )
    modularity = brute_force.modularity(ring, dict(result_df.drop("degree").collect()))
    assert modularity == pytest.approx(brute_force.modularity(ring, known_communities))


@pytest.mark.parametrize("shortlist", [2, 1000])
def test_greedy_cover_matches_reference_for_any_shortlist_size(spark, shortlist):
    rng = random.Random(4)
    demand = [rng.randint(1, 3) for _ in range(40)]
    candidates = [
        (
            site,
            {item: demand[item] for item in rng.sample(range(40), 4)},
            site < 3,
            rng.sample(range(30), 5),
        )
        for site in range(30)
    ]
    expected, covered = [], set()
    while True:
        gain, site = max(
            (sum(demand[item] for item in covers.keys() - covered), -site)
            for site, covers, is_open, opened_by in candidates
            if is_open
            or any(selected_site in opened_by for selected_site, _ in expected)
        )
        if not gain:
            break
        expected.append((-site, gain))
        covered |= candidates[-site][1].keys()
    candidates_df = frame(
        spark,
        "site long, covers map<long, long>, is_open boolean, opened_by array<long>",
        candidates,
    )
    assert [
        (pick.site, pick.gain) for pick in greedy_cover(candidates_df, shortlist)
    ] == expected


def random_global_points(seed, count, std_dev):
    """Generate random (lon, lat) points around New York, the antimeridian, the North Pole and the equator."""
    rng, positions = random.Random(seed), []
    for lon, lat, lon_std_dev in (
        (-74, 40.7, std_dev),
        (180, -20, std_dev),
        (0, 89.999, 90),
        (0, 0, std_dev),
    ) * count:
        wrapped_lon = (rng.gauss(lon, lon_std_dev) + 180) % 360 - 180
        positions.append((wrapped_lon, min(rng.gauss(lat, std_dev), 89.99999)))
    return positions


def test_nearest_sites_at_any_distance(spark, either_join):
    positions = random_global_points(5, 8, 0.01)
    sites = [(i % 30, *pos) for i, pos in enumerate(positions)] + [(99, *positions[3])]
    points = (
        random_global_points(6, 40, 0.02)
        + random_global_points(7, 20, 15)
        + [(180.0, 10.0), (-180.0, -89.9)]
    )
    sites_df = frame(spark, "site_id long, site_lon double, site_lat double", sites)
    points_df = frame(spark, "longitude double, latitude double", points)
    result_df = NearestSiteIndex.for_points(sites_df, points_df).nearest(points_df)
    expected = [
        (
            *pos,
            *min(
                (float(brute_force.miles(*pos, x, y)), site_id)
                for site_id, x, y in sites
            ),
        )
        for pos in points
    ]
    assert_same_rows(
        result_df.select("longitude", "latitude", "miles", "site_id"),
        expected,
        rel=1e-8,
    )


def test_radius_search_across_antimeridian_and_pole(spark, either_join):
    sites = [(i, *pos) for i, pos in enumerate(random_global_points(8, 5, 1))]
    points = random_global_points(9, 60, 2)
    radius_index = SiteRadiusIndex.build(
        frame(spark, "site_id long, site_lon double, site_lat double", sites), 100.0
    )
    result_df = radius_index.pairs(
        frame(spark, "longitude double, latitude double", points)
    )
    expected = [
        (*pos, *site)
        for pos in points
        for site in sites
        if brute_force.miles(*pos, *site[1:]) <= 100
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    "direct_pairs", [10**9, 30], ids=["spots at once", "finer cells first"]
)
def test_density_clusters(spark, monkeypatch, direct_pairs):
    monkeypatch.setattr("dockscout.operators.density.SPOTS_PER_BLOCK", 4)
    positions = (
        random_global_points(10, 300, 0.002)
        + random_global_points(11, 60, 0.0003)
        + [(-74.004, 40.7)] * 700
    )
    points = [(i, *pos) for i, pos in enumerate(positions)]
    points_df = frame(spark, "id long, longitude double, latitude double", points)
    expected = brute_force.dbscan(points, 0.05, 12)
    assert {role for _, role, _ in expected} == {"core", "border", "noise"}
    assert_same_rows(
        find_density_clusters(points_df, "id", 0.05, lambda total: 12, direct_pairs),
        expected,
    )


def random_points_in_square(seed, count, side_degrees, west=0.0, south=0.0):
    """Generate (lon, lat) points uniformly distributed over a square at the equator."""
    rng = random.Random(seed)
    return [
        (west + rng.uniform(0, side_degrees), south + rng.uniform(0, side_degrees))
        for _ in range(count)
    ]


def test_density_clusters_limit_shuffled_rows_per_point(spark, monkeypatch):
    shuffled_row_counts = []

    def spread_spy(df, *keys):
        shuffled_row_counts.append(df.count())
        return frames.spread(df, *keys)

    monkeypatch.setattr("dockscout.operators.density.spread", spread_spy)
    # A typical point's neighbor count is close to the core point threshold, so nearly every cell is ambiguous.
    points = [
        (i, *pos) for i, pos in enumerate(random_points_in_square(12, 4000, 0.006))
    ]
    points_df = frame(spark, "id long, longitude double, latitude double", points)
    assert_same_rows(
        find_density_clusters(points_df, "id", 0.05, lambda total: 195),
        brute_force.dbscan(points, 0.05, 195),
    )
    assert 0 < sum(shuffled_row_counts) < 8 * len(points)


@pytest.mark.parametrize(
    "spots_per_block", [10**6, 150], ids=["whole tiles", "salted tiles"]
)
def test_density_clusters_with_gaps_just_below_and_above_radius(
    spark, monkeypatch, either_join, spots_per_block
):
    monkeypatch.setattr("dockscout.operators.density.SPOTS_PER_BLOCK", spots_per_block)
    monkeypatch.setattr("dockscout.kernels.reach.PAIRS_AT_ONCE", 40)
    # The 0.05-mile radius is 0.000724 degrees; the gaps between the dense groups are 0.00071 and 0.00073 degrees.
    dense_points = [
        pos
        for west in (0.0, 0.00091, 0.00184)
        for pos in random_points_in_square(13, 400, 0.0002, west)
    ]
    points = [
        (i, *pos)
        for i, pos in enumerate(
            dense_points + random_points_in_square(14, 150, 0.002, south=0.0007) * 2
        )
    ]
    points_df = frame(spark, "id int, longitude double, latitude double", points)
    expected = brute_force.dbscan(points, 0.05, 401)
    assert {role for _, role, _ in expected} == {"core", "border", "noise"}
    assert len({cluster for _, role, cluster in expected if role == "core"}) == 2
    assert_same_rows(
        find_density_clusters(points_df, "id", 0.05, lambda total: 401), expected
    )


def test_kmeans_reseeds_empty_clusters_and_converges_to_centroids(spark):
    positions = np.random.default_rng(0).normal(size=(60, 2))
    points_df = frame(
        spark,
        "features array<double>, weight long",
        [(pos, 1) for pos in positions.tolist()],
    )
    clusters = refine_centers(
        points_df, [(0.0, 0.0), (50.0, 50.0)], k=4, tolerance=1e-9
    )
    centers = np.array([cluster.center for cluster in clusters])
    labels = np.linalg.norm(positions[:, None] - centers, axis=2).argmin(axis=1)
    np.testing.assert_allclose(
        centers, [positions[labels == i].mean(axis=0) for i in range(4)]
    )


@pytest.mark.parametrize("count", [26, 101])
def test_kmeans_with_extreme_outliers(spark, count):
    points = [([float(i), 0.0], 1) for i in range(count - 3)] + [
        ([10.0**exponent, 1.0], 1) for exponent in (4, 6, 8)
    ]
    points_df = frame(spark, "features array<double>, weight long", points)
    assert (
        len(refine_centers(points_df, fit_initial_centers(points_df, 25, 0.1), 25, 0.1))
        == 25
    )


def test_kmeans_with_fewer_distinct_points_than_clusters(spark):
    points_df = frame(
        spark,
        "features array<double>, weight long",
        [([0.1, 0.7], 1)] * 7 + [([0.3, 0.3], 2)] * 3,
    )
    clusters = refine_centers(
        points_df, fit_initial_centers(points_df, 4, 1e-9), 4, 1e-9
    )
    assert [cluster[:3] for cluster in clusters] == [
        ((0.1, 0.7), 7, 0),
        ((0.3, 0.3), 6, 0),
    ]
