"""Brute-force reference implementations of the geometry and graph operators, sharing no code with the library."""

import math
from collections import defaultdict
from fractions import Fraction
from itertools import pairwise

import numpy as np


def ring_area(ring):
    x, y = (np.array(ring) - ring[0]).T
    return abs(x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2


def area(shape):
    return sum(ring_area(outer) - sum(map(ring_area, holes)) for outer, *holes in shape)


def segments(shape):
    """Return the nonzero-length edges of a shape as rows of x1, y1, x2, y2."""
    return np.array(
        [
            (*a, *b)
            for polygon in shape
            for ring in polygon
            for a, b in pairwise(ring)
            if a != b
        ]
    )


def perimeter(shape):
    x1, y1, x2, y2 = segments(shape).T
    return np.hypot(x2 - x1, y2 - y1).sum()


def vertices(shape):
    return [tuple(vertex) for polygon in shape for ring in polygon for vertex in ring]


def holds(shape, x, y, strict):
    """Test point-in-polygon exactly. Unless ``strict``, ignore holes and perturb the point east-north-east."""
    if x is None or y is None:
        return False
    x, y = Fraction(x), Fraction(y)
    if not strict:
        x = x + Fraction(1, 10**40)
        y = y + Fraction(1, 10**80)
    for polygon in shape:
        crossings, on_edge = 0, False
        for edge in segments([polygon if strict else polygon[:1]]):
            x1, y1, x2, y2 = map(Fraction, edge)
            in_bbox = min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(
                y1, y2
            )
            on_edge |= in_bbox and (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1)
            crossings += (y1 > y) != (y2 > y) and x < x1 + (x2 - x1) * (y - y1) / (
                y2 - y1
            )
        if crossings % 2 and not on_edge:
            return True
    return False


def contains_points(shape, points):
    """Test containment of many points with the even-odd rule. No point may lie on an edge."""
    x1, y1, x2, y2 = segments(shape).T
    x, y = np.asarray(points).T[:, :, None]
    left_of_edge = ((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)) * (y2 - y1) > 0
    return (((y1 > y) != (y2 > y)) & left_of_edge).sum(axis=1) % 2 == 1


def distance_to_edges(edges, points):
    x1, y1, x2, y2 = np.asarray(edges).T
    x, y = np.asarray(points).T[:, :, None]
    t = np.clip(
        ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1))
        / ((x2 - x1) ** 2 + (y2 - y1) ** 2),
        0,
        1,
    )
    return np.hypot(x - x1 - t * (x2 - x1), y - y1 - t * (y2 - y1)).min(axis=1)


def distance(shape, points):
    return np.where(
        contains_points(shape, points), 0, distance_to_edges(segments(shape), points)
    )


def find_crossing_ys(edges, clearance=0.0):
    """Return the y of every intersection where each edge extends more than ``clearance`` past the other."""
    edges = edges[np.argsort(edges[:, [0, 2]].min(axis=1))]
    min_xs = edges[:, [0, 2]].min(axis=1)
    crossing_ys = []
    for i, (ax, ay, bx, by) in enumerate(edges):
        cx, cy, dx, dy = edges[
            i + 1 : np.searchsorted(min_xs, max(ax, bx), side="right")
        ].T
        ab_length, cd_length = math.hypot(bx - ax, by - ay), np.hypot(dx - cx, dy - cy)
        c, d = (
            ((bx - ax) * (y - ay) - (by - ay) * (x - ax)) / ab_length
            for x, y in ((cx, cy), (dx, dy))
        )
        a, b = (
            ((dx - cx) * (y - cy) - (dy - cy) * (x - cx)) / cd_length
            for x, y in ((ax, ay), (bx, by))
        )
        crosses = (
            (a * b < 0) & (c * d < 0) & (np.abs([a, b, c, d]).min(axis=0) > clearance)
        )
        crossing_ys.extend(ay + (by - ay) * a[crosses] / (a[crosses] - b[crosses]))
    return crossing_ys


def covered_area(shapes, times=1):
    """Return the area covered by at least ``times`` shapes, summed over horizontal slabs with no edge crossings."""
    edges_per_shape = [segments(shape) for shape in shapes]
    edges = np.concatenate(edges_per_shape) - np.tile(edges_per_shape[0][0, :2], 2)
    shape_ids = np.repeat(
        np.arange(len(shapes)), [len(shape_edges) for shape_edges in edges_per_shape]
    )
    x1, y1, x2, y2 = edges.T
    total = 0.0
    for south, north in pairwise(np.unique([*y1, *find_crossing_ys(edges)])):
        y = (south + north) / 2
        active = np.flatnonzero((y1 > y) != (y2 > y))
        x = x1[active] + (x2 - x1)[active] * (y - y1[active]) / (y2 - y1)[active]
        x = x[np.lexsort((x, shape_ids[active]))]
        order = np.argsort(x)
        depth = np.cumsum(np.where(order % 2 == 0, 1, -1))
        total += np.diff(x[order])[depth[:-1] >= times].sum() * (north - south)
    return total


def hull(points):
    """Return the convex hull as a closed ring, using the gift wrapping algorithm."""
    points = set(map(tuple, points))
    ring = [min(points)]
    while len(ring) == 1 or ring[-1] != ring[0]:
        current = ring[-1]
        best = next(point for point in points if point != current)
        for point in points:
            cross = (best[0] - current[0]) * (point[1] - current[1]) - (
                best[1] - current[1]
            ) * (point[0] - current[0])
            if cross < 0 or (
                cross == 0 and math.dist(current, point) > math.dist(current, best)
            ):
                best = point
        ring.append(best)
    return [list(point) for point in ring]


def assert_valid(shape):
    """Assert that rings are closed and simple, no edges cross or repeat, and holes lie inside their outer ring."""
    assert shape
    for outer, *holes in shape:
        for ring in (outer, *holes):
            assert (
                ring[0] == ring[-1] and len(set(map(tuple, ring))) == len(ring) - 1 >= 3
            )
        assert all(
            contains_points([[outer]], [np.mean(hole[:2], axis=0)])[0] for hole in holes
        )
    edges = segments(shape)
    assert len({frozenset([(x1, y1), (x2, y2)]) for x1, y1, x2, y2 in edges}) == len(
        edges
    )
    assert not find_crossing_ys(edges, clearance=1e-12)


def miles(lon1, lat1, lon2, lat2):
    lon1, lat1, lon2, lat2 = map(np.radians, (lon1, lat1, lon2, lat2))
    haversine = (
        np.sin((lat2 - lat1) / 2) ** 2
        + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 3956 * np.arcsin(np.sqrt(np.clip(haversine, 0, 1)))


def build_adjacency(edges):
    neighbors = defaultdict(set)
    for a, b in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    return neighbors


def components(nodes, edges):
    """Label each node with the smallest node in its connected component, using only edges between the given nodes."""
    nodes = set(nodes)
    neighbors = build_adjacency(edges)
    labels = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            node = stack.pop()
            if node in nodes and node not in labels:
                labels[node] = root
                stack.extend(neighbors[node])
    return labels


def best_paths(edges, origins):
    """Return the minimum (cost, hops, origin) for each reachable node, using Bellman-Ford relaxation."""
    best = {origin: (0, 0, origin) for origin in origins}
    improved = True
    while improved:
        improved = False
        for source, target, cost in edges:
            if source in best:
                candidate = (
                    best[source][0] + cost,
                    best[source][1] + 1,
                    best[source][2],
                )
                if target not in best or candidate < best[target]:
                    best[target], improved = candidate, True
    return best


def pagerank(edges, damping=0.85):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    transition = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transition[nodes.index(source), nodes.index(target)] += weight
    transition[transition.sum(axis=1) == 0] = 1
    transition = damping * transition / transition.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transition, 512)[0].tolist()))


def modularity(edges, community):
    total_weight = sum(weight for *_, weight in edges)
    internal_weight = 0
    volume = defaultdict(int)
    for a, b, weight in edges:
        internal_weight += weight * (community[a] == community[b])
        volume[community[a]] += weight
        volume[community[b]] += weight
    return internal_weight / total_weight - sum(
        (size / total_weight / 2) ** 2 for size in volume.values()
    )


def best_modularity_gain(edges, community):
    """Return the largest modularity gain from merging two communities or moving one node to another or a new one."""
    total_weight = sum(weight for *_, weight in edges)
    degree, volume, node_weights, pair_weights = (defaultdict(int) for _ in range(4))
    for a, b, weight in [*edges, *((b, a, weight) for a, b, weight in edges)]:
        degree[a] += weight
        volume[community[a]] += weight
        node_weights[a, community[b]] += weight
        pair_weights[community[a], community[b]] += weight
    gains = [
        weight - volume[a] * volume[b] / total_weight / 2
        for (a, b), weight in pair_weights.items()
        if a != b
    ]
    for node, target in [*node_weights, *((node, None) for node in degree)]:
        source = community[node]
        if target != source:
            volume_delta = volume[target] - volume[source] + degree[node]
            gains.append(
                node_weights[node, target]
                - node_weights[node, source]
                - degree[node] * volume_delta / total_weight / 2
            )
    return max(gains) / total_weight


def dbscan(points, eps_miles, min_points):
    """Run DBSCAN on (id, longitude, latitude) rows using all pairwise distances and return (id, role, cluster)."""
    ids = np.array([point[0] for point in points])
    lon, lat = np.array([point[1:] for point in points]).T
    neighbors = {
        i: ids[miles(x, y, lon, lat) <= eps_miles].tolist() for i, x, y in points
    }
    core_ids = {
        i for i, neighbor_ids in neighbors.items() if len(neighbor_ids) >= min_points
    }
    labels = components(
        core_ids, ((a, b) for a in core_ids for b in neighbors[a] if a < b)
    )
    assignments = []
    for i, neighbor_ids in neighbors.items():
        cluster_id = min(
            (labels[j] for j in neighbor_ids if j in core_ids), default=None
        )
        assignments.append(
            (
                i,
                (
                    "core"
                    if i in core_ids
                    else "noise" if cluster_id is None else "border"
                ),
                cluster_id,
            )
        )
    return assignments
