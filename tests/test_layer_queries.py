"""Check layer queries that have no SQL equivalent against brute-force implementations on the sample tables."""

import json
import re
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import numpy as np
import pytest

from dockscout.plans import access, layers, loading, rankings, reconcile
from dockscout.plans.common_sql import neighbors_cte, to_state_plane, usable
from dockscout.plans.rankings_sql import BLOCK_END_COUNTS
from tests import brute_force
from tests.helpers import also_on_odd_city, assert_same_rows
from tests.test_shapes import assert_is_buffer


def near(value, rel=1e-8):
    return pytest.approx(value, rel=rel, abs=0)


def load_shapes(duck, table, key="objectid"):
    return dict(duck.sql(f"SELECT {key}, coordinates FROM {table}").fetchall())


def load_projected_shapes(duck, table, key):
    ring_sql = f"list_transform(ring, lambda v: {to_state_plane('v[1]', 'v[2]')})"
    shape_sql = f"list_transform(coordinates, lambda polygon: list_transform(polygon, lambda ring: {ring_sql}))"
    return dict(duck.sql(f"SELECT {key}, {shape_sql} FROM {table}").fetchall())


def group_shapes_by_geoid_prefix(duck, prefix_length):
    return dict(
        duck.sql(
            f"SELECT geoid[:{prefix_length}], list(coordinates) FROM region_blocks GROUP BY 1"
        ).fetchall()
    )


def convex_hull(*shapes):
    return [
        [
            brute_force.hull(
                [vertex for shape in shapes for vertex in brute_force.vertices(shape)]
            )
        ]
    ]


def centroid(ring):
    x, y = (np.array(ring) - ring[0]).T
    cross = x[:-1] * y[1:] - x[1:] * y[:-1]
    return [
        ring[0][axis] + (v[:-1] + v[1:]) @ cross / cross.sum() / 3
        for axis, v in enumerate((x, y))
    ]


@also_on_odd_city
def test_project_zones(spark, data_dir, duck):
    expected = load_projected_shapes(duck, "region_blocks", "objectid")
    rows = layers.project_zones(spark, data_dir).collect()
    assert sorted(row.block_id for row in rows) == sorted(expected)
    for row in rows:
        points = np.array(brute_force.vertices(expected[row.block_id]))
        np.testing.assert_allclose(
            brute_force.vertices(row.outline_ft), points, rtol=0, atol=1e-5
        )
        assert [row.min_x, row.min_y, row.max_x, row.max_y] == pytest.approx(
            [*points.min(0), *points.max(0)], abs=1e-5
        )
        assert row.area_sqft == near(brute_force.area(expected[row.block_id]))


@also_on_odd_city
def test_zone_hulls(spark, data_dir, duck):
    expected = []
    for block_id, shape in load_shapes(duck, "region_blocks").items():
        hull = convex_hull(shape)
        area = brute_force.area(hull)
        expected.append(
            (
                block_id,
                hull[0][0],
                area,
                brute_force.perimeter(hull),
                brute_force.area(shape) / area,
            )
        )
    assert_same_rows(layers.zone_hulls(spark, data_dir), expected)


@also_on_odd_city
def test_county_hulls(spark, data_dir, duck):
    expected = []
    for county, shapes in group_shapes_by_geoid_prefix(duck, 5).items():
        [[ring]] = hull = convex_hull(*shapes)
        measures = brute_force.area(hull), brute_force.perimeter(hull), *centroid(ring)
        expected.append((county, len(shapes), ring, *measures))
    assert_same_rows(layers.county_hulls(spark, data_dir), expected)


@also_on_odd_city
def test_block_layer_summary(spark, data_dir, duck):
    shapes = list(load_shapes(duck, "blocks").values())
    hull = convex_hull(*shapes)
    union_area = brute_force.covered_area([convex_hull(shape) for shape in shapes])
    expected = (
        len(shapes),
        sum(map(brute_force.area, shapes)),
        union_area,
        brute_force.area(hull),
        *centroid(hull[0][0]),
    )
    assert_same_rows(layers.block_layer_summary(spark, data_dir), [expected])
    polygons_by_name = defaultdict(list)
    for name, [polygon], _ in layers.block_layer_shapes(spark, data_dir).collect():
        polygons_by_name[name].append(polygon)
    brute_force.assert_valid(polygons_by_name["hull_union"])
    assert (
        brute_force.area(polygons_by_name["hull_union"]),
        polygons_by_name["layer_hull"],
    ) == (near(union_area), hull)


@also_on_odd_city
def test_dissolve_tracts(spark, data_dir, duck):
    tracts = group_shapes_by_geoid_prefix(duck, 11)
    rows = layers.dissolve_tracts(spark, data_dir).collect()
    assert sorted(row.tract for row in rows) == sorted(tracts)
    for row in rows:
        polygons = [polygon for shape in tracts[row.tract] for polygon in shape]
        polygons_by_edge = defaultdict(list)
        for i, polygon in enumerate(polygons):
            for x1, y1, x2, y2 in brute_force.segments([polygon]):
                polygons_by_edge[frozenset([(x1, y1), (x2, y2)])].append(i)
        components = brute_force.components(
            range(len(polygons)),
            [pair for pair in polygons_by_edge.values() if len(pair) == 2],
        )

        brute_force.assert_valid(row.outline)
        boundary_edges = {
            frozenset([(x1, y1), (x2, y2)])
            for x1, y1, x2, y2 in brute_force.segments(row.outline)
        }
        assert boundary_edges == {
            edge
            for edge, polygon_ids in polygons_by_edge.items()
            if len(polygon_ids) == 1
        }
        assert (row.n_blocks, row.n_polygons) == (
            len(tracts[row.tract]),
            len(set(components.values())),
        )
        assert row.n_holes == sum(len(polygon) - 1 for polygon in row.outline)
        assert [row.area, row.perimeter] == near(
            [brute_force.area(polygons), brute_force.perimeter(row.outline)]
        )


@also_on_odd_city
def test_dissolve_county_hulls(spark, data_dir, duck):
    counties = group_shapes_by_geoid_prefix(duck, 5)
    rows = layers.dissolve_county_hulls(spark, data_dir).collect()
    assert sorted(row.county for row in rows) == sorted(counties)
    for row in rows:
        hulls = [convex_hull(shape) for shape in counties[row.county]]
        brute_force.assert_valid(row.outline)
        assert (row.n_blocks, row.summed_area) == (
            len(hulls),
            near(sum(map(brute_force.area, hulls))),
        )
        assert row.union_area == near(brute_force.covered_area(hulls))
        assert row.union_area == near(brute_force.covered_area([*hulls, row.outline]))


@also_on_odd_city
def test_buffer_zones(spark, data_dir, duck):
    shapes = load_shapes(duck, "region_blocks")
    rows = layers.buffer_zones(spark, data_dir).collect()
    assert sorted(row.block_id for row in rows) == sorted(shapes)
    for row in rows:
        assert_is_buffer(row.outline, shapes[row.block_id], 0.01)
        points = np.array(brute_force.vertices(shapes[row.block_id]))
        bounds = [*(points.min(0) - 0.01), *(points.max(0) + 0.01)]
        assert [row.min_lon, row.min_lat, row.max_lon, row.max_lat] == pytest.approx(
            bounds, abs=2e-5, rel=0
        )
        assert row.area == near(brute_force.area(row.outline))


@also_on_odd_city
def test_simplify_zones(spark, data_dir, duck):
    shapes = load_shapes(duck, "region_blocks")
    rows = layers.simplify_zones(spark, data_dir).collect()
    assert sorted(row.block_id for row in rows) == sorted(shapes)
    retained_vertices = {
        vertex for row in rows for vertex in brute_force.vertices(row.outline)
    }
    for row in rows:
        original = shapes[row.block_id]
        assert [row.vertices_before, row.vertices_after] == [
            len(brute_force.vertices(s)) for s in (original, row.outline)
        ]
        assert list(map(len, row.outline)) == list(map(len, original))
        for original_ring, simplified_ring in zip(
            sum(original, []), sum(row.outline, [])
        ):
            ring = [vertex for vertex, _ in groupby(original_ring)]
            retained_indices = [
                i for i, vertex in enumerate(ring) if tuple(vertex) in retained_vertices
            ]
            assert simplified_ring == [ring[i] for i in retained_indices]
            for first, last in pairwise(retained_indices):
                chord = [[*ring[first], *ring[last]]]
                assert (
                    brute_force.distance_to_edges(chord, ring[first:last]).max()
                    <= layers.SIMPLIFY_DEGREES
                )
        brute_force.assert_valid(row.outline)

    outlines = [row.outline for row in rows]
    assert not brute_force.find_crossing_ys(
        np.concatenate([brute_force.segments(shape) for shape in outlines])
    )
    assert brute_force.covered_area(outlines, times=2) < 1e-14
    assert sum(row.vertices_after for row in rows) <= 0.8 * sum(
        row.vertices_before for row in rows
    )


@also_on_odd_city
def test_block_neighborhood_overlay(spark, data_dir, duck):
    blocks = load_shapes(duck, "blocks")
    zones = load_shapes(duck, "neighborhoods", "zone_pos")
    overlay_df = layers.block_neighborhood_overlay(spark, data_dir)
    points_by_zone = {
        pos: np.array(brute_force.vertices(zone)) for pos, zone in zones.items()
    }
    sampled_ids = sorted(blocks)[:: 1 + len(blocks) // 250]
    expected = []
    for block_id in sampled_ids:
        points = np.array(brute_force.vertices(blocks[block_id]))
        for pos, zone_points in points_by_zone.items():
            if (points.min(0) < zone_points.max(0)).all() and (
                zone_points.min(0) < points.max(0)
            ).all():
                overlap = brute_force.covered_area(
                    [blocks[block_id], zones[pos]], times=2
                )
                expected.append(
                    (
                        block_id,
                        pos,
                        overlap,
                        overlap / brute_force.area(blocks[block_id]),
                    )
                )
    sampled_df = overlay_df.where(overlay_df.block_id.isin(sampled_ids)).drop(
        "neighborhood"
    )
    assert_same_rows(sampled_df, [row for row in expected if row[3] >= 0.001], rel=1e-7)


@also_on_odd_city
def test_contiguous_areas(spark, data_dir, duck):
    edges = duck.sql(
        f"WITH {neighbors_cte('region_blocks')} SELECT a, b FROM neighbors"
    ).fetchall()
    areas = brute_force.components(load_shapes(duck, "region_blocks"), edges)
    sizes = Counter(areas.values())
    assert_same_rows(
        layers.contiguous_areas(spark, data_dir),
        [(block_id, area, sizes[area]) for block_id, area in areas.items()],
    )


@also_on_odd_city
def test_station_coverage_area(spark, data_dir, duck):
    zones = load_projected_shapes(duck, "neighborhoods", "zone_pos")
    positions_sql = f"SELECT {to_state_plane('longitude', 'latitude')} FROM stations WHERE {usable('longitude', 'latitude')}"
    stations = np.array(
        [position_ft for (position_ft,) in duck.sql(positions_sql).fetchall()]
    )
    # Sample the unit square evenly with a low-discrepancy sequence.
    unit_samples = (
        np.arange(20_000)[:, None] * [0.7548776662466927, 0.5698402909980532] % 1
    )
    rows = access.station_coverage_area(spark, data_dir).collect()
    assert sorted(row.zone_pos for row in rows) == sorted(zones)
    for row in rows:
        zone = zones[row.zone_pos]
        assert row.area_sqft == near(brute_force.area(zone))
        nearby_stations = stations[brute_force.distance(zone, stations) <= 1330]
        if not len(nearby_stations):
            assert row.covered_share == 0
            continue
        covered_area = 0
        for polygon in zone:
            samples = np.min(polygon[0], axis=0) + unit_samples * np.ptp(
                polygon[0], axis=0
            )
            samples = samples[brute_force.contains_points([polygon], samples)]
            is_covered = (
                np.linalg.norm(samples[:, None] - nearby_stations, axis=2).min(axis=1)
                <= 1320
            )
            covered_area += is_covered.mean() * brute_force.area([polygon])
        assert row.covered_share == pytest.approx(
            covered_area / row.area_sqft, abs=0.005
        )


def test_reconciled_zones_nest_and_cover_land_without_overlap(spark, data_dir, duck):
    rows = reconcile.reconcile_zone_layers(spark, data_dir).collect()
    blocks = load_shapes(duck, "block_outlines")
    boroughs = load_shapes(duck, "boroughs", "boroname")
    assert {row.block_id for row in rows if row.zone_level == "block"} >= set(blocks)
    vertices = np.array(
        [
            vertex
            for shape in boroughs.values()
            for vertex in brute_force.vertices(shape)
        ]
    )
    rng = np.random.default_rng(1)
    boundary_samples = vertices[::8] + rng.normal(0, 1e-4, vertices[::8].shape)
    samples = np.concatenate(
        [rng.uniform(vertices.min(0), vertices.max(0), (2000, 2)), boundary_samples]
    )

    zones_by_sample = defaultdict(list)
    for row in rows:
        brute_force.assert_valid(row.outline)
        for i in np.flatnonzero(brute_force.contains_points(row.outline, samples)):
            zones_by_sample[i].append(row)
    for zones in zones_by_sample.values():
        block, borough, neighborhood = sorted(zones, key=lambda zone: zone.zone_level)
        assert (block.zone_level, borough.zone_level, neighborhood.zone_level) == (
            "block",
            "borough",
            "neighborhood",
        )
        assert block.borough == neighborhood.borough == borough.borough
        assert block.neighborhood == neighborhood.neighborhood
    for name, shape in boroughs.items():
        inside_indices = np.flatnonzero(brute_force.contains_points(shape, samples))
        assert set(inside_indices) <= set(zones_by_sample)
        assert (
            np.mean([zones_by_sample[i][0].borough == name for i in inside_indices])
            > 0.97
        )


def test_load_zone_layers_matches_stdlib_json(spark, data_dir, duck):
    expected = []
    for name, text in duck.sql(
        "SELECT file_name, file_text FROM layer_files"
    ).fetchall():
        repaired_text = re.sub(r",(\s*\]\s*\}\s*)$", r"\1", text)
        try:
            features = json.loads(repaired_text).get("features", [])
        except json.JSONDecodeError:
            continue
        for pos, feature in enumerate(features):
            properties = feature["properties"]
            geometry = feature["geometry"] or {}
            geom_type = geometry.get("type")
            coordinates = geometry.get("coordinates")
            shape = {"Polygon": [coordinates], "MultiPolygon": coordinates}.get(
                geom_type
            )
            property_values = map(properties.get, ("OBJECTID", "GEOID", "neighborhood"))
            expected.append(
                (name, pos, *property_values, geom_type, shape, repaired_text != text)
            )
    assert_same_rows(loading.load_zone_layers(spark, data_dir), expected)


def test_projected_ranking_differs_only_for_boundary_trips(spark, data_dir, duck):
    unprojected_counts = {
        (borough, block): count
        for borough, block, _, _, count in duck.sql(BLOCK_END_COUNTS).fetchall()
    }
    rows = rankings.busiest_blocks_projected(spark, data_dir).collect()
    total_diff = sum(
        abs(row.trip_ends - unprojected_counts.get((row.borough, row.block_id), 0))
        for row in rows
    )
    assert {row.borough for row in rows} == {
        borough for borough, _ in unprojected_counts
    }
    assert total_diff <= 0.01 * sum(row.trip_ends for row in rows)
