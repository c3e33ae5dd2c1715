"""Tests for measurement, convex hull, union, buffer, simplification and overlay on small shapes with known results."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dockscout.functions.geodesy import EARTH_RADIUS_KM, haversine
from dockscout.kernels.boundaries import tile_boundaries
from dockscout.kernels.buffers import buffer_per_row
from dockscout.kernels.hulls import hull_per_row
from dockscout.kernels.outlines import outline_per_row
from dockscout.operators.dissolve import dissolve, dissolve_adjoining, union_polygons
from dockscout.operators.edges import shared_borders
from dockscout.operators.measures import (
    buffer_layer,
    layer_hull,
    total_area,
    with_hulls,
    with_zone_centroids,
)
from dockscout.operators.overlay import overlap_areas
from dockscout.operators.projection import as_points, project_points
from dockscout.operators.simplify import simplify_layer
from tests import brute_force
from tests.helpers import assert_same_rows, box, frame, layer, ring, sorted_rows
from tests.test_zone_index import EDGE_CASE_SHAPES, SQUARE_WITH_HOLE, random_star

L_SHAPE = [[ring((0, 0), (2, 0), (2, 1), (1, 1), (1, 2), (0, 2))]]
lattice_points = st.tuples(st.integers(0, 6), st.integers(0, 6))
triangles = st.lists(lattice_points, min_size=3, max_size=3).filter(
    lambda t: brute_force.ring_area(ring(*t)) > 0
)
deterministic_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


def to_degrees(vertices):
    """Convert lattice points to a ring in decimal degrees, where rounding leaves collinear points nearly collinear."""
    return ring(
        *(
            (
                round(-80.4 + x * 0.000371 + y * 0.00002, 6),
                round(40.1 + y * 0.000293, 6),
            )
            for x, y in vertices
        )
    )


def ring_counts(shape):
    return sorted(len(polygon) for polygon in shape)


def test_area_and_centroid_ignore_winding_and_subtract_holes(spark):
    reversed_hole = [[box(0, 0, 4, 4)[::-1], box(0.5, 1, 1.5, 3)]]
    zones = layer(
        spark,
        [SQUARE_WITH_HOLE, reversed_hole, [[box(0, 0, 1, 1)], [box(3, 0, 4, 1)[::-1]]]],
    )
    measured = with_zone_centroids(zones).select(
        "objectid", "area", "centroid_x", "centroid_y"
    )
    assert_same_rows(measured, [(1, 12, 2, 2), (2, 14, 30 / 14, 2), (3, 2, 2, 0.5)])
    assert sorted_rows(total_area(zones)) == [(3, 28)]


def test_projection_maps_origin_and_returns_null_for_invalid_points(spark):
    positions = frame(
        spark,
        "lon double, lat double",
        [(-74, 40 + 10 / 60), (0, 0), (10, 90), (None, 40)],
    )
    projected = project_points(as_points(positions, "lon", "lat")).select(
        F.round("x", 6), F.round("y", 6), "srid"
    )
    assert sorted_rows(projected) == [(984250, 0, 2263), *[(None, None, 2263)] * 3]


def test_haversine_in_miles_and_kilometers(spark):
    pairs = frame(
        spark,
        "a double, b double, c double, d double",
        [(-74, 40, -74, 41), (5, 5, 5, 5), (None, 1, 2, 3)],
    )
    actual = pairs.select(
        haversine(*"abcd"), haversine(*"abcd", radius=EARTH_RADIUS_KM)
    )
    assert_same_rows(
        actual, [(math.radians(3956), math.radians(6371)), (0.0, 0.0), (None, None)]
    )


def test_zone_and_layer_convex_hulls(spark):
    zones = layer(spark, [L_SHAPE, [[box(3, 0, 4, 1)]]])
    hull = with_hulls(zones).where("objectid = 1").first().hull
    assert (len(hull), brute_force.ring_area(hull)) == (6, 3.5)
    assert brute_force.ring_area(layer_hull(zones).first().hull) == 6.5


@deterministic_settings
@given(
    st.lists(
        st.tuples(triangles, st.lists(lattice_points, max_size=12)),
        min_size=1,
        max_size=3,
    )
)
def test_hulls_match_gift_wrapping_reference(point_clouds):
    point_sets = [
        ring(*triangle, *extra_points) for triangle, extra_points in point_clouds
    ]
    assert hull_per_row(pa.array(point_sets)).to_pylist() == [
        brute_force.hull(points) for points in point_sets
    ]


@pytest.mark.parametrize(
    ("rings", "area", "structure"),
    [
        ([box(0, 0, 2, 2), box(1, 1, 3, 3)], 7, [1]),
        ([ring((0, 0), (4, 0), (0, 4)), ring((0, 0), (4, 0), (4, 4))], 12, [1]),
        ([box(0, 0, 3, 1), box(0, 2, 3, 3), box(0, 0, 1, 3), box(2, 0, 3, 3)], 8, [2]),
        ([box(0, 0, 1, 1), box(1, 1, 2, 2), box(0, 0, 1, 1)], 2, [1, 1]),
    ],
    ids=["overlap", "shared edge", "frame", "corner and copy"],
)
def test_dissolve_small_cases(spark, rings, area, structure):
    outline = (
        dissolve(layer(spark, [[[shell]] for shell in rings]), "geoid").first().outline
    )
    brute_force.assert_valid(outline)
    assert (brute_force.area(outline), ring_counts(outline)) == (
        pytest.approx(area),
        structure,
    )


def test_dissolve_splits_dense_tiles_and_merges_duplicates(spark):
    rng = random.Random(5)
    shapes = [
        [[box(x, y, x + 1.5, y + 1)]]
        for x, y in ((rng.randint(0, 14), rng.uniform(0, 14)) for _ in range(150))
    ]
    outline = (
        dissolve(layer(spark, shapes + shapes[:1] * 75), "geoid", zones_per_tile=20)
        .first()
        .outline
    )
    brute_force.assert_valid(outline)
    assert brute_force.area(outline) == pytest.approx(brute_force.covered_area(shapes))


@deterministic_settings
@given(st.lists(triangles, min_size=1, max_size=8), st.booleans())
def test_union_across_tiles_handles_degenerate_overlaps(input_triangles, use_degrees):
    shapes = [
        [[to_degrees(triangle) if use_degrees else ring(*triangle)]]
        for triangle in input_triangles
    ]
    x, y = (-80.39901234567, 40.10087654321) if use_degrees else (math.e, math.pi)
    members = [{"shape": shape, "weight": 1} for shape in shapes]
    tiles = [
        {"west": west, "east": east, "south": south, "north": north, "members": members}
        for west, east in ((x - 9, x), (x, x + 9))
        for south, north in ((y - 9, y), (y, y + 9))
    ]
    [outline] = outline_per_row(
        pa.array([tile_boundaries(pa.array(tiles)).flatten().to_pylist()])
    ).to_pylist()
    brute_force.assert_valid(outline)
    assert brute_force.area(outline) == pytest.approx(
        brute_force.covered_area(shapes), rel=1e-7, abs=0
    )


def test_stitching_closes_rounding_gap():
    almost_closed = [[0.0, 0.0, 1.0, 0.0], [1.0, 1e-9, 1.0, 1.0], [1.0, 1.0, 0.0, 0.0]]
    [outline] = outline_per_row(pa.array([almost_closed])).to_pylist()
    brute_force.assert_valid(outline)
    assert brute_force.area(outline) == pytest.approx(0.5)


def test_open_boundary_raises():
    three_sides = [[0.0, 0.0, 8.0, 0.0], [8.0, 0.0, 8.0, 8.0], [8.0, 8.0, 0.0, 8.0]]
    with pytest.raises(ValueError, match=r"open at \(0.0, 8.0\)"):
        outline_per_row(pa.array([three_sides]))


def test_unresolved_edge_crossings_raise(monkeypatch):
    monkeypatch.setattr("dockscout.kernels.boundaries._split", lambda edges, *_: edges)
    with pytest.raises(ArithmeticError, match="keep crossing"):
        outline_per_row(pa.array([[[0.0, 0.0, 2.0, 2.0], [0.0, 2.0, 2.0, 0.0]]]))


def test_union_returns_one_row_per_polygon_with_its_holes(spark):
    shapes = [
        [[box(-2, -2, 6, 6), box(-1, -1, 5, 5)]],
        SQUARE_WITH_HOLE,
        [[box(6, 6, 7, 7)]],
        [[box(6.5, 6.5, 8, 8)]],
    ]
    polygons = [row.polygon for row in union_polygons(layer(spark, shapes)).collect()]
    brute_force.assert_valid(polygons)
    assert_same_rows(
        [(len(poly), brute_force.area([poly])) for poly in polygons],
        [(1, 3.0), (2, 12.0), (2, 28.0)],
    )


def test_dissolve_adjoining_keeps_rings_simple(spark):
    def make_unit_squares(*corners):
        return [[[box(x, y, x + 1, y + 1)]] for x, y in corners]

    groups = {
        "filled": [SQUARE_WITH_HOLE, [[box(1, 1, 3, 3)[::-1]]]],
        "hole touches shell": make_unit_squares(
            (0, 0), (1, 0), (2, 0), (2, 1), (2, 2), (1, 2), (0, 1)
        ),
        "corners only": make_unit_squares((1, 0), (0, 1), (2, 1), (1, 2)),
        "lake with island with pond": [
            [[box(-2, -2, 6, 6), box(-1, -1, 5, 5)]],
            SQUARE_WITH_HOLE,
        ],
        "unshared vertex": [[[box(0, 0, 1, 2)]], *make_unit_squares((1, 0), (1, 1))],
    }
    members = [(name, shape) for name, shapes in groups.items() for shape in shapes]
    zones = layer(
        spark, [shape for _, shape in members], geoid=[name for name, _ in members]
    )
    outlines = dict(dissolve_adjoining(zones, "geoid").collect())
    assert [ring_counts(outlines[name]) for name in groups] == [
        [1],
        [2],
        [1, 1, 1, 1],
        [2, 2],
        [1],
    ]
    for name, shapes in groups.items():
        brute_force.assert_valid(outlines[name])
        assert brute_force.area(outlines[name]) == sum(map(brute_force.area, shapes))


def test_shared_borders_exclude_corner_only_contact(spark):
    zones = layer(
        spark,
        [
            SQUARE_WITH_HOLE,
            [[box(1, 1, 3, 3)]],
            [[box(4, 4, 5, 5)]],
            [[box(4, 0, 6, 4)[::-1]]],
        ],
    )
    borders = shared_borders(zones, "objectid").select(
        "a.objectid", "b.objectid", "border_length"
    )
    assert sorted_rows(borders) == [(1, 2, 8), (1, 4, 4)]


def test_buffer_rounds_corners_merges_parts_and_shrinks_holes(spark):
    two_parts = [[box(0, 0, 1, 1)], [box(1.015, 0, 2, 1)]]
    narrow_hole = [[box(0, 0, 1, 1), box(0.2, 0.5, 0.8, 0.515)]]
    buffered = buffer_layer(
        layer(spark, [[[box(0, 0, 1, 1)]], two_parts, narrow_hole, SQUARE_WITH_HOLE]),
        0.01,
    )
    square, merged, closed, shrunk = buffered.orderBy("objectid").collect()
    assert brute_force.area(square.coordinates) == pytest.approx(
        1.04 + 32 * math.sin(math.pi / 32) * 1e-4, rel=1e-12
    )
    assert (
        merged.geom_type,
        ring_counts(merged.coordinates),
        ring_counts(closed.coordinates),
    ) == ("Polygon", [1], [1])
    assert brute_force.ring_area(shrunk.coordinates[0][1]) == pytest.approx(1.98**2)


@deterministic_settings
@given(
    st.sampled_from(EDGE_CASE_SHAPES) | st.randoms().map(random_star),
    st.sampled_from([0.1, 0.5, 1, 1.3, 25]),
)
def test_buffer_contains_exactly_the_points_within_distance(shape, distance):
    [outline] = buffer_per_row(pa.array([shape]), distance, 16).to_pylist()
    assert_is_buffer(outline, shape, distance)


def assert_is_buffer(outline, shape, distance):
    brute_force.assert_valid(outline)
    edges = brute_force.segments(outline)
    boundary_distances = brute_force.distance(
        shape, np.concatenate([edges[:, :2], (edges[:, :2] + edges[:, 2:]) / 2])
    )
    assert (
        0.998 * distance <= boundary_distances.min()
        and boundary_distances.max() <= 1.000001 * distance
    )
    samples = np.random.default_rng(0).uniform(
        edges[:, :2].min(0) - distance, edges[:, :2].max(0) + distance, (400, 2)
    )
    sample_distances = brute_force.distance(shape, samples)
    is_unambiguous = np.abs(sample_distances / distance - 1) > 0.002
    assert (
        brute_force.contains_points(outline, samples) == (sample_distances < distance)
    )[is_unambiguous].all()


def test_simplify_preserves_topology(spark):
    bay = [[ring((0, 0), (5, 0.1), (10, 0), (10, 10), (5, 9.2), (0, 10))]]
    islet_in_bay = [[ring((4.9, 9.5), (5.1, 9.5), (5.1, 9.7), (5, 9.75), (4.9, 9.7))]]
    below = [[ring((20, 0), (30, 0), (30, 5), (25, 4.8), (20, 5))]]
    sliver = [[ring((20, 5), (25, 4.8), (30, 5), (25, 5.2))]]
    above = [
        [ring((20, 10), (20, 5), (25, 5.2), (30, 5), (30, 10), (30, 10), (25, 10))]
    ]
    zones = layer(spark, [bay, islet_in_bay, below, sliver, above])
    simplified = dict(simplify_layer(zones, "objectid", tolerance=1).collect())
    assert simplified[1] == [[ring((0, 0), (10, 0), (10, 10), (5, 9.2), (0, 10))]]
    assert (simplified[3], simplified[4]) == (below, sliver)
    assert simplified[5] == [[ring((20, 10), (20, 5), (25, 5.2), (30, 5), (30, 10))]]
    brute_force.assert_valid(simplified[2])


def test_overlap_areas_match_slab_decomposition_reference(spark, either_join):
    rng = random.Random(2)
    stars = [random_star(rng) for _ in range(6)] + EDGE_CASE_SHAPES[:2]
    overlaps = overlap_areas(
        layer(spark, stars), "objectid", layer(spark, EDGE_CASE_SHAPES), "zone_pos"
    )
    areas = {
        (row.objectid, row.zone_pos): row.overlap_area for row in overlaps.collect()
    }
    for star_id, star in enumerate(stars, start=1):
        for pos, zone in enumerate(EDGE_CASE_SHAPES):
            assert areas.get((star_id, pos), 0) == pytest.approx(
                brute_force.covered_area([star, zone], times=2)
            )
