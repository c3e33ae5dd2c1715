"""Tests for the point-in-polygon and bounding-box joins."""

import math
import random

import pytest

from dockscout.operators.boxes import bbox_join
from dockscout.operators.geocoding import (
    assign_block,
    assign_borough,
    assign_neighborhood,
    block_index,
    join_within,
    geocode_and_filter_points,
)
from dockscout.operators.zone_index import ContainmentRule, ZoneIndex
from tests import brute_force
from tests.helpers import assert_same_rows, box, frame, layer, ring, sorted_rows

SQUARE_WITH_HOLE = [[box(0, 0, 4, 4), box(1, 1, 3, 3)]]
EDGE_CASE_SHAPES = [
    SQUARE_WITH_HOLE,
    [
        [
            ring(
                (-6, -6),
                (0, -6),
                (0, -2),
                (-2, -4),
                (-3, -2),
                (-4, -4),
                (-4, -4),
                (-6, -2),
            )
        ]
    ],
    [[ring((-6, 6), (0, 6), (0, 2), (-2, 4), (-3, 2), (-4, 4), (-5, 4), (-6, 2))]],
    [
        [box(2, -7, 8, -1), ring((2, -4), (5, -2), (6, -5))],
        [ring((4, -4), (5, -4), (5, -3))],
    ],
    [[box(-8, -1, -6, 1)], [box(-6, 1, -4, 3)]],
    [[ring((4, 0), (6, 0), (8, 0), (8, 4), (4, 4), (4, 2))]],
]


def points(spark, coordinates):
    return frame(spark, "longitude double, latitude double", coordinates)


def random_star(rng):
    """Return a concave polygon with integer vertices, so many points of a 0.5 grid lie exactly on its edges."""
    x, y = rng.randint(-4, 4), rng.randint(-4, 4)
    directions = [(1, 0), (1, 1), (0, 1), (-1, 1), (-1, 0), (-1, -1), (0, -1), (1, -1)][
        :: rng.choice([1, -1])
    ]
    radii = [rng.randint(1, 4) for _ in directions]
    return [
        [
            ring(
                *(
                    (x + dx * radius, y + dy * radius)
                    for (dx, dy), radius in zip(directions, radii)
                )
            )
        ]
    ]


def test_blocks_ignore_holes_and_include_west_and_south_edges(spark):
    expected = {
        (2, 2): 1,
        (0, 2): 1,
        (2, 0): 1,
        (0, 0): 1,
        (4, 2): None,
        (2, 4): None,
        (0, 4): None,
        (None, 1): None,
    }
    result_df = assign_block(points(spark, expected), layer(spark, [SQUARE_WITH_HOLE]))
    assert_same_rows(
        result_df, [(*point, block_id) for point, block_id in expected.items()]
    )


def test_boroughs_and_neighborhoods_exclude_edges_and_holes(spark):
    points_df = points(spark, [(2, 2), (0, 2), (2, 0), (2, 3), (1, 1), (0.5, 1)])
    zones = layer(
        spark,
        [SQUARE_WITH_HOLE],
        "neighborhoods",
        neighborhood=["Docks"],
        borough=["Queens"],
    )
    assert sorted_rows(assign_neighborhood(points_df, zones).dropna()) == [
        (0.5, 1, "Docks")
    ]
    assert sorted_rows(assign_borough(points_df, zones, "borough").dropna()) == [
        (0.5, 1, "Queens")
    ]


@pytest.mark.parametrize(
    "containment", list(ContainmentRule), ids=lambda rule: rule.name
)
@pytest.mark.parametrize("cell_side", [None, 0.25, 64])
def test_matches_exact_ray_casting_on_overlapping_concave_zones(
    spark, either_join, containment, cell_side
):
    rng = random.Random(f"{either_join} {cell_side}")
    shapes = EDGE_CASE_SHAPES + [random_star(rng) for _ in range(4)]
    rng.shuffle(shapes)
    grid_coords = [(x / 2, y / 2) for x in range(-17, 18) for y in range(-17, 18)]
    coords = [
        *grid_coords,
        (None, 1.0),
        (1.0, None),
        (1e300, -1e300),
        (0.5, 0.5),
        (2.0, math.nextafter(3, 4)),
    ]
    strict = containment is ContainmentRule.INTERIOR
    zone_ids = [
        [
            i
            for i, shape in enumerate(shapes, 1)
            if brute_force.holds(shape, *pt, strict)
        ]
        for pt in coords
    ]

    index = ZoneIndex.build(layer(spark, shapes), ["objectid"], containment, cell_side)
    first_match_df = index.place(points(spark, coords), "longitude", "latitude")
    assert_same_rows(
        first_match_df,
        [(*pt, min(ids, default=None)) for pt, ids in zip(coords, zone_ids)],
    )
    if strict:
        index = ZoneIndex.build(
            layer(spark, shapes),
            ["objectid"],
            containment,
            cell_side,
            keep_overlaps=True,
        )
        all_matches_df = index.place(points(spark, coords), "longitude", "latitude")
        assert_same_rows(
            all_matches_df,
            [(*pt, i) for pt, ids in zip(coords, zone_ids) for i in ids or [None]],
        )


@pytest.mark.parametrize(
    "containment", list(ContainmentRule), ids=lambda rule: rule.name
)
def test_many_overlapping_zones_use_a_single_join(spark, capsys, containment):
    rng = random.Random(containment.name)
    shapes = [random_star(rng) for _ in range(25)] * 2 + [[[box(-9, -9, 9, 9)]]]
    coords = [(x / 4, y / 4) for x in range(-34, 35) for y in range(-34, 35)]
    strict = containment is ContainmentRule.INTERIOR
    zone_ids = [
        next(
            i
            for i, shape in enumerate(shapes, 1)
            if brute_force.holds(shape, *pt, strict)
        )
        for pt in coords
    ]

    index = ZoneIndex.build(layer(spark, shapes), ["objectid"], containment)
    result_df = index.place(points(spark, coords), "longitude", "latitude")
    result_df.explain()
    assert capsys.readouterr().out.count("Join") == 1
    assert_same_rows(
        result_df, [(*pt, zone_id) for pt, zone_id in zip(coords, zone_ids)]
    )


@pytest.mark.parametrize(
    "containment", list(ContainmentRule), ids=lambda rule: rule.name
)
def test_rounding_on_overlapping_edges_matches_per_zone_results(spark, containment):
    def to_degrees(x, y):
        return [round(-73.91 + 0.000444 * x, 6), round(40.73 + 0.000692 * y, 6)]

    rng = random.Random(containment.name)
    zones = layer(
        spark,
        [
            [[[to_degrees(*vertex) for vertex in random_star(rng)[0][0]]]]
            for _ in range(12)
        ],
    )
    points_df = points(
        spark,
        [to_degrees(x / 4, y / 4) for x in range(-33, 34) for y in range(-33, 34)],
    )
    first_match_df, all_matches_df = (
        ZoneIndex.build(zones, ["objectid"], containment, keep_overlaps=keep).place(
            points_df, "longitude", "latitude"
        )
        for keep in (False, True)
    )
    assert_same_rows(
        first_match_df, all_matches_df.groupBy("longitude", "latitude").min("objectid")
    )


def test_vertex_on_adjacent_zone_diagonal_edge_is_not_duplicated(spark):
    """Floating-point rounding moves a decimal midpoint off the edge, leaving a sliver overlap or gap between zones."""
    shapes, coords = [], []
    for step in range(60):
        x, y = -74 + step * 0.001, 40.7 + step * 0.000013
        start, midpoint, end = (
            (round(x + 0.000111 * k, 6), round(y + 0.000173 * k, 6)) for k in range(3)
        )
        shapes += [
            [[ring(start, end, (x - 0.0003, y))]],
            [[ring(start, midpoint, end, (x + 0.0005, y))]],
        ]
        coords.append(midpoint)
    expected = [
        (
            *pt,
            next(
                (
                    j + 1
                    for j in (2 * i, 2 * i + 1)
                    if brute_force.holds(shapes[j], *pt, strict=False)
                ),
                None,
            ),
        )
        for i, pt in enumerate(coords)
    ]
    assert_same_rows(
        assign_block(points(spark, coords), layer(spark, shapes)), expected
    )


def test_projection_changes_containment_near_long_edges(spark):
    """In a conic projection, a straight edge between two points on a parallel passes north of that parallel."""
    zones = layer(spark, [[[box(-75, 40, -73, 41)]]])
    points_df = points(spark, [(-74, 40.001), (-74, 41.001), (0, 0)])
    for srid, latitude in ((4326, 40.001), (2263, 41.001)):
        assert sorted_rows(
            geocode_and_filter_points(points_df, [block_index(zones, srid)])
        ) == [(-74, latitude, 1)]


def test_empty_layer_assigns_null_block(spark):
    assert sorted_rows(assign_block(points(spark, [(1, 1)]), layer(spark, []))) == [
        (1, 1, None)
    ]


def test_bbox_join_matches_points_outside_the_polygon(spark, either_join):
    zones = layer(spark, [[[ring((0, 0), (4, 0), (0, 4))]]])
    points_df = points(spark, [(3, 3), (4, 4), (1, 1), (5, 0)])
    bbox_matches_df = bbox_join(points_df, "longitude", "latitude", zones, ["objectid"])
    assert sorted_rows(bbox_matches_df) == [(1, 1, 1), (3, 3, 1), (4, 4, 1)]
    assert sorted_rows(join_within(points_df, zones, ["objectid"], "inner")) == [
        (1, 1, 0, 1)
    ]
