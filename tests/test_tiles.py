"""Compare web map tiling with a Sutherland-Hodgman reference that clips each ring to each tile."""

import json
import math
from itertools import pairwise

import pytest

from dockscout.jobs import layers
from dockscout.operators.tiling import MIN_SHARE, clip_to_tiles
from dockscout.plans.layer_files import ZOOM_LEVELS, zone_map_tiles
from tests import brute_force
from tests.helpers import box, layer, ring


def lonlat_to_tile(zoom, lon, lat):
    normalized = (lon + 180) / 360, (
        1 - math.asinh(math.tan(math.radians(lat))) / math.pi
    ) / 2
    return [
        min(max(math.floor(2**zoom * coord), 0), 2**zoom - 1) for coord in normalized
    ]


def tile_to_lonlat(zoom, x, y):
    return 360 * x / 2**zoom - 180, math.degrees(
        math.atan(math.sinh(math.pi * (1 - 2 * y / 2**zoom)))
    )


def area_within_tile(closed_ring, zoom, x, y):
    (west, north), (east, south) = tile_to_lonlat(zoom, x, y), tile_to_lonlat(
        zoom, x + 1, y + 1
    )
    for axis, bound, sign in (
        (0, west, 1),
        (0, east, -1),
        (1, south, 1),
        (1, north, -1),
    ):
        clipped = []
        for a, b in pairwise(closed_ring):
            dist_a, dist_b = sign * (a[axis] - bound), sign * (b[axis] - bound)
            clipped += [a] * (dist_a >= 0)
            if dist_a * dist_b < 0:
                clipped.append(
                    [p + (q - p) * dist_a / (dist_a - dist_b) for p, q in zip(a, b)]
                )
        closed_ring = clipped + clipped[:1]
    return abs(brute_force.ring_area(closed_ring)) if closed_ring else 0


def compute_reference_shares(shapes, zooms):
    for zone_id, shape in shapes:
        total_area = brute_force.area(shape)
        for zoom in zooms:
            xs, ys = zip(
                *(
                    lonlat_to_tile(zoom, *vertex)
                    for polygon in shape
                    for vertex in polygon[0]
                )
            )
            for x in range(min(xs), max(xs) + 1):
                for y in range(min(ys), max(ys) + 1):
                    areas = [
                        [area_within_tile(vertices, zoom, x, y) for vertices in polygon]
                        for polygon in shape
                    ]
                    if (
                        share := sum(shell - sum(holes) for shell, *holes in areas)
                        / total_area
                    ) >= MIN_SHARE:
                        yield (zoom, x, y, zone_id), share


def assert_tiles_match_reference(rows, shapes, zooms):
    expected = dict(compute_reference_shares(shapes, zooms))
    assert len(rows) == len(expected)
    assert {tuple(row[:4]): row[4] for row in rows} == pytest.approx(expected, abs=1e-8)
    for zoom, x, y, _, _, outline in rows:
        (west, north), (east, south) = tile_to_lonlat(zoom, x, y), tile_to_lonlat(
            zoom, x + 1, y + 1
        )
        vertices = [vertex for polygon in outline for vertex in polygon[0]]
        assert all(
            west - 1e-9 <= lon <= east + 1e-9 and south - 1e-9 <= lat <= north + 1e-9
            for lon, lat in vertices
        )
    for *_, share, outline in rows:
        if share < 1:
            brute_force.assert_valid(outline)


def test_region_tiles_match_reference(spark, data_dir, duck):
    shapes = duck.sql("SELECT objectid, coordinates FROM region_blocks").fetchall()
    assert_tiles_match_reference(
        zone_map_tiles(spark, data_dir).collect(), shapes, ZOOM_LEVELS
    )


def test_clipping_handles_concave_shapes_holes_tile_borders_and_map_bounds(spark):
    shapes = [
        [
            [
                ring(
                    (-9, 1),
                    (9, 1),
                    (9, 3),
                    (-3, 3),
                    (-3, 5),
                    (9, 5),
                    (9, 7),
                    (9, 7),
                    (-9, 7),
                )
            ]
        ],
        [
            [
                box(-8, -8, 8, 8)[::-1],
                box(-2, 1, 2, 3),
                box(3, 3, 5, 5),
                ring((0, -4), (3, -5), (3, -3)),
            ]
        ],
        [[box(0, 0, 45, 10)], [ring((-5, 5), (0, 20), (-5, 30))]],
        [[ring((-6, 1), (6, 1), (6, 9), (-6, 9), (0, 5))]],
        [[ring((-6, 1), (0, 1), (0, 4), (6, 4), (6, 9), (-6, 9))]],
        [[box(170, 80, 190, 89)]],
        [[box(10, 86, 20, 88)]],
        [[box(-1e-9, 1, 1, 2)]],
    ]
    rows = clip_to_tiles(layer(spark, shapes), ["zone_pos"], [3, 1]).collect()
    assert_tiles_match_reference(rows, list(enumerate(shapes)), [1, 3])
    ring_counts = {tuple(row[:4]): sorted(map(len, row.outline)) for row in rows}
    assert (
        ring_counts[1, 1, 0, 0],
        ring_counts[1, 1, 0, 1],
        ring_counts[1, 0, 0, 3],
    ) == ([1, 1], [2], [1, 1])


def test_job_writes_geojson_per_tile_and_overwrites_on_rerun(spark, tmp_path):
    features = [
        {
            "properties": {"code": f"0{i}"},
            "geometry": {"type": "Polygon", "coordinates": [box(west, 1, 5, 2)]},
        }
        for i, west in enumerate([-5, 1, 2])
    ]
    (tmp_path / "zones.json").write_text(json.dumps({"features": features}))
    for zoom in (2, 1):
        report = layers.zone_map_tiles(
            spark, f"{tmp_path}/zones.json", str(tmp_path), zooms=[zoom]
        )
    tiles = {
        file.parent: json.loads(file.read_text())["features"]
        for file in tmp_path.glob("tiles/*/*/*/part-*")
    }
    codes = {
        path.parts[-3:]: [feature["properties"]["code"] for feature in tile]
        for path, tile in tiles.items()
    }
    assert codes == {
        ("zoom=1", "tile_x=0", "tile_y=0"): ["00"],
        ("zoom=1", "tile_x=1", "tile_y=0"): ["00", "01", "02"],
    }
    assert report["tiles"] == 2
