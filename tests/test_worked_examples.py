"""Tests for statistics and spatial aggregations on small inputs with hand-computed results."""

import json
import math

import pytest

from dockscout.operators.geocoding import CityLayers
from dockscout.plans import (
    access,
    candidates,
    demand,
    layer_files,
    placement,
    rankings,
    stations,
    validation,
)
from dockscout.sources.bike import read_station_lines
from dockscout.sources.geojson import parse_collections
from dockscout.sources.taxi import read_taxi_trips
from tests.helpers import (
    assert_same_rows,
    at,
    box,
    layer,
    lines,
    make_ride,
    sorted_rows,
    table,
    trip,
)
from tests.test_small_cases import WIDTH, center, make_ride_between, strip

NULL_POSITION = (None, None)
# Length of a degree of latitude at the test blocks: feet on the ellipsoid, miles on a sphere of radius 3956 miles.
FEET_PER_DEGREE = 364_334
MILES_PER_DEGREE = 69.045


def make_block_row_layer(spark, num_blocks):
    return layer(spark, [strip(block, block) for block in range(1, num_blocks + 1)])


def north(miles):
    return -74.0, 40.75 + miles / MILES_PER_DEGREE


def make_taxi_line(longitude, latitude):
    return f"KAB,,,1,0.5,{longitude},{latitude},,,{longitude},{latitude}"


def test_correlation_uses_common_months_and_mean_ranks(spark):
    """Trip end counts per block are 1, 2, 6 for taxis and 0, 2, 2 for bikes, so the bike ranks are 1, 2.5, 2.5."""
    boroughs = layer(
        spark, [strip(1, 4), strip(5, 6)], "boroughs", boroname=["West", "East"]
    )
    trips = [
        trip(0, center(block), NULL_POSITION) for block in (1, 2, 2, *[3] * 6, 5, 6)
    ]
    trips += [trip(0, center(4), month="2013-01"), trip(0, center(4), miles=1.01)]
    rides = [make_ride_between(1, 2, 3)] * 2 + [
        make_ride_between(2, 5, 5),
        make_ride_between(3, 1, 1, month="2016-01"),
    ]
    layers = CityLayers.build(make_block_row_layer(spark, 6), boroughs)
    actual = demand.mode_correlation(
        table(spark, "taxi_trips", trips), table(spark, "bike_trips", rides), layers
    )
    assert_same_rows(
        actual,
        [
            ("West", 3, 9, 4, math.sqrt(3 / 7), math.sqrt(3) / 2),
            ("East", 2, 2, 2, None, None),
        ],
    )


def test_getis_ord_flags_high_demand_blocks_as_hot_spots(spark):
    """Two of the eight blocks have four trip ends each, so the mean is 1 and the variance is 3."""
    trips = table(spark, "taxi_trips", [trip(0, center(1), center(2))] * 4)
    end_stddev = math.sqrt(3 * 2 * 6 / 7)
    interior_stddev = math.sqrt(3 * 3 * 5 / 7)
    expected = [
        (1, 4, 2, 8, 6 / end_stddev, "hot"),
        (2, 4, 3, 8, 5 / interior_stddev, "hot"),
        (3, 0, 3, 4, 1 / interior_stddev, "none"),
        *((block, 0, 3, 0, -3 / interior_stddev, "none") for block in range(4, 8)),
        (8, 0, 2, 0, -2 / end_stddev, "none"),
    ]
    assert_same_rows(demand.getis_ord(trips, make_block_row_layer(spark, 8)), expected)


def test_opening_effect_uses_90_day_windows_and_first_station_position(spark):
    starts = [(2, 1, 5), (1, 1, 0), (3, 2, 0.4)]
    rides = [
        make_ride(
            ride_id,
            station,
            time="2014-04-01 12:00",
            start_longitude=-74.0,
            start_latitude=north(miles)[1],
        )
        for ride_id, station, miles in starts
    ] + [make_ride(4, 1, time="2013-01-01", start_longitude=0.0, start_latitude=0.0)]
    times = [
        "2013-12-31 23:59",
        "2014-01-01",
        "2014-03-31 23:59",
        "2014-04-01",
        "2014-06-29 23:59",
        "2014-06-30",
    ]
    trips = [trip(0, north(0), time=time) for time in times]
    trips += [trip(0, north(miles), time="2014-05-01") for miles in (0.249, 0.251)]
    actual = access.compute_opening_effect(
        table(spark, "bike_trips", rides), table(spark, "taxi_trips", trips)
    )
    assert_same_rows(
        actual,
        [
            (1, at("2014-04-01").date(), 2, 3, 1.5),
            (2, at("2014-04-01").date(), 0, 2, None),
        ],
    )


def test_duplicate_station_rows_do_not_double_count_or_self_overlap(spark):
    offsets = [(1, 0), (1, 0), (1, 0.05), (2, 0.4), (3, 9)]
    sites = [
        {"station_id": station, "longitude": -74.0, "latitude": north(miles)[1]}
        for station, miles in offsets
    ]
    trips = [trip(1, north(0), north(0.2))] * 2 + [
        trip(2, north(0.649), north(0.651)),
        trip(3, north(0), miles=0),
    ]
    actual = access.catchment_demand(
        table(spark, "taxi_trips", trips),
        table(spark, "stations", [*sites, {"station_id": 4}]),
    )
    assert sorted_rows(actual) == [(1, 2, 2, 2), (2, 1, 2, 1), (3, 0, 0, 0)]


def test_pickups_snap_within_500_feet_and_break_ties_by_lowest_id(spark):
    blocks = layer(spark, [strip(1, 1), strip(1, 1), strip(9, 9)], objectid=[7, 3, 5])
    offsets = [(1, 9, 100), (2, 9, 499.8), (3, 9, 500.2), (4, 1, 40)]
    trips = [
        trip(i, (center(block)[0], 40.75 + WIDTH + feet / FEET_PER_DEGREE))
        for i, block, feet in offsets
    ]
    trips += [trips[0], trip(5, center(1)), trip(6, (0, 0))]
    actual = placement.snap_pickups(table(spark, "taxi_trips", trips), blocks)
    assert sorted_rows(actual) == [
        (1, 5, 100),
        (1, 5, 100),
        (2, 5, 500),
        (3, None, None),
        (4, 3, 40),
    ]


def test_heatmap_rounds_to_microdegrees_then_floors_to_cells(spark):
    trips = [
        trip(1, (-0.0000004, 0.0039996), (-0.0000006, 0.0039994)),
        trip(2, (0, 0), (181, 1)),
    ]
    assert sorted_rows(
        demand.build_heatmap(table(spark, "taxi_trips", trips + trips[:1]))
    ) == [
        (1000, -1, 3, 0, 2),
        (1000, 0, 4, 2, 0),
        (4000, -1, 0, 0, 2),
        (4000, 0, 1, 2, 0),
        (16000, -1, 0, 0, 2),
        (16000, 0, 0, 2, 0),
    ]


def test_daily_imbalance_nets_simultaneous_events_and_resets_at_midnight(spark):
    rides = [
        *[make_ride(1, 1, 1, "2014-01-01 08:00", stop_time=at("2014-01-01 09:00"))] * 2,
        make_ride(2, 1, 1, "2014-01-01 09:00", stop_time=at("2014-01-02 00:00")),
        make_ride(3, None, 1, "2014-01-02 07:00", stop_time=at("2014-01-02 06:00")),
        make_ride(4, 1, 1, "2014-01-02 08:00"),
    ]
    actual = stations.compute_daily_imbalance(table(spark, "bike_trips", rides))
    assert sorted_rows(actual) == [
        (1, at("2014-01-01").date(), 2, 1, -1, 0, 1),
        (1, at("2014-01-02").date(), 1, 2, 0, 2, 2),
    ]


def test_projection_changes_block_of_point_near_long_border(spark, tmp_path):
    """In the projected CRS, a straight border between two points on a parallel runs north of that parallel."""
    tables = {
        "blocks": layer(spark, [[[box(-75, 39, -73, 40)]], [[box(-75, 40, -73, 41)]]]),
        "boroughs": layer(
            spark, [[[box(-76, 38, -72, 42)]]], "boroughs", boroname=["Wide"]
        ),
        "taxi_lines": lines(spark, [make_taxi_line(-74, 40.001)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert sorted_rows(rankings.busiest_blocks(spark, str(tmp_path))) == [
        ("Wide", 1, 2, 2)
    ]
    assert sorted_rows(rankings.busiest_blocks_projected(spark, str(tmp_path))) == [
        ("Wide", 1, 1, 2)
    ]


def test_candidate_sites_combine_yearly_and_monthly_periods(spark, tmp_path):
    """Block 1 ranks in both periods and has one station, which removes only its entry for the first listed period."""
    blocks_by_file = {
        "taxi_2009.csv": (1, 1, 2),
        "taxi_2011-05.csv": (3, 3, 1),
        "taxi_2011-06.csv": (4,),
    }
    for name, blocks in blocks_by_file.items():
        (tmp_path / name).write_text(
            "\n".join(make_taxi_line(*center(block)) for block in blocks)
        )
    station = table(
        spark, "stations", [dict(zip(("longitude", "latitude"), center(1)))]
    )
    boroughs = layer(spark, [strip(1, 4)], "boroughs", boroname=["West"])
    trips, blocks = read_taxi_trips(
        spark, [str(tmp_path)], yearly_too=True
    ), make_block_row_layer(spark, 4)
    actual = candidates.find_candidate_sites(
        trips, station, blocks, blocks, boroughs, periods=["2009", "2011-05"]
    )
    expected = [(0, "2009", 2, 2, 2), (1, "2011-05", 1, 3, 4), (2, "2011-05", 2, 1, 2)]
    assert (
        sorted_rows(
            actual.select("feature_id", "period", "block_rank", "block_id", "trip_ends")
        )
        == expected
    )
    actual = candidates.find_candidate_sites(
        trips, station, blocks, blocks, boroughs, periods=["2011-05", "2009"]
    )
    assert sorted_rows(actual["feature_id", "period", "block_id"]) == [
        (0, "2011-05", 3),
        (1, "2009", 1),
        (2, "2009", 2),
    ]
    with pytest.raises(ValueError, match="period"):
        candidates.rank_blocks_by_period(trips, None, ["May"])


def test_through_traffic_apportions_paths_and_ignores_corner_contact(spark):
    """Blocks 1 to 3 form a row with a gap before block 3. Blocks 4 and 5 lie above blocks 1 and 2."""
    blocks = layer(
        spark,
        [
            [[box(x, y, x + 1, y + 1)]]
            for x, y in ((1, 1), (2, 1), (4, 1), (1, 2), (2, 2))
        ],
    )
    endpoints = [
        ((1.5, 1.5), (4.5, 1.5)),
        ((4.5, 1.5), (1.5, 1.5)),
        ((1.5, 1.5), (2.5, 2.5)),
        ((2, 1.25), (2, 2.25)),
    ]
    ignored = [((1.5, 1.5), (1.5, 1.5)), ((1.5, 1.5), (3.5, 1.5))]
    trips = table(
        spark, "taxi_trips", [trip(0, *pair, miles=0.6) for pair in endpoints + ignored]
    )
    expected = [
        (1, 3, 0, 0.5),
        (2, 3, 2, 0.85),
        (3, 2, 0, 0.2),
        (4, 0, 0, 0.0),
        (5, 2, 0, 0.45),
    ]
    assert_same_rows(validation.compute_through_traffic(trips, blocks), expected)


def test_backtest_includes_served_blocks_in_ranking_and_counts_only_later_years(spark):
    trips = [trip(0, center(block), month="2013-06") for block in range(1, 13)] + [
        trip(0, center(12))
    ] * 9
    rides = [
        make_ride_between(1, 1, 1, month="2013-12"),
        make_ride_between(2, 1, 2),
        make_ride_between(3, 2, 11),
    ]
    layers = CityLayers.build(
        make_block_row_layer(spark, 12),
        layer(spark, [strip(1, 12)], "boroughs", boroname=["W"]),
    )
    actual = validation.backtest(
        table(spark, "taxi_trips", trips), table(spark, "bike_trips", rides), layers
    )
    expected = [
        ("served", 1, 2, 1, 1, 1.0),
        ("candidate", 9, 18, 2, 1, 1 / 9),
        ("other", 2, 4, 1, 1, 0.5),
    ]
    assert_same_rows(actual.drop("borough"), expected)


def test_layer_analysis_handles_center_in_two_zones_in_hole_or_on_edge(spark):
    def make_collection(*polygons):
        features = [
            {"geometry": polygon and {"type": "Polygon", "coordinates": polygon}}
            for polygon in polygons
        ]
        return json.dumps({"features": features})

    square = box(0, 0, 2, 2)
    files = {
        "twice": make_collection(None, [square], [square]),
        "hole": make_collection([square, box(0.5, 0.5, 1.5, 1.5)]),
        "edge": make_collection([box(0, 0, 1, 2)], [box(1, 0, 2, 2)]),
        "empty": make_collection(None),
        "cut off": make_collection([square])[:-2],
    }
    parsed = parse_collections(table(spark, "layer_files", files.items()))
    actual = layer_files.analyze_layers(layer_files.extract_polygon_zones(parsed))
    expected = [
        ("twice", 1, 2, 8, 8.1606),
        ("twice", 2, 2, 8, 8.1606),
        ("hole", None, 1, 4, 3.1199),
    ]
    assert_same_rows(
        actual,
        [(*row, 4, 1, 1) for row in [*expected, ("edge", None, 2, 4, 4.1206)]],
        rel=1e-4,
    )


@pytest.mark.parametrize("size", [0, 3])
def test_exported_layer_matches_returned_lines(spark, tmp_path, size):
    blocks = layer(spark, [strip(1, 1)] * size, zone_pos=[30, 10, 20])
    rows = sorted(layer_files.export_layer(blocks, str(tmp_path)).collect())
    assert [row[:3] for row in rows[1:-1]] == [(2, 0, 2), (3, 1, 3), (4, 2, 1)][:size]
    assert (rows[0][:3], rows[-1][:3]) == ((1, None, None), (size + 2, None, None))
    written = "".join(part.read_text() for part in sorted(tmp_path.glob("part-*")))
    assert (
        written.splitlines() == [row.line_text for row in rows]
        and len(json.loads(written)["features"]) == size
    )


def test_loading_preserves_station_names(spark, tmp_path):
    (tmp_path / "list.csv").write_text(
        'header\n"1"," É, ""5"" \\N","","2","40.5","-74","NULL",""\n'
    )
    assert sorted_rows(read_station_lines(spark, str(tmp_path)).drop("line_text")) == [
        (1, ' É, "5" \\N', None, 2, 40.5, -74, "NULL", None, True)
    ]
