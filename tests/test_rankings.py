"""Tests for the rules that distinguish the rankings and for the ordering operators they use."""

import math
import random
import statistics
from collections import Counter
from datetime import timedelta

import pytest

from dockscout import settings
from dockscout.operators import ordering, trips
from dockscout.operators.geocoding import CityLayers
from dockscout.plans import candidates, rankings, stations
from tests.helpers import at, box, frame, layer, make_ride, sorted_rows, table, trip

IN_FIRST = (1.5, 1.5)
IN_SECOND_WEST = (2.25, 1.5)
IN_SECOND_EAST = (2.75, 1.5)
NO_FIX = (0, 0)


@pytest.fixture(scope="module")
def layers(spark):
    """Build layers with two blocks, the second of which spans the boundary between two boroughs."""
    blocks_df = layer(spark, [[[box(1, 1, 2, 2)]], [[box(2, 1, 3, 2)]]])
    boroughs_df = layer(
        spark,
        [[[box(1, 1, 2.5, 2)]], [[box(2.5, 1, 3, 2)]]],
        "boroughs",
        boroname=["Queens", "Bronx"],
    )
    return CityLayers.build(blocks_df, boroughs_df)


@pytest.fixture(params=[1000, 17, 2])
def slicing(request, configure):
    configure(settings.ROWS_PER_TASK, request.param)


def test_short_trip_distance_filters(spark):
    metered_df = frame(
        spark,
        "trip_distance double",
        [(miles,) for miles in (-1, 0, 0.01, 1, 1.01, 2, 2.01, None)],
    )
    assert sorted_rows(trips.filter_by_metered_distance(metered_df)) == [(0.01,), (1,)]
    assert sorted_rows(
        trips.filter_by_metered_distance(metered_df, 2, positive=False)
    ) == [(-1,), (0,), (0.01,), (1,), (1.01,), (2,)]
    northbound_trips = [
        trip(i, (-74, 40.7), (-74, lat))
        for i, lat in enumerate((40.7, 40.7289, 40.729, None))
    ]
    assert sorted_rows(
        trips.filter_by_straight_line_distance(
            table(spark, "taxi_trips", northbound_trips)
        ).select("trip_id")
    ) == [(0,), (1,)]


def test_each_ranking_counts_expected_trip_ends(spark, layers):
    trip_rows = [
        trip(1, IN_FIRST),
        trip(2, IN_SECOND_WEST, IN_SECOND_EAST),
        trip(3, IN_SECOND_WEST, NO_FIX),
    ]
    trips_df = table(spark, "taxi_trips", trip_rows)
    combined_ranking_df = rankings.rank_busiest_blocks(trips_df, layers)
    assert sorted_rows(combined_ranking_df) == [
        ("Bronx", 1, 2, 1),
        ("Queens", 1, 1, 2),
        ("Queens", 2, 2, 1),
    ]
    pickup_ranking_df = rankings.rank_blocks_by_trip_end(trips_df, layers).where(
        "trip_end = 'pickup'"
    )
    assert sorted_rows(pickup_ranking_df.select("block_rank", "block_id", "trips")) == [
        (1, 1, 1),
        (2, 2, 1),
    ]
    assert sorted_rows(
        rankings.build_hotspot_features(trips_df, layers).drop("block_rank")
    ) == [
        ("dropoff", 0, "Queens", 1, 1),
        ("dropoff", 1, "Bronx", 2, 1),
        ("pickup", 0, "Queens", 2, 2),
        ("pickup", 1, "Queens", 1, 1),
    ]


def test_top_k_breaks_ties_by_lowest_item(spark):
    counts_df = frame(
        spark,
        "area string, item int, n int",
        [("a", item, 3) for item in range(12, 0, -1)],
    )
    top_df = ordering.top_k_per_group(counts_df, ["area"], "item", "n", 10, "place")
    assert sorted_rows(top_df.select("item", "place")) == [
        (item, item) for item in range(1, 11)
    ]


def test_exclude_served_with_bag_and_set_semantics(spark):
    candidates_df = frame(
        spark, "block_id long, period int", [(1, 0), (2, 0), (3, 0), (1, 1), (3, 1)]
    )
    served_df = frame(spark, "block_id long", [(1,), (2,), (9,)])
    assert sorted_rows(
        candidates.exclude_served(candidates_df, served_df, ["period"], "bag")
    ) == [(1, 1), (3, 0), (3, 1)]
    assert sorted_rows(
        candidates.exclude_served(candidates_df, served_df, ["period"], "set")
    ) == [(3, 0)]
    with pytest.raises(ValueError, match="mode"):
        candidates.exclude_served(candidates_df, served_df, ["period"], "list")


def test_missing_month_breaks_streak(spark):
    rank_by_month = {"2013-11": 4, "2013-12": 2, "2014-01": 3, "2014-03": 9}
    ranking_df = frame(
        spark, "file_month string, block_rank int", rank_by_month.items()
    )
    history_df = rankings.summarize_ranking_history(
        ranking_df.selectExpr("*", "'Bronx' AS borough", "1L AS block_id")
    )
    assert sorted_rows(history_df) == [("Bronx", 1, 4, "2013-11", "2014-03", 2, 9, 3)]


def test_row_numbers_with_skewed_key(spark, slicing):
    rng = random.Random(1)
    keys = [rng.choice([0, rng.randrange(40)]) for _ in range(200)]
    df = frame(
        spark, "place int, key int", rng.sample(list(enumerate(keys)), len(keys))
    )
    assert sorted_rows(ordering.with_row_numbers(df, ["place"], "no")) == [
        (i, key, i) for i, key in enumerate(keys)
    ]
    per_key_df = ordering.with_row_numbers(df, ["place"], "no", within=["key"])
    assert sorted_rows(per_key_df) == [
        (i, key, keys[:i].count(key)) for i, key in enumerate(keys)
    ]


def test_previous_value_spans_days_and_preserves_nulls(spark, slicing):
    rng = random.Random(2)
    times = sorted(
        at("2014-03-07") + timedelta(hours=6 * rng.randrange(60)) for _ in range(60)
    )
    values = [rng.choice([None, 1, 2, 3]) for _ in times]
    rows = [
        (key, i, time, value)
        for key in (1, 2)
        for i, (time, value) in enumerate(zip(times, values))
    ]
    events_df = frame(
        spark, "key int, no int, time timestamp_ntz, value int", rows + rows[:9]
    )
    result_df = ordering.with_previous_value(
        events_df, "key", "time", "no", "value", "before"
    )
    assert sorted_rows(result_df) == [(*row, [None, *values][row[1]]) for row in rows]


def test_exact_medians(spark):
    groups = {1: [5], 2: [1, 9], 3: [4, 4, 4, 7], 4: [1, 1, 2, 8, 8, 9]}
    df = frame(
        spark,
        "key int, value int",
        [(key, value) for key, values in groups.items() for value in values],
    )
    expected = [
        (key, len(v), statistics.median_low(v), statistics.median_high(v))
        for key, v in groups.items()
    ]
    assert sorted_rows(ordering.exact_medians(df, ["key"], "value")) == expected


def test_stratified_sample_has_exact_sizes_regardless_of_row_order(spark):
    sizes = {None: 31, "one": 1, "ten": 10, "hot": 40_001}
    rows = list(enumerate(Counter(sizes).elements()))
    forward_sample, reversed_sample = (
        sorted_rows(
            ordering.stratified_sample(
                frame(spark, "id long, stratum string", input_rows),
                ["stratum"],
                "id",
                10,
            )
        )
        for input_rows in (rows, rows[::-1])
    )
    assert forward_sample == reversed_sample
    assert Counter(row[1] for row in forward_sample) == {
        stratum: math.ceil(n / 10) for stratum, n in sizes.items()
    }


def test_reverting_station_name_creates_new_version(spark, slicing):
    names = {
        "01 08:00": "A",
        "02 08:00": "A",
        "02 09:00": "a",
        "02 10:00": "A",
        "05 08:00": "A",
        "06 08:00": "B",
    }
    rides = [
        make_ride(
            i,
            7,
            time=f"2014-01-{time}",
            start_station_name=name,
            start_latitude=40.7,
            start_longitude=-74,
        )
        for i, (time, name) in enumerate(names.items())
    ]
    versions_df = stations.build_station_history(
        table(spark, "bike_trips", rides + rides[:2])
    )
    assert sorted_rows(
        versions_df.select("version_no", "station_name", "valid_to", "rides")
    ) == [
        (1, "A", at("2014-01-02 09:00"), 2),
        (2, "a", at("2014-01-02 10:00"), 1),
        (3, "A", at("2014-01-06 08:00"), 2),
        (4, "B", None, 1),
    ]
