"""Test sketches, sampling and models on the sample tables: exact values against SQL, estimates against error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from dockscout.models import (
    bike_demand,
    cycling_time,
    forecast,
    gravity,
    rider_type,
    station_profiles,
)
from dockscout.plans import estimates
from dockscout.plans.common_sql import (
    ALL_TRIPS,
    SHORT_TAXI_AND_BIKE_TRIPS,
    TAXI_TRIPS,
    miles,
    placed,
    usable,
)
from dockscout.sources.tables import read_table, read_tables
from tests.helpers import (
    also_on_odd_city,
    assert_same_rows,
    box,
    layer,
    make_ride,
    sorted_rows,
    table,
)


@also_on_odd_city
def test_approx_distinct_bikes(spark, data_dir, duck):
    exact_rows = duck.sql(
        """
        SELECT start_station_id, period, count(*), count(DISTINCT bike_id)
        FROM (SELECT *, unnest([file_month[:4], 'all']) AS period FROM bike_trips)
        WHERE start_station_id IS NOT NULL AND bike_id IS NOT NULL GROUP BY ALL"""
    ).fetchall()
    for actual, expected in zip(
        sorted_rows(estimates.approx_distinct_bikes(spark, data_dir)),
        sorted_rows(exact_rows),
        strict=True,
    ):
        assert actual[:3] == expected[:3] and actual[3] == pytest.approx(
            expected[3], rel=0.05
        )


@also_on_odd_city
def test_approx_distance_quantiles(spark, data_dir, duck):
    query = f"""WITH {placed(TAXI_TRIPS, "borough")} SELECT borough1, list(trip_distance ORDER BY trip_distance)
                  FROM placed WHERE borough1 IS NOT NULL AND trip_distance > 0 GROUP BY 1"""
    distances = dict(duck.sql(query).fetchall())
    rows = sorted_rows(estimates.approx_distance_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (name, pct) for name in sorted(distances) for pct in estimates.PERCENTILES
    ]
    for borough, pct, trips, value in rows:
        min_rank = bisect_left(distances[borough], value) + 1
        max_rank = bisect_right(distances[borough], value)
        tolerance = 0.001 * trips + 1
        assert (
            trips == len(distances[borough])
            and min_rank <= max_rank
            and min_rank - tolerance <= trips * pct / 100 <= max_rank + tolerance
        )


def assert_heavy_routes(rows, counts, inverse_support):
    total = sum(counts.values())
    assert {route for route, n in counts.items() if n * inverse_support >= total} <= {
        row[:2] for row in rows
    }
    for pickup, dropoff, trips, total_trips in rows:
        assert (
            total_trips == total
            and abs(trips - counts[pickup, dropoff]) <= total / inverse_support / 2
        )
        assert counts[pickup, dropoff] >= total / inverse_support / 2


@also_on_odd_city
def test_approx_heavy_routes(spark, data_dir, duck):
    routes = duck.sql(
        f"WITH {placed(TAXI_TRIPS, 'block')} SELECT block1, block2 FROM placed WHERE located"
    ).fetchall()
    assert_heavy_routes(
        sorted_rows(estimates.approx_heavy_routes(spark, data_dir)),
        Counter(routes),
        2000,
    )


def test_heavy_routes_with_far_more_routes_than_counters(spark):
    trips_df = spark.range(0, 120_000, numPartitions=6).selectExpr(
        "floor(pow(rand(1), 3) * 100) + 0.5d AS pickup_longitude",
        "floor(pow(rand(200), 3) * 100) + 0.5d AS dropoff_longitude",
        "0.5d AS pickup_latitude",
        "0.5d AS dropoff_latitude",
    )
    counts = Counter(
        (math.ceil(row[0]), math.ceil(row[1])) for row in trips_df.collect()
    )
    rows = sorted_rows(
        estimates.find_frequent_routes(
            trips_df, layer(spark, [[[box(x, 0, x + 1, 1)]] for x in range(100)]), 100
        )
    )
    assert len(counts) > 9000 and rows
    assert_heavy_routes(rows, counts, 100)


@also_on_odd_city
def test_stratified_trip_sample(spark, data_dir, duck):
    trips = duck.sql(
        f"""WITH {placed(TAXI_TRIPS, "borough")}
        SELECT DISTINCT trip_id, file_month, borough1, coalesce(day(pickup_datetime) <= 15, false) FROM placed"""
    )
    trips_by_id = {
        trip_id: ((month, borough), is_first_half)
        for trip_id, month, borough, is_first_half in trips.fetchall()
    }
    stratum_sizes = Counter(stratum for stratum, _ in trips_by_id.values())
    rows = estimates.stratified_trip_sample(spark, data_dir).collect()
    sample_sizes = Counter(
        trips_by_id[trip_id][0] for trip_id in {row.trip_id for row in rows}
    )
    assert sample_sizes == {
        stratum: math.ceil(n / 10) for stratum, n in stratum_sizes.items()
    } and sample_sizes.total() == len(rows)
    for row in rows:
        stratum = trips_by_id[row.trip_id][0]
        assert row[1:] == (
            *stratum,
            stratum_sizes[stratum],
            stratum_sizes[stratum] / sample_sizes[stratum],
        )
    share = sum(row.weight * trips_by_id[row.trip_id][1] for row in rows) / len(
        trips_by_id
    )
    assert share == pytest.approx(
        np.mean([is_first_half for _, is_first_half in trips_by_id.values()]),
        abs=3 / math.sqrt(len(rows)),
    )


def test_block_demand_model_beats_training_mean_baseline(
    spark, data_dir, duck, tmp_path
):
    tables = read_tables(spark, data_dir, "taxi_trips", "bike_trips", "blocks")
    predictions_df, report = bike_demand.predict_block_demand(*tables, str(tmp_path))
    expected = duck.sql(f"""WITH {placed(ALL_TRIPS, "block")}
        SELECT objectid, count(*) FILTER (feed = 'taxi'), count(*) FILTER (feed = 'bike') AS bike_ends,
               CASE WHEN bike_ends = 0 THEN 'new' WHEN objectid % 5 = 0 THEN 'test' ELSE 'train' END
        FROM blocks LEFT JOIN ends ON block = objectid GROUP BY objectid""")
    assert_same_rows(predictions_df.drop("predicted_log_ends"), expected.fetchall())
    blocks_pdf = predictions_df.toPandas()
    train, test = (
        blocks_pdf[blocks_pdf.data_split == split] for split in ("train", "test")
    )
    mse = np.mean((test.predicted_log_ends - np.log(test.bike_ends)) ** 2)
    baseline_mse = np.mean(
        (np.log(train.bike_ends).mean() - np.log(test.bike_ends)) ** 2
    )
    assert list(report.values()) == pytest.approx([len(test), mse, baseline_mse])
    assert (
        mse < baseline_mse
        and np.isfinite(blocks_pdf.predicted_log_ends).all()
        and (tmp_path / "model").is_dir()
    )


def test_cycling_time_model_beats_training_median_baseline(spark, data_dir, duck):
    trips_sql = f"""(
        SELECT DISTINCT feed, coalesce(ride_id, trip_id) AS id,
               coalesce(trip_duration, date_diff('second', pickup_datetime, dropoff_datetime)) AS duration
        FROM {SHORT_TAXI_AND_BIKE_TRIPS}
        WHERE {usable("x1", "y1")} AND {usable("x2", "y2")} AND (x1, y1) <> (x2, y2)
          AND coalesce(start_time, pickup_datetime) IS NOT NULL AND (feed = 'taxi' OR trip_duration > 0))"""
    predictions_df = cycling_time.cycling_time_model(spark, data_dir)
    expected = duck.sql(f"FROM {trips_sql} WHERE feed = 'taxi' OR id % 5 = 0")
    assert_same_rows(predictions_df.drop("predicted_seconds"), expected.fetchall())
    [(median,)] = duck.sql(
        f"SELECT median(duration) FROM {trips_sql} WHERE feed = 'bike' AND id % 5 <> 0"
    ).fetchall()
    predictions_pdf = predictions_df.toPandas()
    rides_pdf = predictions_pdf[predictions_pdf.feed == "bike"]
    log_mae = np.abs(
        np.log(rides_pdf.predicted_seconds / rides_pdf.actual_seconds)
    ).mean()
    baseline_log_mae = np.abs(np.log(median / rides_pdf.actual_seconds)).mean()
    assert (
        log_mae <= 0.7 * baseline_log_mae
        and np.isfinite(np.log(predictions_pdf.predicted_seconds)).all()
    )


def test_rider_type_model_meets_auc_threshold_on_held_out_rides(
    spark, data_dir, duck, tmp_path
):
    predictions_df, report = rider_type.predict_rider_types(
        read_table(spark, data_dir, "bike_trips"), str(tmp_path)
    )
    expected = duck.sql("""
        SELECT DISTINCT ride_id, CASE user_type WHEN 'Customer' THEN true WHEN 'Subscriber' THEN false END AS known
        FROM bike_trips WHERE known IS NULL OR ride_id % 5 = 0""")
    assert_same_rows(predictions_df.drop("customer_chance"), expected.fetchall())
    predictions = predictions_df.collect()
    customer_scores, subscriber_scores = (
        [row[2] for row in predictions if row.is_customer is label]
        for label in (True, False)
    )
    auc = (
        np.sign(np.subtract.outer(customer_scores, subscriber_scores)).mean() + 1
    ) / 2
    assert auc >= 0.75 and report["area_under_roc"] == pytest.approx(auc, abs=0.001)
    assert all(0 <= row.customer_chance <= 1 for row in predictions)


@pytest.mark.parametrize("known_types", [[], ["Subscriber"], ["Customer", "Customer"]])
def test_rider_type_model_handles_empty_or_single_class_training_data(
    spark, tmp_path, known_types
):
    rides = [
        make_ride(5),
        *(
            make_ride(ride_id, user_type=user_type)
            for ride_id, user_type in enumerate(known_types, start=1)
        ),
    ]
    [prediction] = rider_type.predict_rider_types(
        table(spark, "bike_trips", rides), str(tmp_path)
    ).rows.collect()
    assert prediction.customer_chance == (
        0.5 if not known_types else known_types[0] == "Customer"
    )


@also_on_odd_city
def test_station_profile_clusters(spark, data_dir, duck):
    station_hours = duck.sql(
        """SELECT start_station_id, list(hour(start_time)) FROM bike_trips
        WHERE start_station_id IS NOT NULL AND start_time IS NOT NULL GROUP BY 1 HAVING count(*) >= 10 ORDER BY 1"""
    )
    ids, counts = zip(
        *(
            (station, np.bincount(start_hours, minlength=24))
            for station, start_hours in station_hours.fetchall()
        )
    )
    profiles = np.array([count / count.sum() for count in counts])
    rows = sorted_rows(station_profiles.station_profile_clusters(spark, data_dir))
    assert [row[:3] for row in rows] == [
        (station, count.sum(), count.argmax()) for station, count in zip(ids, counts)
    ]
    clusters = np.array([row[3] for row in rows])
    assert list(dict.fromkeys(clusters)) == [1, 2, 3, 4]
    centroids = [
        profiles[clusters == cluster_id].mean(axis=0) for cluster_id in range(1, 5)
    ]
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) + 1 == clusters).all()
    assert [row[4] for row in rows] == pytest.approx(distances.min(axis=1))
    repartitioned_df = read_table(spark, data_dir, "bike_trips").repartition(5)
    assert_same_rows(station_profiles.cluster_station_profiles(repartitioned_df), rows)


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, duck):
    pickups = duck.sql(
        f"""WITH {placed(TAXI_TRIPS, "hood")}
        SELECT hood1, pickup_datetime::DATE FROM placed WHERE hood1 IS NOT NULL AND pickup_datetime IS NOT NULL"""
    )
    daily_counts = Counter(pickups.fetchall())
    [(start,)] = duck.sql(
        "SELECT (max(file_month) || '-01')::DATE FROM taxi_trips"
    ).fetchall()
    horizon = [
        (name, offset)
        for name in {name for name, day in daily_counts if day < start}
        for offset in range(28)
    ]
    forecast_df, report = forecast.forecast_pickups(
        *read_tables(spark, data_dir, "taxi_trips", "neighborhoods")
    )

    def get_actual(name, day_offset):
        return daily_counts[name, start + timedelta(day_offset)]

    assert_same_rows(
        forecast_df.drop("forecast"),
        [
            (name, start + timedelta(offset), get_actual(name, offset))
            for name, offset in horizon
        ],
    )
    sse = sum((row.forecast - row.actual) ** 2 for row in forecast_df.collect())
    baseline_sse = sum(
        (get_actual(name, offset % 7 - 7) - get_actual(name, offset)) ** 2
        for name, offset in horizon
    )
    assert list(report.values()) == pytest.approx([sse, baseline_sse])
    assert sse <= baseline_sse and forecast_df.where("forecast < 0").isEmpty()


@also_on_odd_city
def test_gravity_model_matches_least_squares(spark, data_dir, duck):
    flows = duck.sql(f"""WITH {placed(ALL_TRIPS, "hood")}
        SELECT feed, 1, ln(sum(count(*)) OVER (PARTITION BY feed, hood1)),
               ln(sum(count(*)) OVER (PARTITION BY feed, hood2)), ln(avg({miles()})), ln(count(*))
        FROM placed WHERE hood1 <> hood2 GROUP BY feed, hood1, hood2""").fetchall()
    expected = []
    for feed in ("taxi", "bike"):
        data = np.array([row[1:] for row in flows if row[0] == feed])
        coefficients, [sse], *_ = np.linalg.lstsq(data[:, :4], data[:, 4])
        expected.append(
            (feed, len(data), *coefficients, 1 - sse / len(data) / data[:, 4].var())
        )
    assert_same_rows(gravity.gravity_model(spark, data_dir), expected)
