"""Predict cycling time from a trip's origin, destination and start time."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscout.models.fitting import TIME_OF_WEEK_FEATURES, ScoringResult, fit_and_score
from dockscout.operators.trips import (
    elapsed_seconds,
    filter_by_metered_distance,
    filter_valid_coordinates,
    rides_as_trips,
    straight_line_distance,
)
from dockscout.sources.tables import read_tables
from dockscout.storage import materialize, make_scratch_path

FEATURES = ("ln(miles + 0.01)", "ln(miles + 0.3)", *TIME_OF_WEEK_FEATURES)
# Outliers such as multi-day rentals and misreporting docks would skew a least-squares fit, so each training ride's
# log pace is clipped to within this distance of the median.
_PACE_LIMIT = 1.0


def predict_cycling_times(
    rides: DataFrame, trips: DataFrame, output_dir: str
) -> ScoringResult:
    """Regress log duration on distance and time of week, then score held-out rides and short taxi trips.

    Every fifth ride is held out. The model is saved under ``output_dir``.
    """
    valid_rides = rides_as_trips(rides.where("trip_duration > 0"))
    bike_df = materialize(
        _prepare_trips(valid_rides, "bike", "ride_id", F.col("trip_duration"))
    )
    taxi_df = _prepare_trips(
        filter_by_metered_distance(trips), "taxi", "trip_id", elapsed_seconds()
    )
    train_df = bike_df.where("record_id % 5 != 0")
    test_df = bike_df.where("record_id % 5 = 0")

    log_seconds = F.log("actual_seconds")
    log_pace = log_seconds - F.expr("ln(miles + 0.1)")
    medians = train_df.agg(
        F.percentile_approx(log_pace, 0.5), F.percentile_approx(log_seconds, 0.5)
    ).first()
    median_log_pace, median_log_seconds = (
        F.lit(median).cast("double") for median in medians
    )
    clipped_log_pace = F.greatest(
        median_log_pace - _PACE_LIMIT, F.least(median_log_pace + _PACE_LIMIT, log_pace)
    )
    labeled_df = train_df.withColumn("label", log_seconds - log_pace + clipped_log_pace)
    predicted_seconds = F.expr("exp(greatest(0d, least(20d, prediction)))")
    regression = LinearRegression(solver="normal", regParam=1e-4)
    scored_df = fit_and_score(
        regression,
        FEATURES,
        labeled_df,
        test_df.unionByName(taxi_df),
        output_dir,
        predicted_seconds,
    )

    metrics_df = scored_df.where("feed = 'bike'").agg(
        F.count("*").alias("test_rides"),
        F.expr("avg(abs(ln(score / actual_seconds))) AS mean_log_error"),
        F.avg(F.abs(median_log_seconds - log_seconds)).alias(
            "error_of_training_median"
        ),
    )
    predictions_df = scored_df.selectExpr(
        "feed", "record_id", "actual_seconds", "score AS predicted_seconds"
    )
    return ScoringResult(predictions_df, metrics_df.first().asDict())


def _prepare_trips(
    trips: DataFrame, feed: str, id_column: str, duration_seconds: Column
) -> DataFrame:
    """Return deduplicated trips that have a start time and valid, distinct pickup and dropoff coordinates."""
    valid_df = filter_valid_coordinates(trips).where(
        "pickup_datetime IS NOT NULL AND (pickup_longitude != dropoff_longitude OR pickup_latitude != dropoff_latitude)"
    )
    deduped_df = valid_df.select(
        F.col(id_column).alias("record_id"),
        duration_seconds.cast("bigint").alias("actual_seconds"),
        straight_line_distance().alias("miles"),
        "pickup_datetime",
    ).distinct()
    return deduped_df.withColumn("feed", F.lit(feed))


def cycling_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cycling time of each short taxi trip and each held-out bike ride.

    The job of the same name in ``jobs.training`` persists the model and reports its evaluation metrics.
    """
    rides, trips = read_tables(spark, data_dir, "bike_trips", "taxi_trips")
    return predict_cycling_times(
        rides, trips, make_scratch_path(spark, "cycling-time")
    ).logged("Cycling time")
