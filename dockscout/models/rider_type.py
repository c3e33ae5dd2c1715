"""Classify riders as casual customers or subscribers from ride behavior rather than demographics."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscout.functions.geodesy import is_valid_coordinate
from dockscout.models.fitting import TIME_OF_WEEK_FEATURES, ScoringResult, fit_and_score
from dockscout.operators.trips import rides_as_trips, straight_line_distance
from dockscout.sources.tables import read_table
from dockscout.storage import materialize, make_scratch_path

_RAW_FEATURES = (
    "log_duration",
    "log_duration IS NULL",
    "log_miles",
    "log_miles IS NULL",
    "greatest(-1d, least(1d, coalesce(log_duration - log_miles, 0)))",
    "returns_to_start",
    *TIME_OF_WEEK_FEATURES,
)
# Log duration and log distance are centered on ten minutes and one mile, so it is reasonable to impute nulls with 0.
FEATURES = tuple(f"coalesce(double({feature}), 0)" for feature in _RAW_FEATURES)
_SCORE_BINS = 10_000


def predict_rider_types(rides: DataFrame, output_dir: str) -> ScoringResult:
    """Fit a logistic regression on duration, pace and time of week, and save it under ``output_dir``.

    Scores all unlabeled rides and every fifth labeled ride, which is held out from training. If there is no training
    data, the probability defaults to 0.5.
    """
    has_valid_coordinates = is_valid_coordinate(
        "pickup_longitude", "pickup_latitude"
    ) & is_valid_coordinate("dropoff_longitude", "dropoff_latitude")
    features_df = materialize(
        rides_as_trips(rides)
        .withColumn("miles", F.when(has_valid_coordinates, straight_line_distance()))
        .selectExpr(
            "ride_id",
            "CASE user_type WHEN 'Customer' THEN 1d WHEN 'Subscriber' THEN 0d END AS label",
            "if(trip_duration > 0, ln(least(greatest(trip_duration, 60), 7200) / 600), NULL) AS log_duration",
            "ln(miles + 0.1) AS log_miles",
            "pickup_station_id = dropoff_station_id AS returns_to_start",
            "pickup_datetime",
        )
        .distinct()
    )
    is_train = F.expr("label IS NOT NULL AND ride_id % 5 != 0")
    regression = LogisticRegression(
        family="binomial", regParam=1e-3, maxIter=25, tol=1e-4
    )
    customer_probability = vector_to_array(F.col("probability"))[1]
    scored_df = fit_and_score(
        regression,
        FEATURES,
        features_df.where(is_train),
        features_df.where(~is_train),
        output_dir,
        customer_probability,
    )
    predictions_df = scored_df.selectExpr(
        "ride_id",
        "label = 1 AS is_customer",
        "coalesce(score, 0.5d) AS customer_chance",
    )
    return ScoringResult(
        predictions_df,
        {
            "area_under_roc": _area_under_roc(
                predictions_df.where("is_customer IS NOT NULL")
            )
        },
    )


def _area_under_roc(labeled_df: DataFrame) -> float | None:
    """Approximate ROC AUC from a histogram of the scores. Return None unless both classes are present."""
    histogram_df = labeled_df.groupBy(
        F.floor(F.col("customer_chance") * _SCORE_BINS).alias("step")
    ).agg(
        F.expr("double(count_if(is_customer)) AS customers"),
        F.expr("count_if(NOT is_customer) AS subscribers"),
    )
    ranked_df = histogram_df.selectExpr(
        "*", "sum(subscribers) OVER (ORDER BY step) - subscribers / 2 AS beaten"
    )
    return ranked_df.selectExpr(
        "try_divide(sum(customers * beaten), sum(customers) * sum(subscribers))"
    ).first()[0]


def rider_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each held-out or unlabeled ride was taken by a casual customer.

    The job of the same name in ``jobs.training`` persists the model and reports its evaluation metrics.
    """
    rides = read_table(spark, data_dir, "bike_trips")
    return predict_rider_types(rides, make_scratch_path(spark, "rider-type")).logged(
        "Rider type"
    )
