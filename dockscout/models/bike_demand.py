"""Predict bike demand per block from taxi demand, training on blocks that already have bike trips."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscout.models.fitting import ScoringResult, fit_and_score
from dockscout.operators.geocoding import block_index, geocode_and_filter_points
from dockscout.operators.trips import union_feeds, feed_counts, unpivot_trip_ends
from dockscout.plans.demand import pair_blocks_with_neighbors
from dockscout.sources.tables import read_tables
from dockscout.storage import materialize, make_scratch_path

FEATURES = ("log1p(taxi_ends)", "log1p(mean_ends_around)")
_RIDGE_PENALTY = 0.05


def predict_block_demand(
    trips: DataFrame, rides: DataFrame, blocks: DataFrame, output_dir: str
) -> ScoringResult:
    """Fit a ridge regression of log bike trip ends on taxi trip ends in and around each block, and score all blocks.

    Every fifth block with bike trip ends is held out as the test set. Blocks without any form the ``new`` split of
    candidate sites. The model is saved under ``output_dir``.
    """
    trip_ends = geocode_and_filter_points(
        unpivot_trip_ends(union_feeds(trips, rides), keep=["feed"]),
        [block_index(blocks)],
    )
    split_expr = "CASE WHEN bike_ends = 0 THEN 'new' WHEN center % 5 = 0 THEN 'test' ELSE 'train' END AS data_split"
    features_df = materialize(
        pair_blocks_with_neighbors(blocks)
        .join(trip_ends.groupBy("block_id").agg(*feed_counts()), "block_id", "left")
        .groupBy("center")
        .agg(
            F.expr(
                "coalesce(sum(taxi) FILTER (WHERE block_id = center), 0) AS taxi_ends"
            ),
            F.expr(
                "coalesce(sum(bike) FILTER (WHERE block_id = center), 0) AS bike_ends"
            ),
            F.expr("avg(coalesce(taxi, 0)) AS mean_ends_around"),
        )
        .selectExpr(
            "center AS block_id",
            "* EXCEPT (center)",
            split_expr,
            "ln(bike_ends) AS label",
        )
    )
    ridge = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
    scored_df = fit_and_score(
        ridge,
        FEATURES,
        features_df.where("data_split = 'train'"),
        features_df,
        output_dir,
        F.col("prediction"),
    )

    train_filter, test_filter = (
        f"FILTER (WHERE data_split = '{split}')" for split in ("train", "test")
    )
    metrics = scored_df.selectExpr(
        f"count(*) {test_filter} AS test_blocks",
        f"avg(pow(score - label, 2)) {test_filter} AS mean_squared_error",
        f"var_pop(label) {test_filter} + pow(avg(label) {test_filter} - avg(label) {train_filter}, 2) AS error_of_training_mean",
    ).first()
    predictions_df = scored_df.selectExpr(
        "block_id",
        "taxi_ends",
        "bike_ends",
        "data_split",
        "score AS predicted_log_ends",
    )
    return ScoringResult(predictions_df, metrics.asDict())


def block_bike_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict bike demand for every block, for scoring new station sites.

    The job of the same name in ``jobs.training`` persists the model and reports its evaluation metrics.
    """
    tables = read_tables(spark, data_dir, "taxi_trips", "bike_trips", "blocks")
    return predict_block_demand(
        *tables, make_scratch_path(spark, "bike-demand")
    ).logged("Bike demand per block")
