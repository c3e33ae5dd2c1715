"""Shared helpers for fitting, saving and scoring models and reporting their evaluation metrics."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

# Trip start time features: a weekend flag, a weekday rush hour flag, and a cyclical encoding of the hour.
TIME_OF_WEEK_FEATURES = (
    "weekday(pickup_datetime) >= 5",
    "weekday(pickup_datetime) < 5 AND hour(pickup_datetime) IN (7, 8, 9, 17, 18, 19)",
    "sin(hour(pickup_datetime) * pi() / 12)",
    "cos(hour(pickup_datetime) * pi() / 12)",
)


class ScoringResult(NamedTuple):
    """A model's predictions and its evaluation metrics on held-out data."""

    rows: DataFrame
    report: dict[str, float | int | None]

    def logged(self, title: str) -> DataFrame:
        """Log the metrics and return the predictions."""
        logger.info("%s: %s", title, self.report)
        return self.rows


def fit_and_score(
    estimator: Estimator,
    features: Sequence[str],
    train_df: DataFrame,
    scoring_df: DataFrame,
    output_dir: str,
    score: Column,
) -> DataFrame:
    """Fit on the ``label`` column of ``train_df``, save and reload the model, and add ``score`` to ``scoring_df``.

    ``features`` are SQL expressions that must not evaluate to null. If ``train_df`` is empty, no model is saved and
    ``score`` is null.
    """
    if train_df.isEmpty():
        return scoring_df.withColumn("score", F.lit(None).cast("double"))
    feature_vector = array_to_vector(
        F.expr(f"array({', '.join(f'double({feature})' for feature in features)})")
    )
    model = estimator.fit(train_df.select("label", feature_vector.alias("features")))
    model.write().overwrite().save(f"{output_dir}/model")
    loaded_model = type(model).load(f"{output_dir}/model")
    return loaded_model.transform(
        scoring_df.withColumn("features", feature_vector)
    ).select(*scoring_df.columns, score.alias("score"))
