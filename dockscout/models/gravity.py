"""Gravity model: flows between neighborhoods increase with their trip volumes and decay with distance."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dockscout.operators.trips import FEEDS, union_feeds, straight_line_distance
from dockscout.plans.flows import assign_origin_destination
from dockscout.sources.tables import read_tables

_VARIABLES = ("log_leaving", "log_arriving", "log_miles", "log_trips")
_SCHEMA = """feed string, n_pairs bigint, intercept double,
             origin_coef double, destination_coef double, distance_coef double, r_squared double"""
_NULL_FIT = [None] * 5
# Log-scale variances below this threshold are treated as floating-point error.
_VARIANCE_EPSILON = 1e-13


def fit_gravity(
    trips: DataFrame, rides: DataFrame, neighborhoods: DataFrame
) -> DataFrame:
    """Fit a log-log OLS regression per feed of each flow's trip count on origin total, destination total and distance.

    Spark aggregates the flows to means and covariances, leaving only three normal equations to solve on the driver.
    """
    moments_df = (
        assign_origin_destination(union_feeds(trips, rides), neighborhoods)
        .where("origin != destination")
        .groupBy("feed", "origin", "destination")
        .agg(
            F.count("*").alias("trips"), F.avg(straight_line_distance()).alias("miles")
        )
        .selectExpr(
            "feed",
            "ln(sum(trips) OVER (PARTITION BY feed, origin)) AS log_leaving",
            "ln(sum(trips) OVER (PARTITION BY feed, destination)) AS log_arriving",
            "ln(miles) AS log_miles",
            "ln(trips) AS log_trips",
        )
        .groupBy("feed")
        .agg(
            F.count("*").alias("n_pairs"),
            F.array(*map(F.avg, _VARIABLES)).alias("means"),
            F.array(*(F.covar_pop(a, b) for a in _VARIABLES for b in _VARIABLES)).alias(
                "covariances"
            ),
        )
    )
    fits = dict.fromkeys(FEEDS, (0, *_NULL_FIT))
    fits |= {
        row.feed: (row.n_pairs, *_solve_least_squares(row))
        for row in moments_df.collect()
    }
    return trips.sparkSession.createDataFrame(
        [(feed, *fit) for feed, fit in fits.items()], _SCHEMA
    )


def _solve_least_squares(moments: Row) -> list[float | None]:
    """Return the intercept, the three coefficients and R-squared, or all None if there is no unique solution."""
    means = np.array(moments.means)
    covariances = np.reshape(moments.covariances, (4, 4))
    cov_xx = covariances[:3, :3]
    cov_xy = covariances[:3, 3]
    var_y = covariances[3, 3]
    if np.linalg.matrix_rank(cov_xx, tol=_VARIANCE_EPSILON) < 3:
        return _NULL_FIT
    coefficients = np.linalg.solve(cov_xx, cov_xy)
    r_squared = (
        float(coefficients @ cov_xy / var_y) if var_y > _VARIANCE_EPSILON else None
    )
    return [
        float(means[3] - coefficients @ means[:3]),
        *coefficients.tolist(),
        r_squared,
    ]


def gravity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a gravity model of flows between neighborhoods, separately for taxis and bikes."""
    return fit_gravity(
        *read_tables(spark, data_dir, "taxi_trips", "bike_trips", "neighborhoods")
    )
