"""Forecast four weeks of daily taxi pickups per neighborhood from historical counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscout.models.fitting import ScoringResult
from dockscout.operators.geocoding import (
    geocode_and_filter_points,
    build_neighborhood_index,
)
from dockscout.operators.trips import select_trip_end
from dockscout.session import run_in_parallel
from dockscout.sources.tables import read_tables
from dockscout.storage import materialize

HORIZON_DAYS = 28
# Weekly exponential decay factors. Citywide volume shifts with the seasons and can be estimated from a few weeks. Its
# distribution across neighborhoods and weekdays is stable but takes many weeks to estimate.
_VOLUME_DECAY = 0.6
_SEASONAL_DECAY = 0.98


def forecast_pickups(trips: DataFrame, neighborhoods: DataFrame) -> ScoringResult:
    """Forecast the first 28 days of the latest ``file_month``, training only on earlier pickups.

    The forecast repeats a fitted weekly profile. The report compares it with a seasonal naive baseline that repeats
    the last week.
    """
    daily_counts, start_date = run_in_parallel(
        trips.sparkSession,
        lambda: materialize(_count_daily_pickups(trips, neighborhoods)),
        lambda: trips.selectExpr("max(date(file_month))").first()[0],
    )
    forecast_start = F.lit(start_date).cast("date")
    weekly_profile = _fit_weekly_profile(
        daily_counts.withColumn(
            "day_no", F.datediff("trip_date", forecast_start)
        ).where("day_no < 0")
    )
    backtest_df = materialize(
        weekly_profile.select("neighborhood")
        .distinct()
        .selectExpr("*", f"explode(sequence(0, {HORIZON_DAYS - 1})) AS day_no")
        .withColumns(
            {
                "trip_date": F.date_add(forecast_start, "day_no"),
                "weekday": F.col("day_no") % 7,
            }
        )
        .join(weekly_profile, ["neighborhood", "weekday"], "left")
        .join(daily_counts, ["neighborhood", "trip_date"], "left")
        .fillna(0, ["actual", "forecast", "last_week"])
    )
    metrics = backtest_df.selectExpr(
        "sum(pow(forecast - actual, 2)) AS squared_error",
        "sum(pow(last_week - actual, 2)) AS error_of_last_week",
    ).first()
    return ScoringResult(
        backtest_df.select("neighborhood", "trip_date", "actual", "forecast"),
        metrics.asDict(),
    )


def _fit_weekly_profile(history: DataFrame) -> DataFrame:
    """Return the ``forecast`` and the ``last_week`` count per neighborhood and weekday.

    The smoothed estimate distributes recent citywide volume by the long-run pattern. Counts are assumed to have Poisson
    noise (variance equal to the mean) around it. The share of last week's squared residuals in excess of that noise is
    treated as real change, and is the weight given to last week in the forecast.
    """
    weekly_stats = materialize(
        history.selectExpr(
            "neighborhood",
            "actual",
            "pmod(day_no, 7) AS weekday",
            "(-day_no - 1) DIV 7 AS age",
        )
        .groupBy("neighborhood", "weekday")
        .agg(
            F.expr(f"sum(actual * pow({_VOLUME_DECAY}d, age)) AS recent"),
            F.expr(f"sum(actual * pow({_SEASONAL_DECAY}d, age)) AS pattern"),
            F.expr("sum(if(age = 0, actual, 0)) AS last_week"),
            F.expr("max(age) + 1 AS weeks"),
        )
    )
    volume_expr = f"sum(recent) * (1 - {_VOLUME_DECAY}d) / (1 - pow({_VOLUME_DECAY}d, max(weeks)))"
    scale = weekly_stats.selectExpr(
        f"coalesce(try_divide({volume_expr}, sum(pattern)), 0)"
    ).first()[0]
    smoothed_df = weekly_stats.withColumn("smooth", F.col("pattern") * scale)
    noise_ratio_expr = "try_divide(sum(smooth), sum(pow(last_week - smooth, 2)))"
    last_week_weight = smoothed_df.selectExpr(
        f"greatest(0d, 1 - {noise_ratio_expr})"
    ).first()[0]
    return smoothed_df.selectExpr(
        "*",
        f"{1 - last_week_weight}d * smooth + {last_week_weight}d * last_week AS forecast",
    )


def _count_daily_pickups(trips: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    pickups = select_trip_end(
        trips, "pickup", keep=["date(pickup_datetime) AS trip_date"]
    ).where("trip_date IS NOT NULL")
    geocoded_df = geocode_and_filter_points(
        pickups, [build_neighborhood_index(neighborhoods)]
    )
    return geocoded_df.groupBy("neighborhood", "trip_date").agg(
        F.count("*").alias("actual")
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four weeks of forecast and actual daily taxi pickups for every neighborhood.

    The job of the same name in ``jobs.training`` persists the forecast and reports its evaluation metrics.
    """
    return forecast_pickups(
        *read_tables(spark, data_dir, "taxi_trips", "neighborhoods")
    ).logged("Pickup forecast")
