"""Jobs that fit a model, save it to OUT/model and its predictions to OUT/scores, and report its holdout error."""

from __future__ import annotations

from pyspark.sql import SparkSession

from dockscout.jobs import Report
from dockscout.models.bike_demand import predict_block_demand
from dockscout.models.cycling_time import predict_cycling_times
from dockscout.models.fitting import ScoringResult
from dockscout.models.forecast import forecast_pickups
from dockscout.models.rider_type import predict_rider_types
from dockscout.sinks.outputs import overwrite_output
from dockscout.sources.tables import read_table, read_tables


def block_bike_demand_model(spark: SparkSession, data_dir: str, out: str) -> Report:
    """Train a model that predicts bike usage from taxi demand, and score every block."""
    return _write_scored_output(
        predict_block_demand(
            *read_tables(spark, data_dir, "taxi_trips", "bike_trips", "blocks"), out
        ),
        out,
    )


def cycling_time_model(spark: SparkSession, data_dir: str, out: str) -> Report:
    """Train a ride duration model and predict the cycling time of every short taxi trip."""
    return _write_scored_output(
        predict_cycling_times(
            *read_tables(spark, data_dir, "bike_trips", "taxi_trips"), out
        ),
        out,
    )


def rider_type_model(spark: SparkSession, data_dir: str, out: str) -> Report:
    """Train a classifier for casual riders vs. subscribers and score the rides with no rider type."""
    return _write_scored_output(
        predict_rider_types(read_table(spark, data_dir, "bike_trips"), out), out
    )


def demand_forecast(spark: SparkSession, data_dir: str, out: str) -> Report:
    """Forecast four weeks of daily pickups per neighborhood. There is no separate model artifact to save."""
    return _write_scored_output(
        forecast_pickups(*read_tables(spark, data_dir, "taxi_trips", "neighborhoods")),
        out,
    )


def _write_scored_output(result: ScoringResult, out: str) -> Report:
    overwrite_output(result.rows, f"{out}/scores")
    return dict(result.report)
