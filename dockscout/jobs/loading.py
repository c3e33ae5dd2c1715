"""Jobs that load source files into tables. Malformed input goes to OUT/quarantine with its location and a reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscout.jobs import Report
from dockscout.operators.frames import materialize_lookup
from dockscout.plans.loading import ZONE_PROPERTIES, merge_csv_lines
from dockscout.plans.placement import tag_trips
from dockscout.sinks.monthly import overwrite_month_partitions
from dockscout.sinks.outputs import overwrite_output
from dockscout.sources import bike, maps, saved, taxi
from dockscout.sources.lines import list_files_by_month, read_lines
from dockscout.sources.tables import read_tables


def load_taxi_trips(spark: SparkSession, trip_files: Sequence[str], out: str) -> Report:
    """Load taxi CSV files into OUT/trips, partitioned by month. Reloading a month overwrites only that partition."""
    lines = read_lines(spark, trip_files)
    months = list(list_files_by_month(spark, trip_files))
    return _write_monthly_partitions(
        taxi.parse_trips(lines), taxi.rejected_lines(lines), out, months
    )


def load_bike_trips(spark: SparkSession, ride_files: Sequence[str], out: str) -> Report:
    """Load bike CSV files into OUT/trips, partitioned by month. Reloading a month overwrites only that partition."""
    lines = read_lines(spark, ride_files)
    months = list(list_files_by_month(spark, ride_files))
    return _write_monthly_partitions(
        bike.parse_rides(lines), bike.get_rejected_lines(lines), out, months
    )


def load_zone_layers(
    spark: SparkSession, layer_files: Sequence[str], out: str
) -> Report:
    """Load GeoJSON files into the table OUT/zones, preserving all feature properties."""
    read_result = maps.read_maps(spark, layer_files)
    column_renames = {"map_name": "file_name"}
    zones = read_result.zones(ZONE_PROPERTIES).join(
        materialize_lookup(read_result.report.select("map_name", "repaired")),
        "map_name",
    )
    overwrite_output(zones.withColumnsRenamed(column_renames), f"{out}/zones")
    return _write_quarantine(
        read_result.unreadable().withColumnsRenamed(column_renames), out
    )


def load_saved_rankings(
    spark: SparkSession, ranking_files: Sequence[str], out: str
) -> Report:
    """Load saved or compacted rankings from multiple runs into the table OUT/rankings."""
    lines = read_lines(spark, ranking_files)
    overwrite_output(saved.parse_ranking_entries(lines), f"{out}/rankings")
    return _write_quarantine(saved.get_malformed_rankings(lines), out)


def merge_bike_months(
    spark: SparkSession, ride_files: Sequence[str], out: str
) -> Report:
    """Merge monthly bike CSV files into OUT/merged, as part files that concatenate in name order into one CSV file."""
    merged = merge_csv_lines(read_lines(spark, ride_files))
    overwrite_output(
        merged.orderBy("merged_no").select("line_text"), f"{out}/merged", "text"
    )
    return {
        "files_merged": sum(map(len, list_files_by_month(spark, ride_files).values()))
    }


def geocode_taxi_trips(spark: SparkSession, data_dir: str, out: str) -> Report:
    """Geocode taxi pickups and dropoffs to block, borough and neighborhood in OUT/geocoded, partitioned by month."""
    geocoded = tag_trips(
        *read_tables(
            spark, data_dir, "taxi_trips", "blocks", "boroughs", "neighborhoods"
        )
    )
    overwrite_output(geocoded, f"{out}/geocoded", divided_by=["file_month"])
    return {"folder": f"{out}/geocoded"}


def _write_monthly_partitions(
    valid_df: DataFrame, rejected_df: DataFrame, out: str, months: list[str]
) -> Report:
    overwrite_month_partitions(valid_df, f"{out}/trips", months)
    overwrite_month_partitions(rejected_df, f"{out}/quarantine", months)
    quarantine_df = rejected_df.sparkSession.read.schema(rejected_df.schema).parquet(
        f"{out}/quarantine"
    )
    return {
        "months": sorted(months),
        "quarantined": quarantine_df.where(F.col("file_month").isin(months)).count(),
    }


def _write_quarantine(rejected_df: DataFrame, out: str) -> Report:
    overwrite_output(rejected_df, f"{out}/quarantine")
    return {
        "quarantined": rejected_df.sparkSession.read.parquet(
            f"{out}/quarantine"
        ).count()
    }
