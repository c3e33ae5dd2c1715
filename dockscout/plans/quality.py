"""Data quality reports on invalid input records and inconsistencies between zone layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscout.operators.frames import with_columns_evaluated_once
from dockscout.operators.geocoding import (
    CityLayers,
    block_index,
    borough_index,
    geocode_trips,
)
from dockscout.operators.trips import (
    COORDINATE_COLUMNS,
    TRIP_ENDS,
    is_metered_within,
    unpivot_trip_ends,
)
from dockscout.plans.rankings import load_city_layers
from dockscout.session import run_in_parallel
from dockscout.sources.tables import read_table, read_tables
from dockscout.sources.taxi import REJECTED_CLASSES, classify_lines

# SQL predicates that detect trip quality issues, keyed by the report column that counts them.
TRIP_FAULTS = {
    "missing_position": " OR ".join(f"{name} IS NULL" for name in COORDINATE_COLUMNS),
    "zero_position": " OR ".join(
        f"({end}_longitude = 0 AND {end}_latitude = 0)" for end in TRIP_ENDS
    ),
    "out_of_range": " OR ".join(
        f"abs({end}_longitude) > 180 OR abs({end}_latitude) >= 90" for end in TRIP_ENDS
    ),
    "bad_distance": "coalesce(trip_distance <= 0, true)",
    "bad_times": "coalesce(dropoff_datetime <= pickup_datetime, true)",
    "late_rows": "date(pickup_datetime) < try_cast(file_month AS date)",
}


def audit_taxi_lines(lines: DataFrame, layers: CityLayers) -> DataFrame:
    """Count, per file, the lines that the main ranking keeps and the lines it drops at each step."""
    line_class = F.col("line_class")
    line_status = (
        F.when(line_class.isin(*REJECTED_CLASSES), "malformed")
        .when(line_class == "incomplete", "missing")
        .when(line_class != "complete", line_class)
        .when(is_metered_within(), "short")
        .otherwise("not_short")
    )
    classified_lines = with_columns_evaluated_once(
        classify_lines(lines), fate=line_status
    ).selectExpr(
        "file_name",
        "fate",
        *(f"if(fate = 'short', {name}, NULL) AS {name}" for name in COORDINATE_COLUMNS),
    )
    is_geocoded = " AND ".join(
        f"{end}_{zone} IS NOT NULL"
        for end in TRIP_ENDS
        for zone in ("block_id", "borough")
    )
    early_drop_reasons = ("header", "blank", "malformed", "missing", "not_short")
    return (
        geocode_trips(classified_lines, layers)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            *(
                F.expr(f"count_if(fate = '{reason}') AS n_{reason}")
                for reason in early_drop_reasons
            ),
            F.expr(f"count_if(fate = 'short' AND NOT ({is_geocoded})) AS n_unplaced"),
            F.expr(f"count_if({is_geocoded}) AS n_kept"),
        )
    )


def count_quality_issues(trips: DataFrame) -> DataFrame:
    """Count total rows, duplicates and rows matching each of the ``TRIP_FAULTS``, per file month and vendor."""
    return trips.groupBy("file_month", "vendor_id").agg(
        F.count("*").alias("n_rows"),
        F.expr("count(*) - count(DISTINCT trip_id) AS repeated_rows"),
        *(
            F.expr(f"count_if({predicate}) AS {name}")
            for name, predicate in TRIP_FAULTS.items()
        ),
    )


def compare_boroughs(
    trips: DataFrame, boroughs: DataFrame, neighborhoods: DataFrame
) -> DataFrame:
    """Count trip ends by their borough in the borough layer and their neighborhood's ``borough`` attribute."""
    borough_layer_index, neighborhood_layer_index = run_in_parallel(
        trips.sparkSession,
        lambda: borough_index(boroughs),
        lambda: borough_index(neighborhoods, "borough"),
    )
    trip_ends = borough_layer_index.place(
        unpivot_trip_ends(trips).dropna(), "longitude", "latitude"
    )
    return (
        neighborhood_layer_index.place(
            trip_ends, "longitude", "latitude", prefix="stated_"
        )
        .groupBy(F.col("borough").alias("boroname"), "stated_borough")
        .agg(F.count("*").alias("trip_ends"))
        .selectExpr("*", "coalesce(boroname = stated_borough, false) AS agree")
    )


def compare_block_layers(
    trips: DataFrame, simplified_blocks: DataFrame, full_blocks: DataFrame
) -> DataFrame:
    """For each block in either layer, count the trip ends each layer assigns to it and compute their Jaccard index."""
    indexes = run_in_parallel(
        trips.sparkSession,
        lambda: block_index(simplified_blocks),
        lambda: block_index(full_blocks),
    )
    trip_ends = unpivot_trip_ends(trips)
    for index, prefix in zip(indexes, ("light_", "full_")):
        trip_ends = index.place(trip_ends, "longitude", "latitude", prefix)
    unpivot_expr = """
        stack(2, light_block_id, count, 0L, if(light_block_id = full_block_id, count, 0L),
                 full_block_id, 0L, count, 0L) AS (block_id, light_ends, full_ends, shared_ends)"""
    block_counts = (
        trip_ends.groupBy("light_block_id", "full_block_id")
        .count()
        .selectExpr(unpivot_expr)
        .dropna()
    )
    zero_counts = (
        simplified_blocks.select("objectid")
        .union(full_blocks.select("objectid"))
        .selectExpr("objectid", "0L", "0L", "0L")
    )
    return (
        block_counts.union(zero_counts)
        .groupBy("block_id")
        .agg(*(F.sum(name).alias(name) for name in block_counts.columns[1:]))
        .selectExpr(
            "*",
            "try_divide(shared_ends, light_ends + full_ends - shared_ends) AS agreement",
        )
    )


def taxi_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each taxi file's line count: the lines the main ranking uses, and the dropped lines by reason."""
    return audit_taxi_lines(
        read_table(spark, data_dir, "taxi_lines"), load_city_layers(spark, data_dir)
    )


def taxi_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, invalid coordinates, distances and timestamps, and late-arriving rows per vendor and month."""
    return count_quality_issues(read_table(spark, data_dir, "taxi_trips"))


def borough_layer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the borough and neighborhood layers assign a trip end to different boroughs."""
    return compare_boroughs(
        *read_tables(spark, data_dir, "taxi_trips", "boroughs", "neighborhoods")
    )


def light_layer_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per block, how many trip ends are reassigned when simplified outlines replace full-resolution ones."""
    return compare_block_layers(
        *read_tables(spark, data_dir, "taxi_trips", "blocks", "block_outlines")
    )
