"""Cluster stations into usage types, such as residential, office or leisure, by hourly departure profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscout.operators.kmeans import (
    assign_clusters,
    fit_initial_centers,
    refine_centers,
)
from dockscout.operators.ordering import top_k_overall
from dockscout.sources.tables import read_table
from dockscout.storage import materialize

_TOLERANCE = 1e-12


def cluster_station_profiles(
    rides: DataFrame, k: int = 4, min_departures: int = 10
) -> DataFrame:
    """Run k-means on each station's 24 hourly departure shares. Clusters are numbered by their minimum station ID."""
    hourly_shares_sql = "transform(sequence(0, 23), hour -> coalesce(by_hour[hour], 0) / departures) AS features"
    profiles = materialize(
        rides.where("start_station_id IS NOT NULL AND start_time IS NOT NULL")
        .groupBy(
            F.col("start_station_id").alias("station_id"),
            F.hour("start_time").alias("hour"),
        )
        .agg(F.count("*").alias("n"))
        .groupBy("station_id")
        .agg(
            F.sum("n").alias("departures"),
            F.expr("map_from_entries(collect_list(struct(hour, n))) AS by_hour"),
        )
        .where(F.col("departures") >= min_departures)
        .selectExpr("station_id", "departures", hourly_shares_sql, "1L AS weight")
    )
    clusters = refine_centers(
        profiles, fit_initial_centers(profiles, k, _TOLERANCE), k, _TOLERANCE
    )
    assignments = assign_clusters(profiles, [cluster.center for cluster in clusters])
    min_station_ids = assignments.groupBy("cluster").agg(
        F.min("station_id").alias("lowest")
    )
    return assignments.join(
        top_k_overall(min_station_ids, ["lowest"], k, "cluster_no"), "cluster"
    ).selectExpr(
        "station_id",
        "departures",
        "int(array_position(features, array_max(features))) - 1 AS peak_hour",
        "cluster_no",
        "sqrt(squared_distance) AS center_distance",
    )


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by hourly departure profile."""
    return cluster_station_profiles(read_table(spark, data_dir, "bike_trips"))
