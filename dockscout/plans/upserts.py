"""Incrementally upsert monthly batches into persisted tables.

Each table checkpoints which rows it has loaded in the same commit as the data. As a result, reloading a batch is
idempotent, a month can arrive in several parts, and an interrupted run resumes from the first missing batch. Every
merge here is independent of batch order, so a backfill can commit several batches at once. If ``landing`` is set to the
directory the rows were read from, an update reads only unprocessed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscout.functions.geodesy import is_valid_coordinate
from dockscout.operators.frames import materialize_lookup
from dockscout.operators.geocoding import CityLayers
from dockscout.operators.trips import (
    COORDINATE_COLUMNS,
    filter_by_metered_distance,
    rides_as_trips,
    unpivot_trip_ends,
)
from dockscout.plans.rankings import count_block_activity, load_city_layers
from dockscout.sinks.deliveries import (
    Progress,
    load_incrementally,
    make_aggregate_applier,
)
from dockscout.sinks.merged_table import MergedTable, month_sql
from dockscout.sources.tables import read_table, read_tables, get_table_path
from dockscout.storage import materialize, make_scratch_path

# The named queries rebuild their tables from scratch, so they can tolerate more lost work on failure than the jobs.
BACKFILL_MONTHS_PER_COMMIT = 8
# Records that match on these columns describe the same trip.
TRIP_DEDUP_KEY = (
    "pickup_datetime",
    "dropoff_datetime",
    "vendor_id",
    *COORDINATE_COLUMNS,
)


def update_trip_records(
    trips: DataFrame, folder: str, per_commit: int = 1, landing: str | None = None
) -> DataFrame:
    """Upsert each trip's latest record (highest ``trip_id``), along with its ``first_trip_id`` and ``n_versions``.

    The table is partitioned by pickup month, which a correction cannot change, and each batch writes only its own
    trips. Few trips have multiple records, so a first pass over key hashes finds the duplicate candidates and only
    those are compared in full.
    """
    table = MergedTable(
        trips.sparkSession, folder, month_sql("pickup_datetime"), key=TRIP_DEDUP_KEY
    )
    value_columns = [name for name in trips.columns if name not in TRIP_DEDUP_KEY]
    key_hash = F.xxhash64(*TRIP_DEDUP_KEY).alias("identity")
    pickup_day = F.expr("struct(date(pickup_datetime)) AS day")

    def upsert_batch(batch: DataFrame, progress: Progress) -> None:
        records = batch.selectExpr("*", "trip_id AS first_trip_id", "1L AS n_versions")
        batch_days = materialize_lookup(
            batch.select(
                F.to_date("pickup_datetime").alias("pickup_datetime")
            ).distinct()
        )
        existing = table.read(table.touched_parts(batch_days), records.schema).select(
            "*", key_hash, pickup_day
        )
        existing = existing.join(
            batch_days.select(pickup_day), "day", "left_semi"
        ).drop("day")
        incoming = records.select("*", key_hash)
        combined = existing.withColumn("is_new", F.lit(False)).unionByName(
            incoming.withColumn("is_new", F.lit(True))
        )
        duplicate_flags = combined.groupBy("identity").agg(
            F.expr("count(*) > 1 AND any(is_new) AS is_repeated")
        )
        duplicate_hashes = materialize_lookup(
            duplicate_flags.where("is_repeated").select("identity")
        )
        merged = (
            combined.join(duplicate_hashes, "identity", "left_semi")
            .distinct()
            .groupBy(*TRIP_DEDUP_KEY)
            .agg(
                F.max_by(F.struct(*value_columns), "trip_id").alias("latest"),
                F.min("first_trip_id").alias("first_trip_id"),
                F.sum("n_versions").alias("n_versions"),
            )
            .select("*", "latest.*")
        )
        unique_records = incoming.join(duplicate_hashes, "identity", "left_anti")
        table.upsert(
            unique_records.select(*records.columns).union(
                merged.select(*records.columns)
            ),
            progress,
        )

    return load_incrementally(
        table, trips, "trip_id", upsert_batch, per_commit, landing, copies_count=False
    )


def update_block_counts(
    trips: DataFrame,
    layers: CityLayers,
    folder: str,
    per_commit: int = 1,
    landing: str | None = None,
) -> DataFrame:
    """Update short-trip counts per pickup month and block. Late-arriving rows count toward their pickup month."""

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        short_trips = filter_by_metered_distance(batch).where(
            "pickup_datetime IS NOT NULL"
        )
        with_month = short_trips.selectExpr(
            "*",
            "trunc(pickup_datetime, 'month') AS trip_month",
            "file_month AS last_delivery",
        )
        counts = count_block_activity(
            with_month, layers, per=["trip_month", "last_delivery"]
        )
        return materialize(
            counts.withColumn("trip_month", F.expr(month_sql("trip_month"))).drop(
                "trip_ends"
            )
        )

    def merge_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("trip_month", "borough", "block_id").agg(
            F.sum("pickups").alias("pickups"),
            F.sum("dropoffs").alias("dropoffs"),
            F.max("last_delivery").alias("last_delivery"),
        )

    table = MergedTable(trips.sparkSession, folder, part_by="left(trip_month, 4)")
    return load_incrementally(
        table,
        trips,
        "trip_id",
        make_aggregate_applier(table, aggregate_batch, merge_counts),
        per_commit,
        landing,
    )


def update_station_registry(
    stations: DataFrame,
    rides: DataFrame,
    folder: str,
    per_commit: int = 1,
    landing: str | None = None,
) -> DataFrame:
    """Seed the registry from the station list, then upsert each station's name and location from its latest ride.

    Each row stores the ordering key (``sighting``) of its source ride, so late-arriving data never overwrites newer
    values.
    """
    site_columns = ("station_name", "latitude", "longitude")

    def extract_observations(batch: DataFrame) -> DataFrame:
        trip_ends = unpivot_trip_ends(
            rides_as_trips(batch),
            ["station_id", "datetime", *site_columns],
            keep=["ride_id"],
        )
        observations = trip_ends.dropna().where(
            is_valid_coordinate("longitude", "latitude")
        )
        ordering_key_expr = (
            "struct(datetime, ride_id, trip_end = 'dropoff' AS at_end) AS sighting"
        )
        return observations.selectExpr(
            "station_id", "false AS listed", ordering_key_expr, *site_columns
        )

    def merge_observations(observations: DataFrame) -> DataFrame:
        latest = F.max(F.struct("sighting", *site_columns)).alias("latest")
        merged = observations.groupBy("station_id").agg(
            F.max("listed").alias("listed"), latest
        )
        return merged.select("station_id", "listed", "latest.*")

    table = MergedTable(rides.sparkSession, folder)
    if table.progress is None:
        order_by = ", ".join(f"{name} NULLS LAST" for name in site_columns)
        ranked_stations = stations.selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY station_id ORDER BY {order_by}) AS place",
        )
        listed_stations = ranked_stations.where("place = 1").selectExpr(
            "station_id", "true AS listed", *site_columns
        )
        table.replace(
            extract_observations(rides.limit(0)).unionByName(
                listed_stations, allowMissingColumns=True
            ),
            progress={},
        )
    registry = load_incrementally(
        table,
        rides,
        "ride_id",
        make_aggregate_applier(table, extract_observations, merge_observations),
        per_commit,
        landing,
    )
    return registry.selectExpr(
        "station_id", *site_columns, "sighting.datetime AS last_seen", "listed"
    )


def upsert_taxi_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per taxi trip after merging duplicates and fare corrections from monthly batches.

    The job of the same name in ``jobs.incremental`` does this in a directory that persists across runs.
    """
    trips = read_table(spark, data_dir, "taxi_trips")
    folder = make_scratch_path(spark, "trip-records")
    records = update_trip_records(
        trips,
        folder,
        BACKFILL_MONTHS_PER_COMMIT,
        get_table_path(data_dir, "taxi_trips"),
    )
    return records.select(
        "trip_id",
        "first_trip_id",
        "n_versions",
        "file_month",
        "tip_amount",
        "total_amount",
    )


def monthly_block_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly short-trip counts per block incrementally, with late-arriving rows updating earlier months.

    The job of the same name in ``jobs.incremental`` does this in a directory that persists across runs.
    """
    trips = read_table(spark, data_dir, "taxi_trips")
    layers = load_city_layers(spark, data_dir)
    folder = make_scratch_path(spark, "block-counts")
    return update_block_counts(
        trips,
        layers,
        folder,
        BACKFILL_MONTHS_PER_COMMIT,
        get_table_path(data_dir, "taxi_trips"),
    )


def station_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station list updated with the latest names and locations from rides, including unlisted stations.

    The job of the same name in ``jobs.incremental`` does this in a directory that persists across runs.
    """
    stations, rides = read_tables(spark, data_dir, "stations", "bike_trips")
    folder = make_scratch_path(spark, "station-registry")
    return update_station_registry(
        stations,
        rides,
        folder,
        BACKFILL_MONTHS_PER_COMMIT,
        get_table_path(data_dir, "bike_trips"),
    )
