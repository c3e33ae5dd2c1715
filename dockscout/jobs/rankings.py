"""Jobs that compute rankings, flows and usage counts from taxi and bike CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from dockscout.functions.geodesy import WGS84_SRID
from dockscout.jobs import Report
from dockscout.jobs.layers import (
    read_blocks,
    read_boroughs,
    read_city_layers,
    read_neighborhoods,
)
from dockscout.operators.geocoding import CityLayers
from dockscout.operators.trips import TRIP_ENDS
from dockscout.plans import flows, rankings, stations
from dockscout.plans.candidates import attach_geometry
from dockscout.sinks.geojson import write_geojson
from dockscout.sinks.monthly import overwrite_month_partitions, list_month_partitions
from dockscout.sinks.outputs import overwrite_output
from dockscout.sinks.rankings import (
    compact_rankings,
    compact_line,
    escape_name,
    format_flat_lines,
    format_grouped_lines,
    write_rankings,
)
from dockscout.sources import bike, taxi
from dockscout.sources.lines import list_files_by_month, read_lines
from dockscout.storage import Folder, materialize


def busiest_blocks(
    spark: SparkSession,
    trip_files: Sequence[str],
    out: str,
    *,
    blocks: str,
    boroughs: str,
    top: int = 10,
    srid: int = WGS84_SRID,
) -> Report:
    """Rank each borough's blocks by short taxi trips: one line per borough in OUT/ranking, flattened in OUT/compact."""
    trips = taxi.read_taxi_trips(spark, trip_files)
    ranking = rankings.rank_busiest_blocks(
        trips, read_city_layers(spark, blocks, boroughs, srid), k=top
    )
    lines = materialize(
        format_grouped_lines(ranking, "borough", "block_rank", "block_id", "trip_ends")
    )
    write_rankings(lines, f"{out}/ranking", ["borough"])
    compact_rankings(spark, f"{out}/ranking", f"{out}/compact")
    return {"boroughs": lines.count()}


def monthly_ranking_files(
    spark: SparkSession,
    trip_files: Sequence[str],
    out: str,
    compact_out: str,
    *,
    blocks: str,
    boroughs: str,
    resume: bool = False,
    srid: int = WGS84_SRID,
) -> Report:
    """Write each month's ranking to its own text partition in OUT, and flatten each into one file in COMPACT_OUT.

    A month is complete once its compact file exists. With ``resume``, completed months are skipped.
    """
    if out.rstrip("/") == compact_out.rstrip("/"):
        raise ValueError("The saved and the compact rankings need different folders.")
    completed = list_month_partitions(Folder(spark, compact_out)) if resume else set()
    pending = {
        month: files
        for month, files in list_files_by_month(spark, trip_files).items()
        if month not in completed
    }
    if pending:
        trips = taxi.read_taxi_trips(
            spark, [file for files in pending.values() for file in files]
        )
        lines = rankings.format_monthly_rankings(
            trips, read_city_layers(spark, blocks, boroughs, srid)
        )
        overwrite_month_partitions(
            lines.select("file_month", "saved_line"), out, pending, "text"
        )

        saved_lines = (
            spark.read.schema("value string, file_month string")
            .text(out)
            .where(F.col("file_month").isin(*pending))
        )
        compact_lines = saved_lines.withColumn(
            "value", compact_line("value")
        ).repartition("file_month")
        overwrite_month_partitions(
            compact_lines.sortWithinPartitions("file_month", "value"),
            compact_out,
            pending,
            "text",
        )
    return {"months": sorted(pending)}


def busiest_blocks_by_end(
    spark: SparkSession,
    trip_files: Sequence[str],
    out: str,
    *,
    blocks: str,
    boroughs: str,
    top: int = 10,
    srid: int = WGS84_SRID,
) -> Report:
    """Rank each borough's blocks for pickups in OUT/pickup_ranking and for dropoffs in OUT/dropoff_ranking."""
    trips = taxi.read_taxi_trips(spark, trip_files)
    ranking = rankings.rank_blocks_by_trip_end(
        trips, read_city_layers(spark, blocks, boroughs, srid), top
    )
    lines = materialize(
        format_grouped_lines(
            ranking, "borough", "block_rank", "block_id", "trips", per=["trip_end"]
        )
    )
    for end in TRIP_ENDS:
        write_rankings(
            lines.where(F.col("trip_end") == end), f"{out}/{end}_ranking", ["borough"]
        )
    return {"rankings": lines.count()}


def end_hotspot_maps(
    spark: SparkSession,
    trip_files: Sequence[str],
    out: str,
    *,
    blocks: str,
    boroughs: str,
    srid: int = WGS84_SRID,
) -> Report:
    """Export the five main boroughs' top blocks to OUT/pickup_map and OUT/dropoff_map (GeoJSON) and OUT/pickup_hotspots."""
    block_layer = read_blocks(spark, blocks)
    layers = CityLayers.build(block_layer, read_boroughs(spark, boroughs), srid)
    hotspots = materialize(
        rankings.build_hotspot_features(taxi.read_taxi_trips(spark, trip_files), layers)
    )
    hotspots_by_end = {
        end: hotspots.where(F.col("trip_end") == end) for end in TRIP_ENDS
    }
    lines = format_flat_lines(hotspots_by_end["pickup"], "borough", "block_id", "trips")
    write_rankings(lines, f"{out}/pickup_hotspots", ["feature_id"])
    return {
        f"{end}_map": write_geojson(
            attach_geometry(features, block_layer), f"{out}/{end}_map"
        )
        for end, features in hotspots_by_end.items()
    }


def top_origins(
    spark: SparkSession,
    trip_files: Sequence[str],
    out: str,
    *,
    neighborhoods: str,
    top: int = 5,
    srid: int = WGS84_SRID,
) -> Report:
    """Write the top origins of taxi trips under two miles to OUT/origins, one line per destination."""
    trips = taxi.read_taxi_trips(spark, trip_files, taxi.POSITION_FIELDS)
    ranking = flows.rank_origins(
        trips, read_neighborhoods(spark, neighborhoods), top, srid
    )
    ranking = ranking.withColumns(
        {name: escape_name(name) for name in ("destination", "origin")}
    )
    lines = materialize(
        format_grouped_lines(ranking, "destination", "origin_rank", "origin", "trips")
    )
    write_rankings(lines, f"{out}/origins", ["destination"])
    return {"destinations": lines.count()}


def bike_neighborhood_flows(
    spark: SparkSession,
    ride_files: Sequence[str],
    out: str,
    *,
    neighborhoods: str,
    srid: int = WGS84_SRID,
) -> Report:
    """Count bike rides between neighborhoods and write the Parquet table OUT/flows."""
    rides = bike.read_bike_trips(spark, ride_files, bike.POSITION_FIELDS)
    counts = materialize(
        flows.bike_flows(rides, read_neighborhoods(spark, neighborhoods), srid)
    )
    overwrite_output(counts, f"{out}/flows")
    return {"flows": counts.count()}


def station_usage(
    spark: SparkSession, ride_files: Sequence[str], out: str, *, by_point: bool = False
) -> Report:
    """Count departures and arrivals per station key, write the Parquet table OUT/usage and report the totals."""
    key = stations.POINT_KEY if by_point else stations.LATITUDE_KEY
    usage = materialize(stations.count_usage_by_key(read_lines(spark, ride_files), key))
    overwrite_output(usage, f"{out}/usage")
    return stations.summarize_usage(usage).first().asDict()
