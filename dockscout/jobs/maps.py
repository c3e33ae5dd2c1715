"""Jobs that export block maps, or the list of served blocks to exclude from those maps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from dockscout.functions.geodesy import WGS84_SRID
from dockscout.jobs import Report
from dockscout.jobs.layers import read_blocks, read_boroughs
from dockscout.plans import candidates, demand
from dockscout.sinks.geojson import with_properties, write_feature_lines, write_geojson
from dockscout.sinks.outputs import overwrite_output
from dockscout.sources.bike import read_station_lines, read_stations
from dockscout.sources.saved import read_block_ids, read_rankings
from dockscout.sources.tables import read_table
from dockscout.sources.taxi import read_taxi_trips
from dockscout.storage import materialize


def candidate_sites(
    spark: SparkSession,
    trip_files: Sequence[str],
    out: str,
    *,
    stations: str,
    blocks: str,
    outlines: str,
    boroughs: str,
    mode: str = "bag",
    srid: int = WGS84_SRID,
    periods: Sequence[str] = candidates.YEARLY_PERIODS,
    layout: str = "document",
) -> Report:
    """Find blocks that need a station, using monthly or yearly taxi CSVs and the station list; write OUT/candidates."""
    features = candidates.find_candidate_sites(
        read_taxi_trips(spark, trip_files, yearly_too=True),
        read_stations(spark, stations),
        read_blocks(spark, blocks),
        read_blocks(spark, outlines),
        read_boroughs(spark, boroughs),
        mode,
        srid,
        periods,
    )
    return {
        "candidates": features.count(),
        "files": write_geojson(features, f"{out}/candidates", layout),
    }


def candidate_map_from_saved(
    spark: SparkSession,
    ranking_files: Sequence[str],
    out: str,
    *,
    served: Sequence[str],
    outlines: str,
    layout: str = "parts",
) -> Report:
    """Combine saved rankings, exclude served blocks and write the rest as GeoJSON to OUT/candidates."""
    remaining = candidates.exclude_served_from_saved(
        read_rankings(spark, ranking_files), read_block_ids(spark, served)
    )
    features = candidates.build_map_features(
        remaining, read_blocks(spark, outlines), candidates.SAVED_RANKING_ORDER
    )
    return {
        "entries_left": remaining.count(),
        "files": write_geojson(features, f"{out}/candidates", layout),
    }


def load_stations(spark: SparkSession, stations: str, out: str) -> Report:
    """Load the station list from its CSV file into the typed table OUT/station_list."""
    stations_df = read_station_lines(spark, stations)
    overwrite_output(stations_df, f"{out}/station_list")
    return {"stations": stations_df.count()}


def station_blocks(
    spark: SparkSession, stations: str, out: str, *, outlines: str
) -> Report:
    """Match stations from a CSV file to blocks; write them with outlines to OUT/stations and block IDs to OUT/served."""
    station_outlines = materialize(
        candidates.station_outlines(
            read_stations(spark, stations), read_blocks(spark, outlines)
        )
    )
    overwrite_output(station_outlines, f"{out}/stations")
    served_block_ids = station_outlines.where("outline IS NOT NULL").selectExpr(
        "string(block_id)"
    )
    overwrite_output(served_block_ids, f"{out}/served", "text")
    return {"stations": station_outlines.count(), "placed": served_block_ids.count()}


def unserved_candidates(spark: SparkSession, data_dir: str, out: str) -> Report:
    """Write one GeoJSON feature per busy block without a station, with its ranking statistics, to OUT/unserved."""
    blocks = candidates.unserved_candidates(spark, data_dir)
    features = candidates.build_map_features(
        blocks, read_table(spark, data_dir, "block_outlines"), ["best_rank", "block_id"]
    )
    features_with_stats = with_properties(
        features, ["times_ranked", "best_rank", "trip_ends"]
    )
    return {
        "candidates": features.count(),
        "files": write_geojson(features_with_stats, f"{out}/unserved"),
    }


def block_activity_map(spark: SparkSession, data_dir: str, out: str) -> Report:
    """Export all blocks with their taxi, bike and station counts, one feature per line, in OUT/activity.geojsonl."""
    counts = demand.block_activity_map(spark, data_dir).drop("geoid")
    features = candidates.attach_geometry(counts, read_table(spark, data_dir, "blocks"))
    write_feature_lines(
        with_properties(features, counts.columns),
        "block_id",
        f"{out}/activity.geojsonl",
    )
    return {"folder": f"{out}/activity.geojsonl"}
