"""Origin-destination trip flows between neighborhoods and between blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscout.functions.census import COUNTY_FIPS_SQL
from dockscout.functions.geodesy import WGS84_SRID
from dockscout.operators.communities import find_communities
from dockscout.operators.frames import materialize_lookup
from dockscout.operators.geocoding import (
    block_index,
    geocode_and_filter_trips,
    build_neighborhood_index,
    station_block_ids,
)
from dockscout.operators.ordering import exact_medians, top_k_overall, top_k_per_group
from dockscout.operators.trips import (
    FEEDS,
    union_feeds,
    elapsed_seconds,
    feed_counts,
    filter_by_metered_distance,
    filter_by_straight_line_distance,
    filter_to_common_months,
    rides_as_trips,
)
from dockscout.operators.zone_index import ZoneIndex
from dockscout.sources import bike, taxi
from dockscout.sources.tables import read_tables


def assign_origin_destination(
    trips: DataFrame, neighborhoods: DataFrame, srid: int = WGS84_SRID
) -> DataFrame:
    """Add ``origin`` and ``destination`` neighborhoods, dropping trips that lack either.

    Zones with the same name are treated as one neighborhood.
    """
    geocoded = geocode_and_filter_trips(
        trips, [build_neighborhood_index(neighborhoods, srid)]
    )
    return geocoded.withColumnsRenamed(
        {"pickup_neighborhood": "origin", "dropoff_neighborhood": "destination"}
    )


def flow_counts(
    trips: DataFrame, neighborhoods: DataFrame, srid: int = WGS84_SRID
) -> DataFrame:
    """Count trips per destination and origin, including trips within a single neighborhood."""
    geocoded = assign_origin_destination(trips, neighborhoods, srid)
    return geocoded.groupBy("destination", "origin").agg(F.count("*").alias("trips"))


def rank_origins(
    trips: DataFrame, neighborhoods: DataFrame, k: int = 5, srid: int = WGS84_SRID
) -> DataFrame:
    """Return the top ``k`` origins per destination by number of trips under two straight-line miles."""
    flows = flow_counts(filter_by_straight_line_distance(trips), neighborhoods, srid)
    ranked = top_k_per_group(
        flows, ["destination"], "origin", "trips", k, "origin_rank"
    )
    return ranked.select("destination", "origin_rank", "origin", "trips")


def bike_flows(
    rides: DataFrame, neighborhoods: DataFrame, srid: int = WGS84_SRID
) -> DataFrame:
    """Count bike rides per destination and origin, regardless of distance."""
    return flow_counts(rides_as_trips(rides), neighborhoods, srid).withColumnRenamed(
        "trips", "rides"
    )


def mode_share(
    trips: DataFrame, rides: DataFrame, neighborhoods: DataFrame
) -> DataFrame:
    """Count trips under two straight-line miles per flow and mode, for the months that both feeds cover."""
    short_trips = filter_by_straight_line_distance(
        union_feeds(*filter_to_common_months(trips, rides))
    )
    return (
        assign_origin_destination(short_trips, neighborhoods)
        .groupBy("origin", "destination")
        .agg(*feed_counts("taxi_count", "bike_count"))
        .selectExpr("*", "bike_count / (taxi_count + bike_count) AS bike_share")
    )


def median_travel_times(
    trips: DataFrame, rides: DataFrame, neighborhoods: DataFrame, min_rows: int = 3
) -> DataFrame:
    """Compute exact median taxi and bike travel times, in seconds, between different neighborhoods.

    Only flows with at least ``min_rows`` trips of each mode are returned.
    """
    all_trips = union_feeds(
        trips.withColumn("seconds", elapsed_seconds()),
        rides.withColumnRenamed("trip_duration", "seconds"),
        ["seconds"],
    )
    geocoded = assign_origin_destination(
        all_trips.where("seconds > 0"), neighborhoods
    ).where("origin != destination")
    medians = exact_medians(
        geocoded, ["origin", "destination", "feed"], "seconds"
    ).where(F.col("n") >= min_rows)
    metrics = {"count": "n", "median": "(lower_median + upper_median) / 2"}
    pivot_exprs = (
        F.expr(f"max({value}) FILTER (WHERE feed = '{feed}') AS {feed}_{name}")
        for name, value in metrics.items()
        for feed in FEEDS
    )
    pivoted = medians.groupBy("origin", "destination").agg(*pivot_exprs).dropna()
    return pivoted.selectExpr("*", "bike_median < taxi_median AS bike_faster")


def aggregate_corridors(trips: DataFrame, blocks: ZoneIndex) -> DataFrame:
    """Count short trips per unordered pair of distinct blocks, in total and by direction."""
    inter_block_trips = geocode_and_filter_trips(
        filter_by_metered_distance(trips), [blocks]
    ).where("pickup_block_id != dropoff_block_id")
    return inter_block_trips.groupBy(
        F.least("pickup_block_id", "dropoff_block_id").alias("block_a"),
        F.greatest("pickup_block_id", "dropoff_block_id").alias("block_b"),
    ).agg(
        F.expr("count_if(pickup_block_id < dropoff_block_id) AS a_to_b"),
        F.expr("count_if(pickup_block_id > dropoff_block_id) AS b_to_a"),
        F.count("*").alias("trips"),
    )


def rank_corridors(
    trips: DataFrame, stations: DataFrame, blocks: DataFrame, k: int = 100
) -> DataFrame:
    """Return the ``k`` busiest corridors in which at least one block has no station."""
    index = block_index(blocks)
    served_blocks = materialize_lookup(
        station_block_ids(stations, index).distinct().withColumn("served", F.lit(1))
    )
    corridors = aggregate_corridors(trips, index)
    underserved = (
        corridors.join(served_blocks.toDF("block_a", "a_served"), "block_a", "left")
        .join(served_blocks.toDF("block_b", "b_served"), "block_b", "left")
        .selectExpr(
            *corridors.columns,
            "coalesce(a_served, 0) + coalesce(b_served, 0) AS served_blocks",
        )
        .where("served_blocks < 2")
    )
    ranked = top_k_overall(
        underserved, [F.desc("trips"), "block_a", "block_b"], k, "corridor_rank"
    )
    return ranked.select("corridor_rank", *underserved.columns)


def find_block_communities(trips: DataFrame, blocks: DataFrame) -> DataFrame:
    """Detect block communities in the short-trip graph. The result is at least as good as grouping by county."""
    corridors = aggregate_corridors(trips, block_index(blocks))
    edges = corridors.selectExpr(
        "block_a AS source", "block_b AS target", "trips AS weight"
    )
    county_baseline = blocks.selectExpr(
        "objectid AS node", f"xxhash64({COUNTY_FIPS_SQL}) AS community"
    )
    communities = find_communities(edges, at_least_as_good_as=county_baseline)
    return communities.selectExpr(
        "node AS block_id", "degree AS trips", "community AS community_id"
    )


def top_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each neighborhood's top five origins by number of taxi trips under two straight-line miles.

    The job of the same name in ``jobs.rankings`` runs this from raw files and writes its output.
    """
    lines, neighborhoods = read_tables(spark, data_dir, "taxi_lines", "neighborhoods")
    return rank_origins(
        taxi.parse_complete_trips(lines, taxi.POSITION_FIELDS), neighborhoods
    )


def bike_neighborhood_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bike rides between neighborhoods directly from the raw CSV lines.

    The job of the same name in ``jobs.rankings`` runs this from raw files and writes its output.
    """
    lines, neighborhoods = read_tables(spark, data_dir, "bike_lines", "neighborhoods")
    return bike_flows(bike.parse_rides(lines, bike.POSITION_FIELDS), neighborhoods)


def taxi_bike_mode_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the neighborhood origin-destination matrix of short trips, with the bike mode share of each flow."""
    return mode_share(
        *read_tables(spark, data_dir, "taxi_trips", "bike_trips", "neighborhoods")
    )


def taxi_bike_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare median taxi and bike travel times between neighborhoods, flagging flows where bikes are faster."""
    return median_travel_times(
        *read_tables(spark, data_dir, "taxi_trips", "bike_trips", "neighborhoods")
    )


def top_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 busiest short-trip corridors in which at least one block has no station."""
    return rank_corridors(
        *read_tables(spark, data_dir, "taxi_trips", "stations", "blocks")
    )


def flow_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate bike service areas: communities of blocks whose short trips are mostly internal."""
    return find_block_communities(*read_tables(spark, data_dir, "taxi_trips", "blocks"))
