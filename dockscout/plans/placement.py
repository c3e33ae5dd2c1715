"""Per-trip enrichment: zones, projected coordinates and distances for downstream analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscout.operators.boxes import bbox_join
from dockscout.operators.edges import rings
from dockscout.operators.frames import materialize_lookup
from dockscout.operators.geocoding import (
    CityLayers,
    assign_block,
    block_index,
    borough_index,
    geocode_trips,
    join_within,
    geocode_and_filter_points,
    build_neighborhood_index,
)
from dockscout.operators.projection import as_points, project_layer, project_points
from dockscout.operators.snapping import find_nearest_ring
from dockscout.operators.trips import (
    TRIP_ENDS,
    filter_by_metered_distance,
    head_trips,
    is_metered_within,
    filter_non_null_coordinates,
    filter_valid_coordinates,
    select_trip_end,
    unpivot_trip_ends,
    straight_line_distance,
)
from dockscout.plans.rankings import load_city_layers
from dockscout.session import run_in_parallel
from dockscout.sources.tables import read_table, read_tables
from dockscout.sources.taxi import parse_complete_trips
from dockscout.storage import materialize

ZONE_TAG_COLUMNS = tuple(
    f"{end}_{layer}"
    for end in TRIP_ENDS
    for layer in ("block", "borough", "neighborhood")
)


def tag_trips(
    trips: DataFrame, blocks: DataFrame, boroughs: DataFrame, neighborhoods: DataFrame
) -> DataFrame:
    """Add the ``ZONE_TAG_COLUMNS`` to every trip. Each is null if the trip end is outside all zones of that layer."""
    indexes = run_in_parallel(
        trips.sparkSession,
        lambda: block_index(blocks),
        lambda: borough_index(boroughs),
        lambda: build_neighborhood_index(neighborhoods),
    )
    return geocode_trips(trips, indexes).withColumnsRenamed(
        {f"{end}_block_id": f"{end}_block" for end in TRIP_ENDS}
    )


def preview_pickups(
    lines: DataFrame, layers: CityLayers, n_lines: int = 1000
) -> DataFrame:
    """Return the geocoded pickups of trips up to two miles in the first ``n_lines`` lines.

    Headers and malformed lines count toward the limit.
    """
    trips = filter_by_metered_distance(
        parse_complete_trips(head_trips(lines, n_lines, ["file_name", "line_no"])),
        2.0,
        positive=False,
    )
    pickups = select_trip_end(trips, "pickup", keep=["file_name", "line_no"])
    return geocode_and_filter_points(pickups, layers).select(
        "file_name", "line_no", "block_id", "borough"
    )


def with_distances(trips: DataFrame) -> DataFrame:
    """Add straight-line distance, detour ratio and three short-trip flags, dropping trips with null coordinates."""
    trips_with_distance = filter_non_null_coordinates(trips).withColumn(
        "straight_miles", straight_line_distance()
    )
    return trips_with_distance.withColumns(
        {
            "detour": F.try_divide("trip_distance", "straight_miles"),
            "metered_one": is_metered_within(1.0).eqNullSafe(True),
            "metered_two": is_metered_within(2.0, positive=False).eqNullSafe(True),
            "straight_two": F.col("straight_miles") < 2,
        }
    )


def snap_pickups(
    trips: DataFrame, blocks: DataFrame, max_feet: float = 500.0
) -> DataFrame:
    """Return the valid pickups outside all blocks, each with the nearest block within ``max_feet``, if any."""
    pickups = select_trip_end(
        filter_valid_coordinates(trips, ["pickup"]), "pickup", keep=["trip_id"]
    )
    unmatched_pickups = assign_block(pickups, blocks).where("block_id IS NULL")
    unmatched_points = materialize(
        project_points(as_points(unmatched_pickups, "longitude", "latitude")).select(
            "trip_id", "x", "y"
        )
    )
    outer_rings = rings(project_layer(blocks), ["objectid"]).where("ring_no = 0")
    nearest_blocks = materialize_lookup(
        find_nearest_ring(unmatched_points, outer_rings, "objectid", max_feet, tie=1e-6)
    )
    return unmatched_points.join(nearest_blocks, ["x", "y"], "left").selectExpr(
        "trip_id", "objectid AS block_id", "int(floor(distance + 0.5d)) AS distance_ft"
    )


def geocode_taxi_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the pickup and dropoff of every taxi trip with block, borough and neighborhood.

    The job of the same name in ``jobs.loading`` writes the result out.
    """
    tables = read_tables(
        spark, data_dir, "taxi_trips", "blocks", "boroughs", "neighborhoods"
    )
    return tag_trips(*tables).select("trip_id", *ZONE_TAG_COLUMNS)


def geocode_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode the short-trip pickups in the first 1,000 taxi lines, as a smoke test before a full job."""
    return preview_pickups(
        read_table(spark, data_dir, "taxi_lines"), load_city_layers(spark, data_dir)
    )


def pickup_box_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each pickup to every block whose bounding box contains it."""
    trips, blocks = read_tables(spark, data_dir, "taxi_trips", "blocks")
    candidates = bbox_join(
        trips, "pickup_longitude", "pickup_latitude", blocks, ["objectid"]
    )
    return candidates.selectExpr("trip_id", "objectid AS block_id")


def pickups_within_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each pickup to every neighborhood zone that contains it, keeping unmatched pickups."""
    trips, neighborhoods = read_tables(spark, data_dir, "taxi_trips", "neighborhoods")
    pickups = select_trip_end(trips, "pickup", keep=["trip_id"])
    return join_within(pickups, neighborhoods, ["neighborhood", "borough"]).drop(
        "longitude", "latitude"
    )


def project_trip_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the pickup and dropoff of every taxi trip to state-plane feet."""
    trip_ends = unpivot_trip_ends(
        read_table(spark, data_dir, "taxi_trips"), keep=["trip_id"]
    )
    projected = project_points(as_points(trip_ends, "longitude", "latitude"))
    return projected.selectExpr("trip_id", "trip_end", "x AS x_ft", "y AS y_ft", "srid")


def trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each taxi trip's straight-line distance and detour ratio, with a flag per short-trip definition."""
    distances = with_distances(read_table(spark, data_dir, "taxi_trips"))
    return distances.select(
        "trip_id",
        "straight_miles",
        "detour",
        "metered_one",
        "metered_two",
        "straight_two",
    )


def snap_unplaced_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap pickups that fall just outside all blocks (e.g. in the water) to the nearest block."""
    return snap_pickups(*read_tables(spark, data_dir, "taxi_trips", "blocks"))
