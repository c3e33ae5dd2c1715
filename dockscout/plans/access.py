"""Accessibility analyses: how well existing bike stations cover the city and its taxi demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscout.functions import shapes
from dockscout.functions.geodesy import is_valid_coordinate
from dockscout.functions.grid import Grid
from dockscout.operators.boxes import (
    BBOX_COLUMNS,
    build_grid_for_boxes,
    join_overlapping_boxes,
    with_segment_bbox,
    with_zone_bounds,
)
from dockscout.operators.dissolve import union_edges
from dockscout.operators.edges import boundary_edges, neighbor_links
from dockscout.operators.geocoding import block_index, station_block_ids
from dockscout.operators.graphs import shortest_paths
from dockscout.operators.overlay import overlap_area_from_edges
from dockscout.operators.projection import as_points, project_layer, project_points
from dockscout.operators.proximity import (
    NearestSiteIndex,
    SiteRadiusIndex,
    station_sites,
)
from dockscout.operators.trips import (
    TRIP_ENDS,
    filter_by_metered_distance,
    filter_valid_coordinates,
    select_trip_end,
    unpivot_trip_ends,
)
from dockscout.sources.tables import read_tables
from dockscout.storage import materialize

WALKING_MILES = 0.25
FEET_PER_MILE = 5280
_BUFFER_SEGMENTS = 96


def with_nearest_station(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the nearest station and its distance in ``miles`` for each valid pickup, with no distance limit."""
    pickups = select_trip_end(
        filter_valid_coordinates(trips, ["pickup"]), "pickup", keep=["trip_id"]
    )
    station_index = NearestSiteIndex.for_points(station_sites(stations), pickups)
    return station_index.nearest(pickups).selectExpr(
        "trip_id", "site_id AS station_id", "miles"
    )


def count_replaceable_trips(
    trips: DataFrame, stations: DataFrame, radius_miles: float = WALKING_MILES
) -> DataFrame:
    """Count, per ``file_month``, the short trips whose ends have different nearest stations within walking distance."""
    station_index = NearestSiteIndex.within(station_sites(stations), radius_miles)
    short_trips = filter_valid_coordinates(filter_by_metered_distance(trips))
    for end in TRIP_ENDS:
        short_trips = station_index.nearest(short_trips, prefix=f"{end}_")
    is_bikeable = "pickup_site_id != dropoff_site_id"
    counts = short_trips.groupBy("file_month").agg(
        F.count("*").alias("short_trips"),
        *(F.count(f"{end}_site_id").alias(f"near_{end}") for end in TRIP_ENDS),
        F.expr(f"count_if({is_bikeable}) AS bikeable"),
        F.expr(f"sum(if({is_bikeable}, trip_distance, 0)) AS bikeable_miles"),
    )
    return counts.selectExpr("*", "bikeable / short_trips AS bikeable_share")


def catchment_demand(
    trips: DataFrame, stations: DataFrame, radius_miles: float = WALKING_MILES
) -> DataFrame:
    """Count, per station, the short-trip ends within walking distance and those that no other station covers."""
    sites = station_sites(stations).selectExpr(
        "*", "count(*) OVER (PARTITION BY site_id) > 1 AS is_listed_twice"
    )
    radius_index = SiteRadiusIndex.build(sites, radius_miles)
    trip_ends = unpivot_trip_ends(filter_by_metered_distance(trips)).where(
        is_valid_coordinate("longitude", "latitude")
    )
    # Deduplicate stations listed at several locations: count a trip end only at the first location in range.
    is_earlier_location = "site.is_listed_twice AND (site.site_lon, site.site_lat) < (point.site_lon, point.site_lat)"
    pairs = radius_index.without(
        radius_index.pairs(trip_ends),
        f"site.site_id = point.site_id AND {is_earlier_location}",
    )
    # Emit each pair twice: one row is always counted, and the is_claim row is dropped if another station is in range.
    flagged_pairs = pairs.withColumn("is_claim", F.explode(F.lit([False, True])))
    counts = (
        radius_index.without(
            flagged_pairs, "point.is_claim AND site.site_id != point.site_id"
        )
        .groupBy("site_id")
        .agg(
            *(
                F.expr(f"count_if(NOT is_claim AND trip_end = '{end}') AS {end}s")
                for end in TRIP_ENDS
            ),
            F.count_if("is_claim").alias("sole_ends"),
        )
    )
    return (
        sites.select("site_id")
        .distinct()
        .join(counts, "site_id", "left")
        .fillna(0, ["pickups", "dropoffs", "sole_ends"])
        .withColumnRenamed("site_id", "station_id")
    )


def compute_coverage_shares(
    zones: DataFrame, stations: DataFrame, radius_miles: float = WALKING_MILES
) -> DataFrame:
    """Compute each zone's ``area_sqft`` and the ``covered_share`` of it within walking distance of any station.

    Station buffers are dissolved per zone before being intersected with it, so overlapping areas count only once.
    """
    radius_feet = radius_miles * FEET_PER_MILE
    projected = materialize(
        with_zone_bounds(project_layer(zones)).withColumn(
            "area_sqft", shapes.area("coordinates")
        )
    )
    centers = (
        project_points(as_points(stations, "longitude", "latitude"))
        .select("x", "y")
        .dropna()
        .distinct()
    )
    buffer_boxes = with_segment_bbox(centers, ("x", "y"), ("x", "y"), radius_feet)
    grid = Grid.near(
        max(build_grid_for_boxes(projected, boxes_per_side=1).side, radius_feet)
    )
    buffers = join_overlapping_boxes(
        projected.select("zone_pos", *BBOX_COLUMNS), buffer_boxes, grid
    ).select(
        "a.zone_pos",
        shapes.approximate_circle("b.x", "b.y", radius_feet, _BUFFER_SEGMENTS).alias(
            "coordinates"
        ),
    )
    zone_edges = boundary_edges(
        projected.withColumnRenamed("min_y", "base"), ["zone_pos", "base"]
    )
    covered = overlap_area_from_edges(
        zone_edges,
        union_edges(buffers, "zone_pos"),
        "zone_pos",
        ["zone_pos"],
        Grid.near(radius_feet / 4),
    )
    return projected.join(covered, "zone_pos", "left").selectExpr(
        *zones.drop("coordinates").columns,
        "area_sqft",
        "least(1d, round(coalesce(overlap_area / area_sqft, 0), 9)) AS covered_share",
    )


def compute_opening_effect(
    rides: DataFrame,
    trips: DataFrame,
    window_days: int = 90,
    radius_miles: float = WALKING_MILES,
) -> DataFrame:
    """Count short taxi pickups near each station in the ``window_days`` before and after it opened.

    A station's first ride sets its opening date and location. The opening date is part of the "after" window.
    """
    openings = materialize(
        rides.where("start_station_id IS NOT NULL AND start_time IS NOT NULL")
        .where(is_valid_coordinate("start_longitude", "start_latitude"))
        .groupBy("start_station_id")
        .agg(
            F.expr(
                "min(struct(start_time, ride_id, start_longitude, start_latitude)) AS first"
            )
        )
        .selectExpr(
            "start_station_id AS site_id",
            "first.start_longitude AS site_lon",
            "first.start_latitude AS site_lat",
            "date(first.start_time) AS opened_on",
        )
    )
    short_trips = filter_valid_coordinates(
        filter_by_metered_distance(trips), ["pickup"]
    )
    pickups = select_trip_end(
        short_trips, "pickup", keep=["date(pickup_datetime) AS day"]
    )
    in_window = f"datediff(day, opened_on) BETWEEN -{window_days} AND {window_days - 1}"
    counts = (
        SiteRadiusIndex.build(openings, radius_miles)
        .pairs(pickups, in_window)
        .groupBy("site_id")
        .agg(
            F.expr("count_if(day < opened_on) AS before"),
            F.expr("count_if(day >= opened_on) AS after"),
        )
    )
    return openings.join(counts, "site_id", "left").selectExpr(
        "site_id AS station_id",
        "opened_on",
        "coalesce(before, 0) AS pickups_before",
        "coalesce(after, 0) AS pickups_after",
        "try_divide(after, before) AS after_ratio",
    )


def hops_to_served_blocks(blocks: DataFrame, stations: DataFrame) -> DataFrame:
    """Find each block's nearest block with a station, by hops in the adjacency graph. Ties go to the lowest id."""
    adjacency = neighbor_links(blocks, "objectid").withColumn("cost", F.lit(1))
    paths = shortest_paths(
        adjacency, station_block_ids(stations, block_index(blocks)).toDF("node")
    )
    block_paths = blocks.selectExpr("objectid AS node").join(paths, "node", "left")
    return block_paths.selectExpr(
        "node AS block_id", "int(steps) AS hops", "origin AS served_block_id"
    )


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest bike station to every taxi pickup."""
    return with_nearest_station(*read_tables(spark, data_dir, "taxi_trips", "stations"))


def bikeable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly short taxi trips and miles that the existing stations could replace."""
    return count_replaceable_trips(
        *read_tables(spark, data_dir, "taxi_trips", "stations")
    )


def station_catchment_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the short taxi trips that start or end within a quarter mile of each station."""
    return catchment_demand(*read_tables(spark, data_dir, "taxi_trips", "stations"))


def station_coverage_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each neighborhood that lies within a quarter mile of a bike station."""
    neighborhoods, stations = read_tables(spark, data_dir, "neighborhoods", "stations")
    return compute_coverage_shares(
        neighborhoods.select("zone_pos", "neighborhood", "coordinates"), stations
    )


def station_opening_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count short taxi pickups around each station in the 90 days before and after it opened."""
    return compute_opening_effect(
        *read_tables(spark, data_dir, "bike_trips", "taxi_trips")
    )


def hops_to_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's nearest block with a bike station and the number of hops to it."""
    return hops_to_served_blocks(*read_tables(spark, data_dir, "blocks", "stations"))
