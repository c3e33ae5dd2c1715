"""Station network expansion: block selection, exact site coordinates, contiguous zones and a budgeted build plan."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscout.functions.geodesy import STATE_PLANE
from dockscout.operators.covering import greedy_cover
from dockscout.operators.edges import shared_borders
from dockscout.operators.frames import materialize_lookup
from dockscout.operators.geocoding import (
    block_index,
    geocode_and_filter_points,
    station_block_ids,
)
from dockscout.operators.graphs import connected_components
from dockscout.operators.kmeans import (
    Cluster,
    compute_cluster_stats,
    fit_initial_centers,
    refine_centers,
)
from dockscout.operators.proximity import (
    NearestSiteIndex,
    SiteRadiusIndex,
    station_sites,
)
from dockscout.operators.trips import (
    union_feeds,
    feed_counts,
    filter_by_metered_distance,
    select_trip_end,
    unpivot_trip_ends,
)
from dockscout.plans.demand import block_demand, pair_blocks_with_neighbors
from dockscout.session import run_in_parallel
from dockscout.sources.tables import read_tables
from dockscout.storage import materialize

_SUMMARY_CELL_FEET = 200


@dataclass(frozen=True)
class ExpansionConstraints:
    """Budget, unit costs, dock limits and the maximum distance from a new station to the network."""

    budget: int = 2_000_000
    station_cost: int = 20_000
    dock_cost: int = 1_200
    min_docks: int = 15
    max_docks: int = 60
    link_miles: float = 0.6


def build_cover_options(
    demand: DataFrame, served_blocks: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Return each candidate block (``site``) with a ``covers`` map of the uncovered demand in it and its neighbors."""
    neighbor_pairs = materialize(pair_blocks_with_neighbors(blocks))
    covered_blocks = neighbor_pairs.join(
        served_blocks.toDF("center"), "center", "left_semi"
    )
    uncovered_demand = demand.where("trip_ends > 0").join(
        covered_blocks, "block_id", "left_anti"
    )
    coverage_map = F.expr(
        "map_from_entries(collect_list(struct(block_id, trip_ends))) AS covers"
    )
    return (
        neighbor_pairs.join(uncovered_demand, "block_id")
        .groupBy(F.col("center").alias("site"))
        .agg(coverage_map)
    )


def place_stations_greedily(
    trips: DataFrame, stations: DataFrame, blocks: DataFrame, n_stations: int = 20
) -> DataFrame:
    """Select blocks greedily, maximizing the newly covered short-trip demand at each step."""
    index = block_index(blocks)
    options = build_cover_options(
        block_demand(trips, blocks, index), station_block_ids(stations, index), blocks
    )
    unconstrained_options = options.selectExpr(
        "*", "true AS is_open", "CAST(array() AS array<bigint>) AS opened_by"
    )
    picks = list(islice(greedy_cover(unconstrained_options), n_stations))
    cumulative_gains = accumulate(pick.gain for pick in picks)
    rows = [
        (pick_no, pick.site, pick.gain, total_gain)
        for pick_no, (pick, total_gain) in enumerate(
            zip(picks, cumulative_gains), start=1
        )
    ]
    return trips.sparkSession.createDataFrame(
        rows, "pick_no int, block_id bigint, gain bigint, total_gain bigint"
    )


def find_busy_unserved_zones(
    trips: DataFrame, stations: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Group blocks with above-average demand and no station into contiguous zones using connected components."""
    index = block_index(blocks)
    demand = materialize(block_demand(trips, blocks, index))
    n_blocks, total_trip_ends = demand.selectExpr(
        "count(*)", "coalesce(sum(trip_ends), 0)"
    ).first()
    high_demand = demand.where(F.col("trip_ends") > total_trip_ends // max(n_blocks, 1))
    unserved_demand = materialize(
        high_demand.join(station_block_ids(stations, index), "block_id", "left_anti")
    )
    unserved_blocks = blocks.join(
        unserved_demand.selectExpr("block_id AS objectid"), "objectid", "left_semi"
    )
    edges = shared_borders(unserved_blocks, "objectid").selectExpr(
        "a.objectid AS source", "b.objectid AS target"
    )
    components = connected_components(
        unserved_demand.withColumnRenamed("block_id", "node"), edges
    )
    zone_totals = components.groupBy("component").agg(
        F.sum("trip_ends").alias("zone_ends")
    )
    return components.join(zone_totals, "component").selectExpr(
        "node AS block_id",
        "trip_ends",
        "component AS zone_id",
        "component_size AS zone_blocks",
        "zone_ends",
    )


def find_kmeans_sites(
    trips: DataFrame,
    stations: DataFrame,
    blocks: DataFrame,
    n_sites: int = 25,
    tolerance_feet: float = 100.0,
) -> DataFrame:
    """Return the k-means centers of short-trip pickups in blocks without a station, in state-plane feet.

    The total squared distance is no worse than a baseline that uses the pickup centroids of the busiest blocks.
    """
    spark = trips.sparkSession
    index = block_index(blocks)
    pickups = geocode_and_filter_points(
        select_trip_end(filter_by_metered_distance(trips), "pickup"), [index]
    )
    unserved_pickups = pickups.join(
        materialize_lookup(station_block_ids(stations, index)), "block_id", "left_anti"
    )
    state_plane_pickups = unserved_pickups.select(
        "block_id", *STATE_PLANE.point("longitude", "latitude")
    )
    projected = materialize(state_plane_pickups.toDF("block_id", "x", "y"))
    points = projected.selectExpr("array(x, y) AS features", "1L AS weight")

    def fit_from_grid_summary() -> list[Cluster]:
        cell_center = ", ".join(
            f"(floor({axis} / {_SUMMARY_CELL_FEET}) + 0.5d) * {_SUMMARY_CELL_FEET}"
            for axis in "xy"
        )
        grid_summary = projected.groupBy(
            F.expr(f"array({cell_center}) AS features")
        ).agg(F.count("*").alias("weight"))
        return refine_centers(
            points,
            fit_initial_centers(grid_summary, n_sites, tolerance_feet / 2),
            n_sites,
            tolerance_feet,
        )

    def compute_baseline() -> list[Cluster]:
        centroids = projected.groupBy("block_id").agg(
            F.avg("x").alias("x"), F.avg("y").alias("y"), F.count("*").alias("n")
        )
        busiest_blocks = centroids.orderBy(F.desc("n"), "block_id").take(n_sites)
        return compute_cluster_stats(
            points, [(block.x, block.y) for block in busiest_blocks]
        )

    sites, baseline_sites = run_in_parallel(
        spark, fit_from_grid_summary, compute_baseline
    )
    if sum(site.cost for site in sites) > sum(site.cost for site in baseline_sites):
        sites = refine_centers(
            points, [site.center for site in baseline_sites], n_sites, tolerance_feet
        )
    rows = [
        (site_no, *site.center, site.weight, site.cost)
        for site_no, site in enumerate(sites, start=1)
    ]
    return spark.createDataFrame(
        rows,
        "site_no int, x_ft double, y_ft double, pickups bigint, squared_feet double",
    )


def plan_expansion(
    trips: DataFrame,
    rides: DataFrame,
    stations: DataFrame,
    blocks: DataFrame,
    constraints: ExpansionConstraints = ExpansionConstraints(),
) -> DataFrame:
    """Return new stations in build order, each with its coordinates, dock count, cost and link to the network.

    Each site is the centroid of its block's short-trip ends. A site becomes eligible once it is within ``link_miles``
    of an in-service station or a previously selected site, and the eligible site that covers the most new demand is
    selected next. Its dock count is estimated from that demand, using the ratios of bike ends to taxi ends and of
    docks to bike ends in currently covered blocks. Planning stops when the remaining budget cannot pay for a
    minimum-size station, or no eligible site adds coverage.
    """
    spark = trips.sparkSession
    index = block_index(blocks)
    active_stations = stations.where("status_value = 'In Service'")
    trip_ends = geocode_and_filter_points(
        unpivot_trip_ends(
            union_feeds(filter_by_metered_distance(trips), rides), keep=["feed"]
        ),
        [index],
    )
    block_stats = trip_ends.groupBy("block_id").agg(
        *feed_counts("trip_ends", "bike_ends"),
        F.expr("round(avg(longitude) FILTER (WHERE feed = 'taxi'), 6) AS longitude"),
        F.expr("round(avg(latitude) FILTER (WHERE feed = 'taxi'), 6) AS latitude"),
    )
    demand, served_blocks, station_index = run_in_parallel(
        spark,
        lambda: materialize(block_stats),
        lambda: materialize(station_block_ids(active_stations, index)),
        lambda: NearestSiteIndex.within(
            station_sites(active_stations), constraints.link_miles
        ),
    )
    options, (bike_ends_per_trip_end, docks_per_bike_end) = run_in_parallel(
        spark,
        lambda: _cover_options_with_links(demand, served_blocks, blocks, station_index),
        lambda: _current_demand_ratios(demand, served_blocks, active_stations, blocks),
    )

    rows, selected_sites, total_cost = [], [], 0
    for site, gain, opened_by in greedy_cover(options):
        expected_bike_ends = gain * bike_ends_per_trip_end
        target_docks = min(
            max(
                math.ceil(expected_bike_ends * docks_per_bike_end),
                constraints.min_docks,
            ),
            constraints.max_docks,
        )
        docks = min(
            target_docks,
            (constraints.budget - total_cost - constraints.station_cost)
            // constraints.dock_cost,
        )
        if docks < constraints.min_docks:
            break
        cost = constraints.station_cost + docks * constraints.dock_cost
        total_cost += cost
        linked_block_id = next(
            (prior_site for prior_site in selected_sites if prior_site in opened_by),
            None,
        )
        selected_sites.append(site)
        rows.append(
            (
                len(selected_sites),
                site,
                linked_block_id,
                gain,
                expected_bike_ends,
                docks,
                cost,
                total_cost,
            )
        )

    schema = """build_order int, block_id bigint, linked_block_id bigint, trip_ends bigint, expected_bike_ends double,
                docks int, cost bigint, total_cost bigint"""
    plan = spark.createDataFrame(rows, schema)
    positions = options.selectExpr(
        "site AS block_id", "longitude", "latitude", "linked_station_id"
    )
    return plan.join(positions, "block_id").select(
        "build_order", *positions.columns, *plan.columns[2:]
    )


def _cover_options_with_links(
    demand: DataFrame,
    served_blocks: DataFrame,
    blocks: DataFrame,
    station_index: NearestSiteIndex,
) -> DataFrame:
    """Return cover options with their coordinates and the station or other sites that can link them to the network."""
    positions = demand.where("trip_ends > 0").selectExpr(
        "block_id AS site", "longitude", "latitude"
    )
    options = build_cover_options(demand, served_blocks, blocks).join(positions, "site")
    sites = materialize(
        station_index.nearest(options).withColumnRenamed("site_id", "linked_station_id")
    )
    site_lookup = sites.selectExpr(
        "site AS site_id", "longitude AS site_lon", "latitude AS site_lat"
    )
    nearby_pairs = SiteRadiusIndex.build(site_lookup, station_index.max_miles).pairs(
        sites.select("site", "longitude", "latitude")
    )
    linked_options = sites.join(
        nearby_pairs.groupBy("site").agg(F.collect_list("site_id").alias("opened_by")),
        "site",
    )

    is_open = F.col("linked_station_id").isNotNull()
    if served_blocks.isEmpty():
        # No block has a station yet, so seed the network at the highest-demand block.
        is_open = (
            F.col("site")
            == demand.selectExpr(
                "max_by(block_id, struct(trip_ends, -block_id))"
            ).first()[0]
        )
    return materialize(linked_options.withColumn("is_open", is_open))


def _current_demand_ratios(
    demand: DataFrame,
    served_blocks: DataFrame,
    active_stations: DataFrame,
    blocks: DataFrame,
) -> tuple[float, float]:
    """Return bike ends per short taxi trip end and docks per bike end, over the currently covered blocks."""
    covered_demand = demand.join(
        pair_blocks_with_neighbors(blocks).join(served_blocks.toDF("center"), "center"),
        "block_id",
        "left_semi",
    )
    trip_ends, bike_ends = covered_demand.agg(
        F.sum("trip_ends"), F.sum("bike_ends")
    ).first()
    if not trip_ends or not bike_ends:
        return 0.0, 0.0
    total_docks = (
        active_stations.groupBy("station_id")
        .agg(F.max("total_docks").alias("docks"))
        .agg(F.sum("docks"))
        .first()[0]
    )
    return bike_ends / trip_ends, (total_docks or 0) / bike_ends


def greedy_station_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 20 blocks for new stations by greedy maximum coverage of the uncovered short-trip demand."""
    return place_stations_greedily(
        *read_tables(spark, data_dir, "taxi_trips", "stations", "blocks")
    )


def expansion_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent high-demand blocks without a station into contiguous expansion zones."""
    return find_busy_unserved_zones(
        *read_tables(spark, data_dir, "taxi_trips", "stations", "blocks")
    )


def kmeans_station_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coordinates for 25 new stations at the k-means centers of unserved short-trip pickups."""
    return find_kmeans_sites(
        *read_tables(spark, data_dir, "taxi_trips", "stations", "blocks")
    )


def station_expansion_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan station locations, dock counts and build order, subject to budget and network connectivity constraints."""
    return plan_expansion(
        *read_tables(spark, data_dir, "taxi_trips", "bike_trips", "stations", "blocks")
    )
