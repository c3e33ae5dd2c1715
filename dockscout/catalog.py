"""Registry of named trip and zone queries. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dockscout.models import (
    bike_demand,
    cycling_time,
    forecast,
    gravity,
    rider_type,
    station_profiles,
)
from dockscout.plans import (
    access,
    candidates,
    demand,
    estimates,
    expansion,
    flows,
    layer_files,
    layers,
    loading,
    placement,
    quality,
    rankings,
    rebalancing,
    reconcile,
    stations,
    upserts,
    validation,
)
from dockscout.streaming import boards, bursts, ingest, matches

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: tuple[Query, ...] = (
    candidates.candidate_sites,
    candidates.candidate_map_from_saved,
    candidates.station_blocks,
    candidates.unserved_candidates,
    candidates.candidate_station_gaps,
    candidates.served_blocks,
    candidates.candidate_map,
    candidates.period_candidate_map,
    layer_files.export_layer_geojson,
    layer_files.geojson_layer_study,
    layer_files.zone_map_tiles,
    rebalancing.bike_rebalancing_plan,
    validation.block_through_traffic,
    validation.candidate_backtest,
    rankings.busiest_blocks,
    rankings.monthly_ranking_files,
    rankings.busiest_blocks_by_end,
    rankings.end_hotspot_maps,
    rankings.persistent_hotspots,
    rankings.block_end_counts,
    rankings.busiest_blocks_projected,
    flows.top_origins,
    flows.bike_neighborhood_flows,
    flows.taxi_bike_mode_share,
    flows.top_corridors,
    flows.taxi_bike_travel_times,
    flows.flow_communities,
    loading.merge_bike_months,
    loading.load_taxi_trips,
    loading.load_bike_trips,
    loading.load_zone_layers,
    loading.load_saved_rankings,
    stations.station_usage,
    stations.station_usage_totals,
    stations.station_history,
    stations.station_point_roles,
    stations.station_daily_imbalance,
    stations.bike_relocations,
    stations.station_pagerank,
    stations.ride_time_paths,
    stations.station_usage_by_point,
    layers.block_layer_summary,
    layers.zone_measures,
    layers.project_zones,
    layers.zone_hulls,
    layers.county_hulls,
    layers.dissolve_tracts,
    layers.dissolve_county_hulls,
    layers.buffer_zones,
    layers.simplify_zones,
    layers.block_adjacency,
    layers.block_neighborhood_overlay,
    layers.contiguous_areas,
    layers.block_layer_shapes,
    quality.taxi_file_audit,
    quality.taxi_quality_report,
    quality.borough_layer_agreement,
    quality.light_layer_error,
    upserts.upsert_taxi_corrections,
    upserts.monthly_block_counts_upsert,
    upserts.station_registry_upsert,
    placement.geocode_taxi_trips,
    placement.geocode_preview,
    placement.pickup_box_candidates,
    placement.pickups_within_neighborhoods,
    placement.project_trip_points,
    placement.trip_distances,
    placement.snap_unplaced_pickups,
    reconcile.reconcile_zone_layers,
    demand.block_activity_map,
    demand.taxi_bike_correlation,
    demand.significant_hotspots,
    demand.demand_rollup,
    demand.hour_of_week_profile,
    demand.trip_end_heatmap,
    demand.pickup_density_clusters,
    access.nearest_station,
    access.bikeable_trips,
    access.station_catchment_demand,
    access.station_coverage_area,
    access.station_opening_effect,
    access.hops_to_service,
    ingest.stream_taxi_ingest,
    boards.stream_candidate_sites,
    boards.stream_daily_demand,
    boards.stream_sliding_flows,
    boards.stream_bike_positions,
    bursts.stream_pickup_bursts,
    matches.stream_taxi_bike_matches,
    expansion.greedy_station_placement,
    expansion.expansion_zones,
    expansion.station_expansion_plan,
    expansion.kmeans_station_sites,
    estimates.approx_distinct_bikes,
    estimates.approx_distance_quantiles,
    estimates.approx_heavy_routes,
    estimates.stratified_trip_sample,
    bike_demand.block_bike_demand_model,
    cycling_time.cycling_time_model,
    rider_type.rider_type_model,
    station_profiles.station_profile_clusters,
    forecast.demand_forecast,
    gravity.gravity_model,
)


def get_all_queries() -> dict[str, Query]:
    """Return all queries keyed by function name, in alphabetical order."""
    return {
        query.__name__: query
        for query in sorted(QUERIES, key=lambda query: query.__name__)
    }
