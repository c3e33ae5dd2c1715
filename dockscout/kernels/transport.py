"""Plan daily bike rebalancing from surplus to deficit stations as a min-cost flow, using successive shortest paths."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa

MOVE_FIELDS = "from_station_id: bigint, to_station_id: bigint, bikes: bigint"
# Maximum number of cached distances. The rest are recomputed, so memory stays linear in the number of stations.
_DISTANCE_CACHE_SIZE = 1 << 23


def plan_moves(days: pa.ListArray, radius: float) -> pa.StructArray:
    """Return ``bike_miles`` and ``moves`` for each list of ``station_id``, ``surplus``, ``longitude`` and ``latitude``."""
    move_type = pa.struct(
        dict.fromkeys(("from_station_id", "to_station_id", "bikes"), pa.int64())
    )
    plans = [_plan_day(day.values, radius) for day in days]
    return pa.array(
        plans, pa.struct({"bike_miles": pa.float64(), "moves": pa.list_(move_type)})
    )


def solve_min_cost_flow(
    supply: np.ndarray, demand: np.ndarray, cost_fn: Callable[[int], np.ndarray]
) -> list[Counter]:
    """Return each sink's inflow by source. The totals of ``supply`` and ``demand`` must be equal.

    Node potentials keep all reduced costs non-negative, and zero on edges that carry flow. This lets Dijkstra's
    algorithm find the shortest augmenting path to a sink with unmet demand.
    """
    inflows = [Counter() for _ in demand]
    unmet_demand = demand.copy()
    source_potential = np.zeros(len(supply))
    sink_potential = np.zeros(len(demand))
    for origin, remaining_supply in enumerate(supply.tolist()):
        while remaining_supply:
            distance = np.full(len(demand), np.inf)
            predecessor = np.zeros(len(demand), int)
            unvisited, reached_from, frontier, current_distance = (
                np.ones(len(demand), bool),
                {origin: None},
                [origin],
                0.0,
            )
            while True:
                for source in frontier:
                    new_distance = (
                        cost_fn(source)
                        - sink_potential
                        + (current_distance - source_potential[source])
                    )
                    is_shorter = unvisited & (new_distance < distance)
                    distance[is_shorter], predecessor[is_shorter] = (
                        new_distance[is_shorter],
                        source,
                    )
                nearest_sink = int(np.where(unvisited, distance, np.inf).argmin())
                current_distance, unvisited[nearest_sink] = (
                    distance[nearest_sink],
                    False,
                )
                if unmet_demand[nearest_sink]:
                    break
                frontier = [
                    source
                    for source in inflows[nearest_sink]
                    if source not in reached_from
                ]
                reached_from |= dict.fromkeys(frontier, nearest_sink)

            sink_potential[~unvisited] -= current_distance - distance[~unvisited]
            for source, sink in reached_from.items():
                source_potential[source] += current_distance - (
                    0 if sink is None else distance[sink]
                )

            path, sink = [], nearest_sink
            while sink is not None:
                source = int(predecessor[sink])
                path.append((source, sink, reached_from[source]))
                sink = reached_from[source]
            amount = min(
                remaining_supply,
                int(unmet_demand[nearest_sink]),
                *(inflows[old_sink][source] for source, _, old_sink in path[:-1]),
            )
            for source, new_sink, old_sink in path:
                inflows[new_sink][source] += amount
                if old_sink is not None:
                    inflows[old_sink] -= Counter({source: amount})
            remaining_supply, unmet_demand[nearest_sink] = (
                remaining_supply - amount,
                unmet_demand[nearest_sink] - amount,
            )
    return inflows


def _plan_day(stations: pa.StructArray, radius: float) -> dict:
    ids, surplus, *degrees = (column.to_numpy() for column in stations.flatten())
    longitude, latitude = np.radians(degrees)
    points = np.column_stack(
        [np.cos(latitude) * np.cos(longitude), np.cos(latitude) * np.sin(longitude)]
    )
    points = np.column_stack([points, np.sin(latitude)])
    sources = np.flatnonzero(surplus > 0)
    sinks = np.flatnonzero(surplus < 0)

    @lru_cache(_DISTANCE_CACHE_SIZE // (len(sinks) + 1))
    def get_miles_to_sinks(source: int) -> np.ndarray:
        half_chords = (
            np.linalg.norm(points[sinks] - points[sources[source]], axis=1) / 2
        )
        return 2 * radius * np.arcsin(np.minimum(half_chords, 1))

    inflows = solve_min_cost_flow(surplus[sources], -surplus[sinks], get_miles_to_sinks)
    flows = [
        (source, sink, bikes)
        for sink, inflow in enumerate(inflows)
        for source, bikes in inflow.items()
    ]
    return {
        "bike_miles": sum(
            bikes * get_miles_to_sinks(source)[sink] for source, sink, bikes in flows
        ),
        "moves": sorted(
            (ids[sources[source]], ids[sinks[sink]], bikes)
            for source, sink, bikes in flows
        ),
    }
