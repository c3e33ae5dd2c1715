"""DuckDB reference queries that define the expected results of ``demand``."""

from dockscout.plans.common_sql import (
    DEMAND_CTES,
    IN_COMMON_MONTH,
    SERVED_BLOCKS_SUBQUERY,
    SHORT_TAXI_TRIPS,
    SHORT_TAXI_AND_BIKE_TRIPS,
    docked,
    neighbors_cte,
    placed,
    usable,
)

BLOCK_ACTIVITY_MAP = f"""
WITH {placed(SHORT_TAXI_AND_BIKE_TRIPS, "block")}, {docked()}
SELECT objectid AS block_id, geoid,
       (SELECT count(*) FROM placed WHERE feed = 'taxi' AND block1 = objectid) AS pickups,
       (SELECT count(*) FROM placed WHERE feed = 'taxi' AND block2 = objectid) AS dropoffs,
       (SELECT count(*) FROM placed WHERE feed = 'bike' AND block1 = objectid) AS bike_starts,
       (SELECT count(*) FROM placed WHERE feed = 'bike' AND block2 = objectid) AS bike_ends,
       (SELECT count(DISTINCT station_id) FROM docked WHERE block = objectid) AS n_stations
FROM blocks
"""

TAXI_BIKE_CORRELATION = f"""
WITH {placed(f"(FROM {SHORT_TAXI_AND_BIKE_TRIPS} WHERE {IN_COMMON_MONTH})", "block", "borough")}, counts AS (
    SELECT borough, count(*) FILTER (feed = 'taxi') AS taxi, count(*) FILTER (feed = 'bike') AS bike,
           row_number() OVER (PARTITION BY borough ORDER BY taxi) AS taxi_place,
           row_number() OVER (PARTITION BY borough ORDER BY bike) AS bike_place
    FROM ends WHERE block IS NOT NULL AND borough IS NOT NULL GROUP BY borough, block
), ranked AS (
    SELECT *, avg(taxi_place) OVER (PARTITION BY borough, taxi) AS taxi_rank,
           avg(bike_place) OVER (PARTITION BY borough, bike) AS bike_rank FROM counts)
SELECT borough, count(*) AS n_blocks, sum(taxi)::BIGINT AS taxi_ends, sum(bike)::BIGINT AS bike_ends,
       nullif(corr(taxi, bike), 'nan'::DOUBLE) AS pearson, nullif(corr(taxi_rank, bike_rank), 'nan'::DOUBLE) AS spearman
FROM ranked GROUP BY borough
"""

SIGNIFICANT_HOTSPOTS = f"""
WITH {DEMAND_CTES}, {neighbors_cte()}, around AS (
    SELECT *, 1 + (SELECT count(*) FROM neighbors WHERE a = d.block) AS w,
           trip_ends + (SELECT coalesce(sum(e.trip_ends), 0) FROM neighbors JOIN demand e ON b = e.block
                        WHERE a = d.block)::BIGINT AS local_ends,
           count(*) OVER () AS n, avg(trip_ends) OVER () AS m, stddev_pop(trip_ends) OVER () AS s
    FROM demand d)
SELECT block AS block_id, trip_ends, w::INT AS local_blocks, local_ends,
       (local_ends - w * m) / nullif(s * sqrt((n * w - w * w) / nullif(n - 1, 0)), 0) AS z_score,
       CASE WHEN z_score >= 1.96 THEN 'hot' WHEN z_score <= -1.96 THEN 'cold' ELSE 'none' END AS verdict
FROM around
"""

DEMAND_ROLLUP = f"""
WITH {placed(SHORT_TAXI_TRIPS, "block", "borough")}, {docked()}, tagged AS (
    SELECT borough, geoid[:11] AS tract, block AS block_id, block IN {SERVED_BLOCKS_SUBQUERY} AS served
    FROM ends JOIN blocks ON objectid = block WHERE borough IS NOT NULL)
SELECT ['block', 'tract', 'borough', 'city'][1 + grouping(borough) + grouping(tract) + grouping(block_id)]
       AS zone_level, borough, tract, block_id, count(*) AS trip_ends, count(*) FILTER (served) AS served_ends,
       served_ends / trip_ends AS served_share
FROM tagged GROUP BY ROLLUP (borough, tract, block_id) HAVING count(*) > 0
"""

HOUR_OF_WEEK_PROFILE = f"""
WITH {placed(f"(SELECT *, coalesce(pickup_datetime, start_time) AS started FROM {SHORT_TAXI_AND_BIKE_TRIPS})", "hood")}
SELECT hood1 AS neighborhood, isodow(started)::INT AS day_of_week, hour(started)::INT AS hour_of_day,
       count(*) FILTER (feed = 'taxi') AS taxi_pickups, count(*) FILTER (feed = 'bike') AS bike_starts,
       taxi_pickups / nullif(sum(taxi_pickups) OVER (PARTITION BY hood1), 0) AS taxi_share,
       bike_starts / nullif(sum(bike_starts) OVER (PARTITION BY hood1), 0) AS bike_share
FROM placed WHERE hood1 IS NOT NULL AND started IS NOT NULL GROUP BY hood1, day_of_week, hour_of_day
"""

TRIP_END_HEATMAP = f"""
WITH {placed(SHORT_TAXI_TRIPS)}
SELECT cell_size, floor(round(x * 1e6) / cell_size)::BIGINT AS cell_x,
       floor(round(y * 1e6) / cell_size)::BIGINT AS cell_y,
       count(*) FILTER (trip_end = 'pickup') AS pickups, count(*) FILTER (trip_end = 'dropoff') AS dropoffs
FROM ends, (VALUES (1000), (4000), (16000)) AS sizes(cell_size) WHERE {usable("x", "y")} GROUP BY ALL
"""
