"""DuckDB reference queries that define the expected results of ``rankings``."""

from dockscout.plans.common_sql import (
    PARSED_TAXI_TRIPS,
    IS_SHORT_TRIP,
    SHORT_TAXI_TRIPS,
    placed,
    top_blocks,
)

_ONE_MILE_TRIPS_CTE = placed(
    f"(FROM {PARSED_TAXI_TRIPS} WHERE {IS_SHORT_TRIP})", "block", "borough"
)
_TWO_MILE_TRIPS_CTE = placed(
    f"(FROM {PARSED_TAXI_TRIPS} WHERE trip_distance <= 2)", "block", "borough"
)

BUSIEST_BLOCKS = f"WITH {_ONE_MILE_TRIPS_CTE} FROM {top_blocks()}"

BLOCK_END_COUNTS = f"""
WITH {_ONE_MILE_TRIPS_CTE}
SELECT borough, block AS block_id, count(*) FILTER (trip_end = 'pickup') AS pickups,
       count(*) FILTER (trip_end = 'dropoff') AS dropoffs, count(*) AS trip_ends
FROM ends WHERE located GROUP BY borough, block
"""

MONTHLY_RANKING_FILES = f"""
WITH {_ONE_MILE_TRIPS_CTE}, saved AS (
    SELECT file_month, borough, '(u''' || borough || ''', ['
           || string_agg('(' || block_id || ', ' || trip_ends || ')', ', ' ORDER BY block_rank) || '])' AS saved_line
    FROM {top_blocks("file_month,")} GROUP BY file_month, borough)
SELECT *, regexp_replace(saved_line, '[() ]', '', 'g') AS compact_line FROM saved
"""

BUSIEST_BLOCKS_BY_END = (
    f"WITH {_TWO_MILE_TRIPS_CTE} FROM {top_blocks('trip_end,', count='trips')}"
)

END_HOTSPOT_MAPS = f"""
WITH {_TWO_MILE_TRIPS_CTE}, ranked AS (
    SELECT *, list_position(['Manhattan', 'Queens', 'Bronx', 'Brooklyn', 'Staten Island'], borough) AS borough_no
    FROM {top_blocks("trip_end,", "block IS NOT NULL AND borough IS NOT NULL", "trips")})
SELECT trip_end, row_number() OVER (PARTITION BY trip_end ORDER BY borough_no, block_rank) - 1 AS feature_id,
       borough, block_rank, block_id, trips, geoid
FROM ranked JOIN blocks ON objectid = block_id WHERE borough_no > 0
"""

PERSISTENT_HOTSPOTS = f"""
WITH {placed(SHORT_TAXI_TRIPS, "block", "borough")}, months AS (
    SELECT *, date_diff('month', DATE '2000-01-01', (file_month || '-01')::DATE)
              - row_number() OVER (PARTITION BY borough, block_id ORDER BY file_month) AS streak
    FROM {top_blocks("file_month,")})
SELECT borough, block_id, count(*)::INT AS months_ranked, min(file_month) AS first_month,
       max(file_month) AS last_month, min(block_rank) AS best_rank, arg_max(block_rank, file_month) AS last_rank,
       list_max(map_values(histogram(streak)))::INT AS longest_streak
FROM months GROUP BY borough, block_id
"""
