"""DuckDB reference queries that define the expected results of ``placement``."""

from dockscout.plans.common_sql import (
    PARSED_TAXI_TRIPS,
    IS_SHORT_TRIP,
    TAXI_TRIPS,
    edges,
    miles,
    placed,
    to_state_plane,
    usable,
    containing_zones,
)

GEOCODE_TAXI_TRIPS = f"""
WITH {placed(TAXI_TRIPS, "block", "borough", "hood")}
SELECT trip_id, block1 AS pickup_block, borough1 AS pickup_borough, hood1 AS pickup_neighborhood,
       block2 AS dropoff_block, borough2 AS dropoff_borough, hood2 AS dropoff_neighborhood
FROM placed
"""

GEOCODE_PREVIEW = f"""
WITH {placed(f"(FROM {PARSED_TAXI_TRIPS} WHERE trip_distance <= 2)", "block", "borough")}
SELECT file_name, line_no, block1 AS block_id, borough1 AS borough
FROM placed JOIN (SELECT file_name, line_no FROM taxi_lines ORDER BY ALL LIMIT 1000) USING (file_name, line_no)
WHERE block1 IS NOT NULL AND borough1 IS NOT NULL
"""

PICKUP_BOX_CANDIDATES = f"""
WITH boxes AS (SELECT objectid, min(ax) AS west, max(ax) AS east, min(ay) AS south, max(ay) AS north
               FROM {edges("blocks")} GROUP BY objectid)
SELECT trip_id, objectid AS block_id FROM {TAXI_TRIPS} JOIN boxes ON x1 BETWEEN west AND east AND y1 BETWEEN south AND north
"""

PICKUPS_WITHIN_NEIGHBORHOODS = f"""
WITH pickups AS (SELECT trip_id, x1 AS x, y1 AS y FROM {TAXI_TRIPS})
SELECT trip_id, zone_pos, neighborhood, borough
FROM pickups LEFT JOIN {containing_zones("pickups", "hood")} USING (x, y) LEFT JOIN neighborhoods USING (zone_pos)
"""

PROJECT_TRIP_POINTS = f"""
WITH {placed(TAXI_TRIPS)}
SELECT trip_id, trip_end, feet[1] AS x_ft, feet[2] AS y_ft, 2263 AS srid
FROM (SELECT *, CASE WHEN {usable("x", "y")} THEN {to_state_plane("x", "y")} END AS feet FROM ends)
"""

TRIP_DISTANCES = f"""
SELECT trip_id, {miles()} AS straight_miles, trip_distance / nullif(straight_miles, 0) AS detour,
       coalesce({IS_SHORT_TRIP}, false) AS metered_one, coalesce(trip_distance <= 2, false) AS metered_two,
       straight_miles < 2 AS straight_two
FROM {TAXI_TRIPS} WHERE x1 + y1 + x2 + y2 IS NOT NULL
"""

SNAP_UNPLACED_PICKUPS = f"""
WITH {placed(f"(FROM {TAXI_TRIPS} WHERE {usable('x1', 'y1')})", "block")}, outside AS MATERIALIZED (
    SELECT trip_id, feet[1] AS x, feet[2] AS y
    FROM (SELECT trip_id, {to_state_plane("x1", "y1")} AS feet FROM placed WHERE block1 IS NULL)
), borders AS MATERIALIZED (
    SELECT objectid, a[1] AS ax, a[2] AS ay, b[1] - a[1] AS dx, b[2] - a[2] AS dy
    FROM (SELECT objectid, {to_state_plane("ax", "ay")} AS a, {to_state_plane("bx", "by_")} AS b
          FROM {edges("blocks")} WHERE ring_no = 1)
    WHERE a <> b
), measured AS (
    SELECT *, greatest(0, least(1, ((x - ax) * dx + (y - ay) * dy) / (dx * dx + dy * dy))) AS t,
           sqrt(pow(ax + t * dx - x, 2) + pow(ay + t * dy - y, 2)) AS feet
    FROM (SELECT DISTINCT x, y FROM outside), borders
), nearest AS (
    SELECT x, y, min(objectid) AS block_id, round(min(feet))::INT AS distance_ft
    FROM (FROM measured WHERE feet < 501 QUALIFY feet <= min(feet) OVER (PARTITION BY x, y) + 1e-6)
    GROUP BY x, y HAVING min(feet) <= 500)
SELECT trip_id, block_id, distance_ft FROM outside LEFT JOIN nearest USING (x, y)
"""
