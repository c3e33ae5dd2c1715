"""DuckDB reference queries that define the expected results of ``stations``."""

from dockscout.plans.common_sql import BIKE_FIELDS, usable

# Unpivot each ride into a start row and an end row.
RIDE_ENDS = """(
    SELECT ride_id, false AS at_end, start_station_id AS station_id, start_station_name AS station_name,
           start_latitude AS latitude, start_longitude AS longitude, start_time AS seen FROM bike_trips
    UNION ALL
    SELECT ride_id, true, end_station_id, end_station_name, end_latitude, end_longitude, stop_time FROM bike_trips)"""


def _build_usage_sql(start_key: str, end_key: str) -> str:
    return f"""
    SELECT station_key, count(*) FILTER (leaves) AS departures, count(*) FILTER (NOT leaves) AS arrivals,
           count(*) AS activity
    FROM (SELECT unnest([{start_key}, {end_key}]) AS station_key, unnest([true, false]) AS leaves FROM {BIKE_FIELDS})
    GROUP BY station_key"""


STATION_USAGE = _build_usage_sql("f[6]", "f[10]")

STATION_USAGE_BY_POINT = _build_usage_sql(
    "f[6] || ',' || f[7]", "f[10] || ',' || f[11]"
)

STATION_USAGE_TOTALS = f"""
WITH rides AS {BIKE_FIELDS}
SELECT count(*) AS rides, count(DISTINCT f[6]) AS start_keys, count(DISTINCT f[10]) AS end_keys,
       (SELECT count(*) FROM (SELECT f[6] FROM rides UNION SELECT f[10] FROM rides)) AS all_keys
FROM rides
"""

STATION_POINT_ROLES = f"""
SELECT latitude, longitude, bool_or(NOT at_end) AS is_start, bool_or(at_end) AS is_end,
       count(DISTINCT station_id) AS station_ids
FROM {RIDE_ENDS} WHERE latitude + longitude IS NOT NULL GROUP BY latitude, longitude
"""

STATION_HISTORY = f"""
WITH starts AS (
    SELECT DISTINCT *, (station_name, latitude, longitude) AS site FROM {RIDE_ENDS}
    WHERE NOT at_end AND station_id IS NOT NULL AND station_name IS NOT NULL AND seen IS NOT NULL
      AND {usable("longitude", "latitude")}
), flagged AS (
    SELECT *, site IS DISTINCT FROM lag(site) OVER (PARTITION BY station_id ORDER BY seen, ride_id) AS changed
    FROM starts
), numbered AS (
    SELECT *, count_if(changed) OVER (PARTITION BY station_id ORDER BY seen, ride_id)::INT AS version_no FROM flagged)
SELECT station_id, version_no, station_name, latitude, longitude, min(seen) AS valid_from,
       lead(min(seen)) OVER (PARTITION BY station_id ORDER BY version_no) AS valid_to, count(*) AS rides
FROM numbered GROUP BY station_id, version_no, station_name, latitude, longitude
"""

STATION_DAILY_IMBALANCE = f"""
WITH events AS (
    SELECT *, sum(CASE WHEN at_end THEN 1 ELSE -1 END) OVER (PARTITION BY station_id, seen::DATE ORDER BY seen)::BIGINT
              AS balance
    FROM (SELECT DISTINCT * FROM {RIDE_ENDS} WHERE station_id IS NOT NULL AND seen IS NOT NULL))
SELECT station_id, seen::DATE AS ride_date, count(*) FILTER (NOT at_end) AS departures,
       count(*) FILTER (at_end) AS arrivals, least(0, min(balance)) AS lowest, greatest(0, max(balance)) AS highest,
       highest - lowest AS docks_needed
FROM events GROUP BY station_id, ride_date
"""

BIKE_RELOCATIONS = """
WITH rides AS (
    SELECT *, lag(end_station_id) OVER (PARTITION BY bike_id ORDER BY start_time, ride_id) AS from_station_id
    FROM (SELECT DISTINCT * FROM bike_trips WHERE bike_id IS NOT NULL AND start_time IS NOT NULL))
SELECT from_station_id, start_station_id AS to_station_id, count(*) AS moves, count(DISTINCT bike_id) AS bikes,
       max(start_time) AS last_move
FROM rides WHERE from_station_id <> start_station_id GROUP BY ALL
"""

DAILY_SURPLUSES = """
WITH ends AS (
    SELECT ride_id, start_time::DATE AS ride_date, unnest([-1, 1]) AS change,
           unnest([start_station_id, end_station_id]) AS station_id,
           unnest([start_longitude, end_longitude]) AS lon, unnest([start_latitude, end_latitude]) AS lat
    FROM (SELECT DISTINCT * FROM bike_trips) WHERE start_time IS NOT NULL),
usable AS (
    FROM ends WHERE station_id IS NOT NULL AND abs(lon) <= 180 AND abs(lat) < 90 AND (lon != 0 OR lat != 0)
    QUALIFY count(*) OVER (PARTITION BY ride_id) = 2)
SELECT ride_date, station_id, sum(change) AS surplus, avg(lon) AS longitude, avg(lat) AS latitude
FROM usable GROUP BY ALL"""
