"""DuckDB reference queries that define the expected results of ``access``."""

from dockscout.plans.common_sql import (
    BIKE_TRIPS,
    SHORT_TAXI_TRIPS,
    TAXI_TRIPS,
    miles,
    placed,
    usable,
)

_VALID_STATIONS = f"(FROM stations WHERE {usable('longitude', 'latitude')})"
_MILES_TO_STATION = miles("x", "y", "longitude", "latitude")
_NEAREST_STATION_CTE = f"""nearest AS (
    SELECT x, y, min({{'miles': {_MILES_TO_STATION}, 'id': station_id}}) AS station
    FROM (SELECT DISTINCT x, y FROM ends WHERE {usable("x", "y")}), {_VALID_STATIONS} GROUP BY x, y)"""

NEAREST_STATION = f"""
WITH ends AS (SELECT trip_id, x1 AS x, y1 AS y FROM {TAXI_TRIPS} WHERE {usable("x1", "y1")}), {_NEAREST_STATION_CTE}
SELECT trip_id, station.id AS station_id, station.miles AS miles FROM ends LEFT JOIN nearest USING (x, y)
"""

BIKEABLE_TRIPS = f"""
WITH {placed(SHORT_TAXI_TRIPS)}, {_NEAREST_STATION_CTE}, near AS (SELECT x, y, station.id AS id FROM nearest WHERE station.miles <= 0.25)
SELECT file_month, count(*) AS short_trips, count(a.id) AS near_pickup, count(b.id) AS near_dropoff,
       count(*) FILTER (a.id <> b.id) AS bikeable,
       coalesce(sum(trip_distance) FILTER (a.id <> b.id), 0) AS bikeable_miles, bikeable / short_trips AS bikeable_share
FROM trips LEFT JOIN near a ON a.x = x1 AND a.y = y1 LEFT JOIN near b ON b.x = x2 AND b.y = y2
WHERE {usable("x1", "y1")} AND {usable("x2", "y2")} GROUP BY file_month
"""

STATION_CATCHMENT_DEMAND = f"""
WITH {placed(SHORT_TAXI_TRIPS)}, reach AS (
    SELECT x, y, station_id, count(*) OVER (PARTITION BY x, y) AS rivals
    FROM (SELECT DISTINCT x, y FROM ends WHERE {usable("x", "y")}), {_VALID_STATIONS}
    WHERE {_MILES_TO_STATION} <= 0.25 GROUP BY x, y, station_id)
SELECT station_id, count(*) FILTER (trip_end = 'pickup') AS pickups, count(*) FILTER (trip_end = 'dropoff') AS dropoffs,
       count(*) FILTER (rivals = 1) AS sole_ends
FROM (SELECT DISTINCT station_id FROM {_VALID_STATIONS}) LEFT JOIN (FROM reach JOIN ends USING (x, y)) USING (station_id)
GROUP BY station_id
"""

STATION_OPENING_EFFECT = f"""
WITH openings AS (
    SELECT start_station_id AS station_id, start_time::DATE AS opened_on, x1 AS longitude, y1 AS latitude FROM {BIKE_TRIPS}
    WHERE start_station_id IS NOT NULL AND start_time IS NOT NULL AND {usable("x1", "y1")}
    QUALIFY row_number() OVER (PARTITION BY start_station_id ORDER BY start_time, ride_id) = 1
), nearby AS (
    SELECT station_id, pickup_datetime::DATE - opened_on AS day_no
    FROM openings, (SELECT *, x1 AS x, y1 AS y FROM {SHORT_TAXI_TRIPS}) WHERE {usable("x", "y")} AND {_MILES_TO_STATION} <= 0.25)
SELECT station_id, opened_on, count(*) FILTER (day_no BETWEEN -90 AND -1) AS pickups_before,
       count(*) FILTER (day_no BETWEEN 0 AND 89) AS pickups_after,
       pickups_after / nullif(pickups_before, 0) AS after_ratio
FROM openings LEFT JOIN nearby USING (station_id) GROUP BY station_id, opened_on
"""
