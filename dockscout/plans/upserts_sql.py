"""DuckDB reference queries that fully recompute the tables that ``upserts`` builds incrementally."""

from dockscout.plans.common_sql import SHORT_TAXI_TRIPS, TAXI_TRIPS, placed, usable
from dockscout.plans.stations_sql import RIDE_ENDS

UPSERT_TAXI_CORRECTIONS = f"""
SELECT DISTINCT trip_id, min(trip_id) OVER trip AS first_trip_id, count(DISTINCT trip_id) OVER trip AS n_versions,
       file_month, tip_amount, total_amount
FROM {TAXI_TRIPS} WINDOW trip AS (PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, x1, y1, x2, y2)
QUALIFY trip_id = max(trip_id) OVER trip
"""

MONTHLY_BLOCK_COUNTS_UPSERT = f"""
WITH {placed(SHORT_TAXI_TRIPS, "block", "borough")}
SELECT strftime(pickup_datetime, '%Y-%m') AS trip_month, borough, block AS block_id,
       count(*) FILTER (trip_end = 'pickup') AS pickups, count(*) FILTER (trip_end = 'dropoff') AS dropoffs,
       max(file_month) AS last_delivery
FROM ends WHERE located AND pickup_datetime IS NOT NULL GROUP BY ALL
"""

STATION_REGISTRY_UPSERT = f"""
WITH entries AS (
    FROM {RIDE_ENDS}
    WHERE station_id IS NOT NULL AND station_name IS NOT NULL AND seen IS NOT NULL AND {usable("longitude", "latitude")}
    UNION ALL BY NAME FROM stations)
SELECT station_id, station_name, latitude, longitude, seen AS last_seen,
       station_id IN (SELECT station_id FROM stations) AS listed
FROM entries
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY seen DESC NULLS LAST, ride_id DESC, at_end DESC,
                           station_name NULLS LAST, latitude NULLS LAST, longitude NULLS LAST) = 1
"""
