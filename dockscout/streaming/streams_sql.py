"""DuckDB reference queries that compute the expected final output of each streaming job in a single batch."""

from dockscout.plans.common_sql import (
    BIKE_TRIPS,
    PARSED_TAXI_TRIPS,
    SERVED_BLOCKS_SUBQUERY,
    IS_SHORT_TRIP,
    SHORT_TAXI_TRIPS,
    SHORT_TAXI_AND_BIKE_TRIPS,
    TAXI_TRIPS,
    docked,
    placed,
    top_blocks,
)

STREAM_TAXI_INGEST = f"""
WITH {placed(f"(FROM {PARSED_TAXI_TRIPS} WHERE {IS_SHORT_TRIP})", "block", "borough")}
SELECT file_name, line_no, file_month, block1 AS pickup_block, borough1 AS pickup_borough,
       block2 AS dropoff_block, borough2 AS dropoff_borough
FROM placed WHERE located
"""

STREAM_CANDIDATE_SITES = f"""
WITH {placed(SHORT_TAXI_TRIPS, "block", "borough")}, {docked()}
FROM {top_blocks(where=f"located AND block NOT IN {SERVED_BLOCKS_SUBQUERY}")}
"""

STREAM_DAILY_DEMAND = f"""
WITH {placed(f"(SELECT DISTINCT * FROM {TAXI_TRIPS})", "borough")}, judged AS (
    SELECT *, date_diff('month', pickup_datetime::DATE, (file_month || '-01')::DATE) >= 2 AS late FROM placed)
SELECT pickup_datetime::DATE AS trip_date, borough1 AS borough, count(*) FILTER (NOT late) AS trips,
       count(*) FILTER (NOT late AND {IS_SHORT_TRIP}) AS short_trips, count(*) FILTER (late) AS too_late
FROM judged WHERE pickup_datetime IS NOT NULL AND borough1 IS NOT NULL GROUP BY ALL
"""

STREAM_SLIDING_FLOWS = f"""
WITH {placed(BIKE_TRIPS, "hood")}
SELECT date_trunc('week', start_time)::DATE - back AS window_start, hood1 AS origin, hood2 AS destination,
       count(*) AS rides
FROM placed, (VALUES (0), (7), (14), (21)) AS weeks(back) WHERE located AND start_time IS NOT NULL GROUP BY ALL
"""

STREAM_PICKUP_BURSTS = f"""
WITH {placed(TAXI_TRIPS, "block")}, gaps AS (
    SELECT block1 AS block_id, pickup_datetime AS picked,
           picked >= lag(picked) OVER (PARTITION BY block1 ORDER BY picked) + INTERVAL 15 MINUTE AS after_gap
    FROM placed WHERE block1 IS NOT NULL AND picked IS NOT NULL
), runs AS (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY block_id ORDER BY picked) AS run FROM gaps)
SELECT block_id, min(picked) AS first_pickup, max(picked) AS last_pickup, count(*) AS pickups
FROM runs GROUP BY block_id, run HAVING count(*) >= 3
"""

STREAM_BIKE_POSITIONS = """
SELECT bike_id, ride_id AS last_ride_id, start_time AS last_start, end_station_id AS station_id,
       count(*) OVER bike AS rides, coalesce(sum(trip_duration) OVER bike, 0)::BIGINT AS ridden_seconds
FROM (SELECT DISTINCT * FROM bike_trips WHERE bike_id IS NOT NULL AND start_time IS NOT NULL)
WINDOW bike AS (PARTITION BY bike_id)
QUALIFY row_number() OVER (PARTITION BY bike_id ORDER BY start_time DESC, ride_id DESC) = 1
"""

STREAM_TAXI_BIKE_MATCHES = f"""
WITH {placed(f"(SELECT DISTINCT * FROM {SHORT_TAXI_AND_BIKE_TRIPS})", "hood")}
SELECT t.trip_id, t.hood1 AS neighborhood, count(r.ride_id) AS matching_rides,
       first(r.ride_id ORDER BY abs(epoch(r.start_time) - epoch(t.pickup_datetime)), r.ride_id) AS closest_ride_id
FROM placed t LEFT JOIN placed r ON r.hood1 = t.hood1 AND abs(epoch(r.start_time) - epoch(t.pickup_datetime)) <= 1800
WHERE t.pickup_datetime IS NOT NULL AND t.hood1 IS NOT NULL GROUP BY t.trip_id, t.hood1
"""
