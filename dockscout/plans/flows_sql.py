"""DuckDB reference queries that define the expected results of ``flows``."""

from dockscout.plans.common_sql import (
    BIKE_FIELDS,
    ALL_TRIPS,
    IN_COMMON_MONTH,
    PARSED_TAXI_TRIPS,
    SERVED_BLOCKS_SUBQUERY,
    SHORT_TAXI_TRIPS,
    docked,
    miles,
    number,
    placed,
)

_PARSED_BIKE_TRIPS = f"""(SELECT {number("f[7]")} AS x1, {number("f[6]")} AS y1,
                          {number("f[11]")} AS x2, {number("f[10]")} AS y2 FROM {BIKE_FIELDS})"""

TOP_ORIGINS = f"""
WITH {placed(f"(FROM {PARSED_TAXI_TRIPS} WHERE {miles()} < 2)", "hood")}
SELECT hood2 AS destination, row_number() OVER (PARTITION BY hood2 ORDER BY count(*) DESC, hood1)::INT AS origin_rank,
       hood1 AS origin, count(*) AS trips
FROM placed WHERE located GROUP BY hood1, hood2 QUALIFY origin_rank <= 5
"""

BIKE_NEIGHBORHOOD_FLOWS = f"""
WITH {placed(_PARSED_BIKE_TRIPS, "hood")}
SELECT hood2 AS destination, hood1 AS origin, count(*) AS rides FROM placed WHERE located GROUP BY hood1, hood2
"""

TAXI_BIKE_MODE_SHARE = f"""
WITH {placed(f"(FROM {ALL_TRIPS} WHERE {IN_COMMON_MONTH} AND {miles()} < 2)", "hood")}
SELECT hood1 AS origin, hood2 AS destination, count(*) FILTER (feed = 'taxi') AS taxi_count,
       count(*) FILTER (feed = 'bike') AS bike_count, bike_count / count(*) AS bike_share
FROM placed WHERE located GROUP BY hood1, hood2
"""

TAXI_BIKE_TRAVEL_TIMES = f"""
WITH {placed(ALL_TRIPS, "hood")}, timed AS (
    SELECT *, coalesce(trip_duration, date_diff('second', pickup_datetime, dropoff_datetime)) AS duration FROM placed)
SELECT hood1 AS origin, hood2 AS destination,
       count(*) FILTER (feed = 'taxi') AS taxi_count, count(*) FILTER (feed = 'bike') AS bike_count,
       median(duration) FILTER (feed = 'taxi') AS taxi_median, median(duration) FILTER (feed = 'bike') AS bike_median,
       bike_median < taxi_median AS bike_faster
FROM timed WHERE hood1 <> hood2 AND duration > 0 GROUP BY hood1, hood2 HAVING least(taxi_count, bike_count) >= 3
"""

CORRIDORS = f"""
WITH {placed(SHORT_TAXI_TRIPS, "block")}
SELECT least(block1, block2) AS block_a, greatest(block1, block2) AS block_b,
       count(*) FILTER (block1 < block2) AS a_to_b, count(*) FILTER (block1 > block2) AS b_to_a, count(*) AS trips
FROM placed WHERE block1 <> block2 GROUP BY block_a, block_b
"""

TOP_CORRIDORS = f"""
WITH {docked()}, corridors AS (
    SELECT *, (block_a IN {SERVED_BLOCKS_SUBQUERY})::INT + (block_b IN {SERVED_BLOCKS_SUBQUERY})::INT AS served_blocks FROM ({CORRIDORS}))
SELECT row_number() OVER (ORDER BY trips DESC, block_a, block_b)::INT AS corridor_rank, *
FROM corridors WHERE served_blocks < 2 QUALIFY corridor_rank <= 100
"""
