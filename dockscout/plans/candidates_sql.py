"""DuckDB reference queries that define the expected results of ``candidates``."""

from dockscout.plans.common_sql import (
    PARSED_TAXI_TRIPS,
    SERVED_BLOCKS_SUBQUERY,
    IS_SHORT_TRIP,
    TAXI_TRIPS,
    docked,
    parse_integer,
    miles,
    placed,
    top_blocks,
    usable,
)
from dockscout.plans.layers_sql import zone_measures_query
from dockscout.plans.loading_sql import LOAD_SAVED_RANKINGS


def _pooled_rankings_ctes(trips: str) -> str:
    short_trips_with_year = (
        f"(SELECT *, file_month[:4] AS file_year FROM {trips} WHERE {IS_SHORT_TRIP})"
    )
    return f"{placed(short_trips_with_year, 'block', 'borough')}, {docked('outline')}, pooled AS {top_blocks('file_year,')}"


CANDIDATE_SITES = f"""
WITH {_pooled_rankings_ctes(PARSED_TAXI_TRIPS)}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY block_id ORDER BY file_year, borough, block_rank) AS occurrence
    FROM pooled)
SELECT row_number() OVER (ORDER BY file_year, borough, block_rank) - 1 AS feature_id,
       file_year, borough, block_rank, block_id, trip_ends, geoid
FROM numbered JOIN block_outlines ON objectid = block_id
WHERE occurrence > (SELECT count(*) FROM docked WHERE block = block_id)
"""

UNSERVED_CANDIDATES = f"""
WITH {_pooled_rankings_ctes(TAXI_TRIPS)}
SELECT block_id, count(*) AS times_ranked, min(block_rank) AS best_rank, sum(trip_ends)::BIGINT AS trip_ends
FROM pooled WHERE block_id NOT IN {SERVED_BLOCKS_SUBQUERY} AND block_id IN (SELECT objectid FROM block_outlines) GROUP BY block_id
"""

CANDIDATE_STATION_GAPS = f"""
SELECT candidates.*, centroid_lon AS longitude, centroid_lat AS latitude, station.id AS station_id, station.miles
FROM ({UNSERVED_CANDIDATES}) AS candidates JOIN ({zone_measures_query("block_outlines")}) USING (block_id), LATERAL (
    SELECT min({{'miles': {miles("centroid_lon", "centroid_lat", "longitude", "latitude")}, 'id': station_id}})
           AS station
    FROM stations WHERE {usable("longitude", "latitude")})
"""

CANDIDATE_MAP_FROM_SAVED = rf"""
WITH pooled AS (
    SELECT *, row_number() OVER (PARTITION BY block_id ORDER BY file_name, line_no, block_rank) AS occurrence
    FROM ({LOAD_SAVED_RANKINGS})
), served AS (
    SELECT {parse_integer("line")} AS block
    FROM (SELECT regexp_replace(line_text, '^\s+|\s+$', '', 'g') AS line FROM saved_lines WHERE file_kind = 'served'))
SELECT row_number() OVER (ORDER BY file_name, line_no, block_rank) - 1 AS feature_id,
       file_name, line_no, block_rank, block_id, geoid
FROM pooled JOIN block_outlines ON objectid = block_id
WHERE occurrence > (SELECT count(*) FROM served WHERE block = block_id)
"""

STATION_BLOCKS = f"""
WITH {docked("outline")}
SELECT station_id, station_name, coalesce(block, -1) AS block_id, coordinates AS outline
FROM docked LEFT JOIN block_outlines ON objectid = block
"""

SERVED_BLOCKS = (
    f"WITH {docked('outline')} SELECT block AS block_id FROM {SERVED_BLOCKS_SUBQUERY}"
)
