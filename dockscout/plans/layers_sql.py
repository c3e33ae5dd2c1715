"""DuckDB reference queries that define the expected results of ``layers``, where expressible in SQL."""

from dockscout.plans.common_sql import edges, neighbors_cte


def zone_measures_query(table: str) -> str:
    return f"""
    WITH shifted AS (
        SELECT *, min(ax) OVER block AS west, min(ay) OVER block AS south,
               (ax - west) * (by_ - south) - (bx - west) * (ay - south) AS twice_area
        FROM {edges(table)} WINDOW block AS (PARTITION BY objectid)
    ), rings AS (
        SELECT objectid, west, south, ring_no, max(ax) AS east, max(ay) AS north,
               abs(sum(twice_area)) / 2 * CASE ring_no WHEN 1 THEN 1 ELSE -1 END AS ring_area,
               sum(list_distance([ax, ay], [bx, by_])) AS ring_length,
               sum((ax + bx - 2 * west) * twice_area) / 3 / sum(twice_area) AS x,
               sum((ay + by_ - 2 * south) * twice_area) / 3 / sum(twice_area) AS y
        FROM shifted GROUP BY objectid, west, south, polygon_no, ring_no)
    SELECT objectid AS block_id, west AS min_lon, south AS min_lat, max(east) AS max_lon, max(north) AS max_lat,
           sum(ring_area) AS area, sum(ring_length) AS perimeter,
           west + sum(x * ring_area) / area AS centroid_lon, south + sum(y * ring_area) / area AS centroid_lat,
           count_if(ring_no = 1)::INT AS n_polygons, count_if(ring_no > 1)::INT AS n_holes
    FROM rings GROUP BY objectid, west, south"""


ZONE_MEASURES = zone_measures_query("region_blocks")

BLOCK_ADJACENCY = f"""
WITH {neighbors_cte("region_blocks")}
SELECT a AS block_a, b AS block_b, border_length, s.geoid[:11] = t.geoid[:11] AS same_tract
FROM neighbors JOIN region_blocks s ON s.objectid = a JOIN region_blocks t ON t.objectid = b WHERE a < b
"""
