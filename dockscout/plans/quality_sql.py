"""DuckDB reference queries that define the expected results of ``quality``."""

from dockscout.plans.common_sql import IS_SHORT_TRIP, TAXI_TRIPS, TAXI_FIELDS, placed
from dockscout.plans.loading_sql import IS_MALFORMED

TAXI_FILE_AUDIT = f"""
WITH {placed(TAXI_FIELDS, "block", "borough")}, judged AS (
    SELECT file_name, CASE WHEN starts_with(line_text, 'vendor_id') THEN 1 WHEN trim(line_text) = '' THEN 2
                           WHEN {IS_MALFORMED} THEN 3 WHEN trip_distance + x1 + y1 + x2 + y2 IS NULL THEN 4
                           WHEN NOT ({IS_SHORT_TRIP}) THEN 5 WHEN NOT located THEN 6 ELSE 7 END AS fate
    FROM placed)
SELECT file_name, count(*) AS n_lines, count(*) FILTER (fate = 1) AS n_header, count(*) FILTER (fate = 2) AS n_blank,
       count(*) FILTER (fate = 3) AS n_malformed, count(*) FILTER (fate = 4) AS n_missing,
       count(*) FILTER (fate = 5) AS n_not_short, count(*) FILTER (fate = 6) AS n_unplaced,
       count(*) FILTER (fate = 7) AS n_kept
FROM judged GROUP BY file_name
"""

TAXI_QUALITY_REPORT = f"""
SELECT file_month, vendor_id, count(*) AS n_rows, count(*) - count(DISTINCT trip_id) AS repeated_rows,
       count(*) FILTER (x1 + y1 + x2 + y2 IS NULL) AS missing_position,
       count(*) FILTER ((x1 = 0 AND y1 = 0) OR (x2 = 0 AND y2 = 0)) AS zero_position,
       count(*) FILTER (greatest(abs(x1), abs(x2)) > 180 OR greatest(abs(y1), abs(y2)) >= 90) AS out_of_range,
       count(*) FILTER (trip_distance IS NULL OR trip_distance <= 0) AS bad_distance,
       count(*) - count(*) FILTER (dropoff_datetime > pickup_datetime) AS bad_times,
       count(*) FILTER (strftime(pickup_datetime, '%Y-%m') < file_month) AS late_rows
FROM {TAXI_TRIPS} GROUP BY file_month, vendor_id
"""

BOROUGH_LAYER_AGREEMENT = f"""
WITH {placed(TAXI_TRIPS, "borough", "stated")}
SELECT borough AS boroname, stated AS stated_borough, count(*) AS trip_ends, coalesce(borough = stated, false) AS agree
FROM ends WHERE x + y IS NOT NULL GROUP BY borough, stated
"""

LIGHT_LAYER_ERROR = f"""
WITH {placed(TAXI_TRIPS, "block", "outline")}, counted AS (
    SELECT objectid AS block_id,
           (SELECT count(*) FROM ends WHERE block = objectid) AS light_ends,
           (SELECT count(*) FROM ends WHERE outline = objectid) AS full_ends,
           (SELECT count(*) FROM ends WHERE block = objectid AND outline = objectid) AS shared_ends
    FROM (SELECT objectid FROM blocks UNION SELECT objectid FROM block_outlines))
SELECT *, shared_ends / nullif(light_ends + full_ends - shared_ends, 0) AS agreement FROM counted
"""
