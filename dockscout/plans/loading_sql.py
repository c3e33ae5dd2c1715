"""DuckDB reference queries that define the expected results of ``loading``."""

from dockscout.plans.common_sql import BIKE_FIELDS, TAXI_FIELDS, parse_integer, number


def _parse_timestamp(field: str, allow_month_first: bool = False) -> str:
    formats = {r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d": "%Y-%m-%d %H:%M:%S"}
    if allow_month_first:
        formats[r"\d\d?/\d\d?/\d{4} \d\d:\d\d:\d\d"] = "%m/%d/%Y %H:%M:%S"
        formats[r"\d\d?/\d\d?/\d{4} \d\d?:\d\d"] = "%m/%d/%Y %H:%M"
    cases = (
        f"WHEN regexp_full_match(trim({field}), '{pattern}') THEN try_strptime(trim({field}), '{fmt}')"
        for pattern, fmt in formats.items()
    )
    return f"CASE {' '.join(cases)} END"


def _text(field: str) -> str:
    return rf"CASE WHEN {field} NOT IN ('', '\N', 'NULL') THEN {field} END"


IS_MALFORMED = """(len(f) < 11 OR (trip_distance IS NULL AND trim(f[5]) <> '') OR (x1 IS NULL AND trim(f[6]) <> '')
    OR (y1 IS NULL AND trim(f[7]) <> '') OR (x2 IS NULL AND trim(f[10]) <> '') OR (y2 IS NULL AND trim(f[11]) <> ''))"""

MERGE_BIKE_MONTHS = """
SELECT row_number() OVER (ORDER BY file_month, file_name, line_no) AS merged_no, file_name, line_no, line_text
FROM bike_lines
WHERE line_no <> 1
   OR file_name = (SELECT file_name FROM bike_lines WHERE line_no = 1 ORDER BY file_month, file_name LIMIT 1)
"""

LOAD_TAXI_TRIPS = f"""
SELECT file_name, line_no, file_month, CASE WHEN trim(f[1]) <> '' THEN f[1] END AS vendor_id,
       {_parse_timestamp("f[2]")} AS pickup_datetime, {_parse_timestamp("f[3]")} AS dropoff_datetime,
       {parse_integer("f[4]", "INT")} AS passenger_count, trip_distance, x1 AS pickup_longitude, y1 AS pickup_latitude,
       x2 AS dropoff_longitude, y2 AS dropoff_latitude, {number("f[18]")} AS total_amount
FROM {TAXI_FIELDS} WHERE NOT starts_with(line_text, 'vendor_id') AND NOT {IS_MALFORMED}
"""

LOAD_BIKE_TRIPS = f"""
SELECT file_name, line_no, {parse_integer("f[1]", "INT")} AS trip_duration,
       {_parse_timestamp("f[2]", True)} AS start_time, {_parse_timestamp("f[3]", True)} AS stop_time,
       {parse_integer("f[4]")} AS start_station_id, {_text("f[5]")} AS start_station_name,
       {number("f[6]")} AS start_latitude, {number("f[7]")} AS start_longitude,
       {parse_integer("f[8]")} AS end_station_id, {_text("f[9]")} AS end_station_name,
       {number("f[10]")} AS end_latitude, {number("f[11]")} AS end_longitude, {parse_integer("f[12]")} AS bike_id,
       {_text("f[13]")} AS user_type, {parse_integer("f[14]", "INT")} AS birth_year, {parse_integer("f[15]", "INT")} AS gender
FROM {BIKE_FIELDS}
"""

LOAD_SAVED_RANKINGS = r"""
WITH compact AS (
    SELECT *, regexp_replace(line_text, '[() ]', '', 'g') AS line FROM saved_lines WHERE file_kind = 'ranking'
), listed AS (
    SELECT *, regexp_extract_all(regexp_extract(line, '[^\[]*$'), '\d+') AS numbers
    FROM compact WHERE regexp_full_match(line, 'u''.*'',\[(\d+,\d+(,\d+,\d+)*)?\]')
)
SELECT file_name, line_no, i::INT AS block_rank, regexp_extract(line_text, '''(.*)''', 1) AS borough,
       numbers[2 * i - 1]::BIGINT AS block_id, numbers[2 * i]::BIGINT AS trip_ends
FROM (SELECT *, unnest(range(1, len(numbers) // 2 + 1)) AS i FROM listed)
WHERE list_count(TRY_CAST(numbers AS BIGINT[])) = len(numbers)
"""
