"""Shared SQL fragments for the DuckDB reference queries in the ``*_sql`` modules.

The reference queries favor simplicity, using ray casting, all-pairs distances and single window functions.
They share no logic with the Spark jobs, and the tests compare the two. Most fragments are lists of CTEs.
"""

from __future__ import annotations

IS_SHORT_TRIP = "trip_distance > 0 AND trip_distance <= 1"

# Layer name -> (table, zone identifier column, whether points on edges or in holes count as outside).
_LAYERS = {
    "block": ("blocks", "objectid", False),
    "outline": ("block_outlines", "objectid", False),
    "borough": ("boroughs", "boroname", True),
    "hood": ("neighborhoods", "neighborhood", True),
    "stated": ("neighborhoods", "borough", True),
}

TAXI_TRIPS = """(SELECT *, 'taxi' AS feed, pickup_longitude AS x1, pickup_latitude AS y1,
                  dropoff_longitude AS x2, dropoff_latitude AS y2 FROM taxi_trips)"""
BIKE_TRIPS = """(SELECT *, 'bike' AS feed, start_longitude AS x1, start_latitude AS y1,
                  end_longitude AS x2, end_latitude AS y2 FROM bike_trips)"""
SHORT_TAXI_TRIPS = f"(FROM {TAXI_TRIPS} WHERE {IS_SHORT_TRIP})"
ALL_TRIPS = f"(FROM {TAXI_TRIPS} UNION ALL BY NAME FROM {BIKE_TRIPS})"
SHORT_TAXI_AND_BIKE_TRIPS = (
    f"(FROM {SHORT_TAXI_TRIPS} UNION ALL BY NAME FROM {BIKE_TRIPS})"
)
IN_COMMON_MONTH = "file_month IN (SELECT file_month FROM taxi_trips INTERSECT SELECT file_month FROM bike_trips)"


def number(text: str) -> str:
    is_decimal = f"regexp_full_match({text}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')"
    return f"CASE WHEN {is_decimal} AND isfinite(TRY_CAST(trim({text}) AS DOUBLE)) THEN trim({text})::DOUBLE END"


def parse_integer(text: str, data_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({text}) AS {data_type}) END"


def usable(lon: str, lat: str) -> str:
    return f"(abs({lon}) <= 180 AND abs({lat}) < 90 AND NOT ({lon} = 0 AND {lat} = 0))"


def miles(x1: str = "x1", y1: str = "y1", x2: str = "x2", y2: str = "y2") -> str:
    return f"""(2 * 3956 * asin(sqrt(least(1, abs(pow(sin(radians({y2} - {y1}) / 2), 2)
               + cos(radians({y1})) * cos(radians({y2})) * pow(sin(radians({x2} - {x1}) / 2), 2))))))"""


def to_state_plane(lon: str, lat: str) -> str:
    """Return SQL for ``[easting, northing]`` in EPSG:2263 feet, using the standard Lambert conformal conic formulas."""
    e = "sqrt(2 / 298.257222101 - pow(1 / 298.257222101, 2))"

    def m(degrees: str) -> str:
        return f"(cos(radians({degrees})) / sqrt(1 - pow({e} * sin(radians({degrees})), 2)))"

    def t(degrees: str) -> str:
        ratio = (
            f"(1 - {e} * sin(radians({degrees}))) / (1 + {e} * sin(radians({degrees})))"
        )
        return f"(tan(pi() / 4 - radians({degrees}) / 2) / pow({ratio}, {e} / 2))"

    north_parallel = "41 + 2 / 60"
    south_parallel = "40 + 40 / 60"
    origin_lat = "40 + 10 / 60"
    n = f"(ln({m(north_parallel)} / {m(south_parallel)}) / ln({t(north_parallel)} / {t(south_parallel)}))"

    def rho(degrees: str) -> str:
        return f"(6378137 * {m(north_parallel)} / {n} * pow({t(degrees)} / {t(north_parallel)}, {n}))"

    theta = f"{n} * radians(CASE WHEN {lon} > 106 THEN {lon} - 286 ELSE {lon} + 74 END)"
    return f"""[(300000 + {rho(lat)} * sin({theta})) * 3937 / 1200,
                ({rho(origin_lat)} - {rho(lat)} * cos({theta})) * 3937 / 1200]"""


TAXI_FIELDS = f"""(
    SELECT *, {number("f[5]")} AS trip_distance, {number("f[6]")} AS x1, {number("f[7]")} AS y1,
           {number("f[10]")} AS x2, {number("f[11]")} AS y2
    FROM (SELECT *, string_split(line_text, ',') AS f FROM taxi_lines))"""
PARSED_TAXI_TRIPS = f"(FROM {TAXI_FIELDS} WHERE NOT starts_with(line_text, 'vendor_id') AND x1 + y1 + x2 + y2 IS NOT NULL)"
BIKE_FIELDS = """(
    SELECT *, list_transform(raw, lambda v: CASE WHEN starts_with(v, '"')
               THEN replace(regexp_extract(v, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE v END) AS f
    FROM (SELECT *, regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1) AS raw FROM bike_lines)
    WHERE line_no > 1 AND len(raw) >= 11)"""


def edges(table: str) -> str:
    """Return a subquery with one row per ring edge, ``(ax, ay)`` to ``(bx, by_)``, plus the table's other columns."""
    return f"""(
        SELECT * EXCLUDE (ring, i), ring[i][1] AS ax, ring[i][2] AS ay, ring[i + 1][1] AS bx, ring[i + 1][2] AS by_
        FROM (SELECT *, unnest(range(1, len(ring))) AS i
              FROM (SELECT * EXCLUDE (polygon), unnest(polygon) AS ring, generate_subscripts(polygon, 1) AS ring_no
                    FROM (SELECT * EXCLUDE (coordinates), unnest(coordinates) AS polygon,
                                 generate_subscripts(coordinates, 1) AS polygon_no FROM {table}))))"""


def containing_zones(points: str, layer: str) -> str:
    """Return a subquery matching each distinct ``x``, ``y`` to every containing zone's ``zone_pos`` and ``zone``."""
    table, zone_col, strict = _LAYERS[layer]
    cross_product = "((bx - ax) * (y - ay) - (by_ - ay) * (x - ax))"
    boundary_filter = (
        f"NOT bool_or({cross_product} = 0 AND x BETWEEN least(ax, bx) AND greatest(ax, bx))"
        if strict
        else "true"
    )
    return f"""(
        SELECT DISTINCT x, y, zone_pos, {zone_col} AS zone
        FROM (SELECT DISTINCT x, y FROM {points}) JOIN (
            SELECT *, unnest(range(floor(south * 1000)::BIGINT, floor(north * 1000)::BIGINT + 1)) AS band
            FROM (SELECT *, least(ay, by_) AS south, greatest(ay, by_) AS north,
                         min(ax) OVER (PARTITION BY zone_pos) AS west, max(ax) OVER (PARTITION BY zone_pos) AS east
                  FROM {edges(table)} WHERE {strict} OR ring_no = 1)
        ) ON band = floor(y * 1000) AND y BETWEEN south AND north AND x BETWEEN west AND east
        GROUP BY x, y, zone_pos, {zone_col}, polygon_no
        HAVING count_if(y < north AND {cross_product} * sign(by_ - ay) > 0) % 2 = 1 AND {boundary_filter})"""


def first_containing_zone(points: str, layer: str) -> str:
    return f"(SELECT x, y, first(zone ORDER BY zone_pos) AS zone FROM {containing_zones(points, layer)} GROUP BY x, y)"


def placed(trips: str, *layers: str) -> str:
    """Return CTEs that geocode both ends of each trip against the given layers.

    ``placed`` has one row per trip, with zone columns such as ``block1`` and ``block2``. ``ends`` unpivots it to
    two rows per trip, with zone columns such as ``block``.
    """
    points = "(SELECT x1 AS x, y1 AS y FROM trips UNION ALL SELECT x2, y2 FROM trips)"
    lookup_ctes = "".join(
        f"{layer}_at AS MATERIALIZED {first_containing_zone(points, layer)}, "
        for layer in layers
    )
    zone_cols = [f"{layer}{end}" for layer in layers for end in (1, 2)]
    joins = " ".join(
        f"LEFT JOIN {layer}_at AS at_{layer}{end}(x{end}, y{end}, {layer}{end}) USING (x{end}, y{end})"
        for layer in layers
        for end in (1, 2)
    )
    ends_query = " UNION ALL ".join(
        f"SELECT *, '{end_type}' AS trip_end, {', '.join(f'{name}{end} AS {name}' for name in ('x', 'y', *layers))}"
        " FROM placed"
        for end, end_type in ((1, "pickup"), (2, "dropoff"))
    )
    is_geocoded = " AND ".join(
        ["true", *(f"{zone_col} IS NOT NULL" for zone_col in zone_cols)]
    )
    return f"""trips AS MATERIALIZED {trips}, {lookup_ctes}
        placed AS MATERIALIZED (SELECT *, {is_geocoded} AS located FROM trips {joins}), ends AS ({ends_query})"""


def docked(layer: str = "block") -> str:
    """Return the ``docked`` CTE: every ``stations`` row with its containing zone in ``layer`` as ``block``."""
    points = "(SELECT longitude AS x, latitude AS y FROM stations)"
    return f"""docked AS (SELECT stations.*, zone AS block
                         FROM stations LEFT JOIN {first_containing_zone(points, layer)} ON x = longitude AND y = latitude)"""


def neighbors_cte(table: str = "blocks") -> str:
    """Return CTEs for ``neighbors``: adjacent zones ``a`` and ``b`` and their ``border_length``, in both directions."""
    return f"""
    sides AS (SELECT DISTINCT objectid, least([ax, ay], [bx, by_]) AS p, greatest([ax, ay], [bx, by_]) AS q
              FROM {edges(table)} WHERE p <> q),
    neighbors AS (SELECT s.objectid AS a, t.objectid AS b, sum(list_distance(p, q)) AS border_length
                  FROM sides s JOIN sides t USING (p, q) WHERE a <> b GROUP BY a, b)"""


SERVED_BLOCKS_SUBQUERY = "(SELECT block FROM docked WHERE block IS NOT NULL)"
# The ``demand`` CTE lists every block with its count of short-trip ends.
DEMAND_CTES = f"""{placed(SHORT_TAXI_TRIPS, "block")},
    demand AS (SELECT objectid AS block, count(trip_end) AS trip_ends
               FROM blocks LEFT JOIN ends ON objectid = block GROUP BY objectid)"""


def top_blocks(
    partition_cols: str = "", where: str = "located", count: str = "trip_ends"
) -> str:
    """Return a subquery of the top ten blocks by ``ends`` row count, per ``partition_cols`` and borough.

    ``partition_cols`` must be empty or end with a comma.
    """
    return f"""(
        SELECT {partition_cols} borough, row_number() OVER (PARTITION BY {partition_cols} borough ORDER BY count(*) DESC, block)::INT
               AS block_rank, block AS block_id, count(*) AS {count}
        FROM ends WHERE {where} GROUP BY {partition_cols} borough, block QUALIFY block_rank <= 10)"""
