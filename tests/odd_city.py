"""Generate a small synthetic city full of edge cases: ties, nulls, duplicates, boundary points and malformed lines.

Coordinates lie on a grid whose step is exactly representable in binary, so points on diagonal edges have no rounding error.
"""

import csv
import io
import random
from datetime import timedelta
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockscout.sources.tables import BIKE_FIELDS, TAXI_FIELDS, get_schema_ddl
from tests.helpers import at, box, ring

STEP_DEGREES = 2.0**-11
GRID_SIZE = 48
MONTHS = ["2013-11", "2013-12", "2014-01", "2014-03"]
BOROUGHS = ["Manhattan", "Queens", "Bronx", "Brooklyn", "Staten Island", "queens"]
NAMES = [
    "Docks",
    "docks",
    "Docks ",
    "Hell's Gate, East",
    'The "Flats"',
    "Café",
    "Ａ wide",
    "\U0001f6b2 lane",
]
# Timestamps near year, week and month boundaries, and at the daylight saving time gap.
BASE_TIMESTAMPS = [
    at(text)
    for text in (
        "2013-12-31 23:30",
        "2013-11-03 23:30",
        "2014-02-28 23:30",
        "2014-03-09 01:45",
    )
]


def write_tables(output_dir, seed=0):
    rng = random.Random(seed)
    shapes = _make_block_shapes(rng)
    stations = _make_stations(rng)
    tables = {
        "blocks": _make_block_layer(rng, shapes),
        "block_outlines": _make_block_layer(rng, shapes),
        "region_blocks": _make_block_layer(rng, shapes),
        "boroughs": [
            _make_zone(i, _make_borough_shape(i), boroname=name)
            for i, name in enumerate(BOROUGHS)
        ],
        "neighborhoods": [
            _make_zone(
                i,
                _make_neighborhood_shape(rng),
                neighborhood=rng.choice(NAMES),
                borough=rng.choice([None, *BOROUGHS]),
            )
            for i in range(14)
        ],
        "stations": stations,
        "taxi_trips": _trips(rng),
        "bike_trips": _make_rides(rng, stations),
        "taxi_lines": _make_csv_lines(rng, _trips(rng), TAXI_FIELDS, quoted=False),
        "bike_lines": _make_csv_lines(
            rng, _make_rides(rng, stations), BIKE_FIELDS, quoted=True
        ),
        "saved_lines": _make_saved_lines(rng),
        "layer_files": [],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        schema = to_arrow_schema(StructType.fromDDL(get_schema_ddl(name)))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )


def _to_degrees(x, y):
    return [-74 + x * STEP_DEGREES, 40.75 + y * STEP_DEGREES]


def _make_zone(zone_pos, shape, **columns):
    coordinates = [
        [[_to_degrees(*vertex) for vertex in linear_ring] for linear_ring in polygon]
        for polygon in shape
    ]
    geom_type = "Polygon" if len(shape) == 1 else "MultiPolygon"
    return {
        "zone_pos": zone_pos,
        "geom_type": geom_type,
        "coordinates": coordinates,
        **columns,
    }


def _make_block_shapes(rng):
    """Generate squares, triangle pairs, squares with a hole or an enclave, and gaps. Two opposite corners form one block."""
    shapes = []
    for x in range(0, GRID_SIZE, 4):
        for y in range(0, GRID_SIZE, 4):
            a, b, c, d, _ = square = box(x, y, x + 4, y + 4)
            hole = rng.choice(
                [
                    box(x + 1, y + 1, x + 3, y + 3),
                    ring(a, (x + 3, y + 1), (x + 1, y + 3)),
                ]
            )
            triangles = [[[ring(a, b, c)]], [[ring(a, c, d)]]]
            solid = [[[square]]]
            with_hole = [[[square, hole]]]
            with_enclave = [[[square, hole]], [[hole]]]
            shapes += rng.choice([solid, solid, triangles, with_hole, with_enclave, []])
    return [shapes[0] + shapes[-1], *shapes[1:-1]]


def _make_block_layer(rng, shapes):
    def randomize_ring(closed_ring):
        """Return an equivalent ring with edge midpoints, a random start and orientation, and one duplicate vertex."""
        vertices = [
            v
            for a, b in pairwise(closed_ring)
            for v in (a, [(a[0] + b[0]) / 2, (a[1] + b[1]) / 2])
        ]
        start = 2 * rng.randrange(len(closed_ring) - 1)
        return ring(*(vertices[start:] + vertices[: start + 1])[:: rng.choice([1, -1])])

    rows = []
    for i, (zone_pos, shape) in enumerate(
        zip(rng.sample(range(9999), len(shapes)), shapes)
    ):
        ids = {
            "objectid": i if i % 7 < 6 else 2**53 + i,
            "geoid": f"000{i // 70:02d}{i // 30 + i % 2:06d}1",
        }
        rows.append(
            _make_zone(
                zone_pos,
                [list(map(randomize_ring, polygon)) for polygon in shape],
                props="{}",
                **ids,
            )
        )
    return rng.sample(rows, len(rows) - 5)


def _make_borough_shape(index):
    """Return a borough shape that slightly overlaps its eastern neighbor, cuts through blocks and has a hole."""
    west = 8 * index - 1
    return [
        [
            box(west, 0, west + 9, GRID_SIZE - 2),
            ring((west + 2, 20), (west + 4, 16), (west + 6, 20), (west + 4, 24)),
        ]
    ]


def _make_neighborhood_shape(rng):
    x = rng.randrange(-8, GRID_SIZE - 8)
    y = rng.randrange(-8, GRID_SIZE - 8)
    return [
        [ring((x, y), (x + 20, y), (x + 20, y + 20), (x + 10, y + 10), (x, y + 20))]
    ]


def _inject_nulls(rng, row, required_columns):
    return {
        name: None if name not in required_columns and rng.random() < 0.03 else value
        for name, value in row.items()
    }


def _random_position(rng):
    """Return a random position, skewed so that a third of all positions fall on a single hotspot."""
    outliers = [
        (0.0, 0.0),
        (0.0, 40.75),
        (40.75, -74.0),
        (-740.0, 40.75),
        (-74.0, 90.0),
        (180.0, -33.0),
    ]
    grid_point = _to_degrees(
        rng.randint(-4, GRID_SIZE + 4), rng.randint(-4, GRID_SIZE + 4)
    )
    return rng.choices(
        [_to_degrees(26, 30), grid_point, rng.choice(outliers)], [10, 19, 1]
    )[0]


def _random_timestamp(rng):
    return rng.choice(BASE_TIMESTAMPS) + timedelta(
        days=rng.choice([0, 0, 0, -90, 1, 89]), minutes=5 * rng.randrange(16)
    )


def _make_stations(rng):
    rows = []
    for i in range(14):
        position = (
            _to_degrees(rng.randrange(0, 16, 2), rng.randrange(0, 24, 2))
            if i
            else (0.0, 0.0)
        )
        row = {
            "station_id": i % 11,
            "station_name": rng.choice(NAMES),
            "total_docks": 20,
        }
        row |= dict(
            zip(("longitude", "latitude"), position),
            status_value=rng.choice(["In Service", "Planned"]),
        )
        rows.append(_inject_nulls(rng, row, ["station_id"]))
    return [*rows, rows[3], rows[4] | {"station_id": 40}, {"station_id": 41}]


def _trips(rng):
    rows = []
    for trip_id in range(900):
        start = _random_timestamp(rng)
        miles = rng.choice([-1.0, 0.0, 0.3, 0.3, 0.7, 1.0, 1.0, 1.01, 2.0, 2.5])
        times = start, start + timedelta(minutes=rng.randint(-1, 30))
        values = [
            rng.choice(["A", "a"]),
            *times,
            1,
            miles,
            *_random_position(rng),
            1,
            "N",
            *_random_position(rng),
            "CRD",
            *[5.0] * 6,
        ]
        row = _inject_nulls(rng, dict(zip(TAXI_FIELDS, values, strict=True)), [])
        if rows and rng.random() < 0.1:
            row = rng.choice(rows) | {"tip_amount": rng.choice([None, 2.0])}
        rows += [
            row | {"trip_id": trip_id, "file_month": rng.choice(MONTHS)}
        ] * rng.choice([1, 1, 1, 3])
    return rows


def _make_rides(rng, stations):
    def random_endpoint():
        station = rng.choice(
            [
                *stations,
                *stations[5:6] * 8,
                {"station_id": 77, "station_name": "Unlisted"},
            ]
        )
        position = (
            _random_position(rng)
            if rng.random() < 0.2
            else (station.get("longitude"), station.get("latitude"))
        )
        return station["station_id"], station.get("station_name"), *position[::-1]

    rows = []
    for ride_id in range(700):
        start = _random_timestamp(rng)
        minutes = rng.choice([-5, 0, 5, 5, 10, 15, 3000])
        rider = (
            max(rng.randrange(-5, 10), 0),
            rng.choice(["Customer", "Subscriber", "customer"]),
            1980,
            0,
        )
        values = [
            60 * minutes,
            start,
            start + timedelta(minutes=minutes),
            *random_endpoint(),
            *random_endpoint(),
            *rider,
        ]
        row = _inject_nulls(rng, dict(zip(BIKE_FIELDS, values, strict=True)), [])
        rows += [
            row
            | {"ride_id": ride_id, "file_month": rng.choice([*MONTHS[1:], "2015-01"])}
        ] * rng.choice([1, 1, 2])
    return rows


def _make_csv_lines(rng, records, field_names, quoted):
    def to_dirty_csv_line(record):
        fields = [
            "" if record[name] is None else str(record[name]) for name in field_names
        ]
        corrupt_index = rng.randrange(len(fields))
        dirty_values = [
            " ",
            "NaN",
            "1d",
            "\\N",
            "2/3/2014 4:05",
            "2014-02-30 00:00:00",
            f" {fields[corrupt_index]} ",
        ]
        fields[corrupt_index] = rng.choice(
            [fields[corrupt_index], rng.choice(dirty_values)]
        )
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=(
                csv.QUOTE_ALL if quoted and rng.random() < 0.7 else csv.QUOTE_MINIMAL
            ),
        ).writerow(fields)
        line = buffer.getvalue().rstrip("\r\n")
        return rng.choice(
            [
                *[line] * 15,
                line[: rng.randrange(len(line))],
                line + ",x",
                "",
                "  ",
                ",".join(field_names),
            ]
        )

    rows = []
    keyed_lines = sorted(
        ((record["file_month"], rng.choice("aB")), to_dirty_csv_line(record))
        for record in records
    )
    for (month, prefix), group in groupby(keyed_lines, key=lambda pair: pair[0]):
        texts = [text for _, text in group]
        for line_no, text in enumerate(rng.sample(texts, len(texts)), start=1):
            rows.append(
                {
                    "file_name": f"{prefix}{month}",
                    "line_no": line_no,
                    "file_month": month,
                    "line_text": text,
                }
            )
    return rows


def _make_saved_lines(rng):
    def ranking():
        line = f"(u'{rng.choice(BOROUGHS + NAMES)}', {[(rng.randrange(25), 9) for _ in range(rng.randrange(5))]})"
        return rng.choice(
            [
                line,
                line,
                line.translate(str.maketrans("", "", "() ")),
                line[:-3],
                "done",
                "",
            ]
        )

    def served():
        return rng.choice(
            [f"{rng.randrange(25)}", f" {rng.randrange(25)}\t", "-1", "None", ""]
        )

    return [
        {
            "file_name": f"{prefix}_{make_line.__name__}",
            "line_no": line_no,
            "file_kind": make_line.__name__,
            "line_text": make_line(),
        }
        for make_line in (ranking, served)
        for prefix in "aBc"
        for line_no in range(1, 25)
    ]
