"""Helpers for building small test DataFrames and comparing results."""

import math
from datetime import datetime

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockscout.sources.tables import TABLE_SCHEMAS, get_schema_ddl

also_on_odd_city = pytest.mark.parametrize(
    "data_dir", ["sample", "odd_city"], indirect=True
)


def connect(data_dir):
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        connection.sql(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
    return connection


def frame(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def table(spark, name, rows):
    return frame(spark, get_schema_ddl(name), rows)


def layer(spark, shapes, name="blocks", **columns):
    """Create a zone layer with ``zone_pos`` numbered from 0 and ``objectid`` numbered from 1."""
    rows = [
        {
            "zone_pos": pos,
            "objectid": pos + 1,
            "geoid": "01" * 6,
            "props": "{}",
            "coordinates": shape,
        }
        | {"geom_type": "Polygon" if len(shape) == 1 else "MultiPolygon"}
        | {column: values[pos] for column, values in columns.items()}
        for pos, shape in enumerate(shapes)
    ]
    return table(spark, name, rows)


def lines(spark, texts, file_name="file.csv", month="2014-01"):
    return table(
        spark,
        "taxi_lines",
        [
            (file_name, line_no, month, text)
            for line_no, text in enumerate(texts, start=1)
        ],
    )


def trip(
    trip_id, pickup, dropoff=None, miles=0.5, time=None, month="2014-01", **columns
):
    coordinate_columns = (
        "pickup_longitude",
        "pickup_latitude",
        "dropoff_longitude",
        "dropoff_latitude",
    )
    row = {
        "trip_id": trip_id,
        "file_month": month,
        "trip_distance": miles,
        "pickup_datetime": time and at(time),
    }
    return (
        row | dict(zip(coordinate_columns, (*pickup, *(dropoff or pickup)))) | columns
    )


def make_ride(ride_id, start=None, end=None, time=None, month="2014-01", **columns):
    row = {"ride_id": ride_id, "file_month": month, "start_time": time and at(time)}
    return row | {"start_station_id": start, "end_station_id": end} | columns


def at(text):
    return datetime.fromisoformat(text)


def ring(*vertices):
    return [[float(x), float(y)] for x, y in (*vertices, vertices[0])]


def box(west, south, east, north):
    return ring((west, south), (east, south), (east, north), (west, north))


def sorted_rows(result):
    rows = result.collect() if hasattr(result, "collect") else result
    return sorted(
        map(tuple, rows),
        key=lambda row: [(value is None, _sort_key(value)) for value in row],
    )


def assert_same_rows(actual, expected, rel=1e-9):
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[:10],
        expected_rows[:10],
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if not all(_values_match(x, y, rel) for x, y in zip(a, b, strict=True))
    ]
    assert not mismatches, mismatches[:5]


def _sort_key(value):
    return float(f"{value:.7g}") if isinstance(value, float) else value


def _values_match(a, b, rel):
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-18)
    return a == b
