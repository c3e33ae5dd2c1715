"""Schemas and readers for the Parquet tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockscout.functions.shapes import SHAPE_TYPE

# The fields of each feed, in CSV column order.
TAXI_FIELDS = {
    "vendor_id": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "double",
    "pickup_longitude": "double",
    "pickup_latitude": "double",
    "rate_code": "int",
    "store_and_fwd_flag": "string",
    "dropoff_longitude": "double",
    "dropoff_latitude": "double",
    "payment_type": "string",
    "fare_amount": "double",
    "surcharge": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "total_amount": "double",
}
BIKE_FIELDS = {
    "trip_duration": "int",
    "start_time": "timestamp_ntz",
    "stop_time": "timestamp_ntz",
    "start_station_id": "bigint",
    "start_station_name": "string",
    "start_latitude": "double",
    "start_longitude": "double",
    "end_station_id": "bigint",
    "end_station_name": "string",
    "end_latitude": "double",
    "end_longitude": "double",
    "bike_id": "bigint",
    "user_type": "string",
    "birth_year": "int",
    "gender": "int",
}
STATION_FIELDS = {
    "station_id": "bigint",
    "station_name": "string",
    "available_docks": "int",
    "total_docks": "int",
    "latitude": "double",
    "longitude": "double",
    "status_value": "string",
    "available_bikes": "int",
}

_LINE_FIELDS = {
    "file_name": "string",
    "line_no": "bigint",
    "file_month": "string",
    "line_text": "string",
}
_ZONE_FIELDS = {"zone_pos": "bigint", "geom_type": "string", "coordinates": SHAPE_TYPE}
_BLOCK_FIELDS = {
    "objectid": "bigint",
    "geoid": "string",
    "props": "string",
    **_ZONE_FIELDS,
}

TABLE_SCHEMAS = {
    "taxi_trips": {"trip_id": "bigint", "file_month": "string", **TAXI_FIELDS},
    "bike_trips": {"ride_id": "bigint", "file_month": "string", **BIKE_FIELDS},
    "taxi_lines": _LINE_FIELDS,
    "bike_lines": _LINE_FIELDS,
    "stations": STATION_FIELDS,
    "blocks": _BLOCK_FIELDS,
    "block_outlines": _BLOCK_FIELDS,
    "region_blocks": _BLOCK_FIELDS,
    "boroughs": {"boroname": "string", **_ZONE_FIELDS},
    "neighborhoods": {"neighborhood": "string", "borough": "string", **_ZONE_FIELDS},
    "saved_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "file_kind": "string",
        "line_text": "string",
    },
    "layer_files": {"file_name": "string", "file_text": "string"},
}


def get_schema_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in TABLE_SCHEMAS[table].items()
    )


def get_table_path(data_dir: str, table: str) -> str:
    """Return a table's path, which may be a single file or a folder of files."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` with its declared schema."""
    return spark.read.schema(get_schema_ddl(table)).parquet(
        get_table_path(data_dir, table)
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables from ``data_dir`` and return them in the requested order."""
    return [read_table(spark, data_dir, table) for table in tables]
