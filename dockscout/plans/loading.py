"""Parse raw text into typed rows. The jobs of the same names also write the rows and quarantine malformed input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscout.operators.frames import materialize_lookup
from dockscout.sources import bike, geojson, saved, taxi
from dockscout.sources.tables import BIKE_FIELDS, read_table
from dockscout.storage import materialize

ZONE_PROPERTIES = {**geojson.BLOCK_PROPERTIES, "neighborhood": "string"}
LINES_PER_PAGE = 1 << 20


def merge_csv_lines(
    lines: DataFrame, lines_per_page: int = LINES_PER_PAGE
) -> DataFrame:
    """Concatenate CSV files, keeping only the first header and numbering the lines from 1 as ``merged_no``.

    Files are ordered by month and name. Only the per-page line counts are sorted; each line's number is derived from
    its page's start offset. The lines themselves are shuffled only if some page has gaps in its ``line_no``.
    """
    page_keys = ["file_month", "file_name", "page"]
    paged_lines = lines.withColumn(
        "page", F.expr(f"if(line_no = 1, -1, line_no DIV {lines_per_page})")
    )
    page_aggs = (
        F.count("*").alias("size"),
        F.min("line_no").alias("first"),
        F.max("line_no").alias("last"),
    )
    page_stats = materialize(paged_lines.groupBy(*page_keys).agg(*page_aggs))
    header_file, has_gaps = page_stats.selectExpr(
        "min_by(file_name, struct(file_month, file_name)) FILTER (WHERE page = -1)",
        "any(last - first >= size)",
    ).first()

    output_pages = page_stats.where(
        (F.col("page") >= 0) | (F.col("file_name") == header_file)
    )
    month_offsets = output_pages.groupBy("file_month").agg(
        F.expr("sum(sum(size)) OVER (ORDER BY file_month) - sum(size) AS earlier")
    )
    offset_expr = "earlier + sum(size) OVER (PARTITION BY file_month ORDER BY file_name, page) - size AS start"
    page_offsets = materialize_lookup(
        output_pages.join(month_offsets, "file_month").selectExpr(
            *page_keys, "first", offset_expr
        )
    )
    position_expr = "line_no - first + 1"
    if has_gaps:
        position_expr = (
            f"row_number() OVER (PARTITION BY {', '.join(page_keys)} ORDER BY line_no)"
        )
    return paged_lines.join(page_offsets, page_keys).selectExpr(
        f"start + {position_expr} AS merged_no", "file_name", "line_no", "line_text"
    )


def merge_bike_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the monthly bike CSV files into one dataset with a single header, leaving all other lines unchanged.

    The job of the same name in ``jobs.loading`` runs this from raw files and writes its output.
    """
    return merge_csv_lines(read_table(spark, data_dir, "bike_lines"))


def load_taxi_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw taxi lines into typed trips, dropping headers, blank lines and malformed lines.

    The job of the same name in ``jobs.loading`` runs this from raw files and writes its output.
    """
    return taxi.parse_trips(read_table(spark, data_dir, "taxi_lines")).select(
        "file_name",
        "line_no",
        "file_month",
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        "passenger_count",
        *taxi.RANKING_FIELDS,
        "total_amount",
    )


def load_bike_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw bike lines into typed rides, handling all of the feed's quoting styles and timestamp formats.

    The job of the same name in ``jobs.loading`` runs this from raw files and writes its output.
    """
    return bike.parse_rides(read_table(spark, data_dir, "bike_lines")).select(
        "file_name", "line_no", *BIKE_FIELDS
    )


def load_zone_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse downloaded GeoJSON files into one zone table, repairing the stray comma found in map exports.

    The job of the same name in ``jobs.loading`` runs this from raw files and writes its output.
    """
    collections = geojson.parse_collections(read_table(spark, data_dir, "layer_files"))
    return geojson.explode_zones(collections, ZONE_PROPERTIES).select(
        "file_name",
        "zone_pos",
        "objectid",
        "geoid",
        "neighborhood",
        "geom_type",
        "coordinates",
        "repaired",
    )


def load_saved_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse saved ranking text, in plain or compact format, back into rows.

    The job of the same name in ``jobs.loading`` runs this from raw files and writes its output.
    """
    return saved.parse_ranking_entries(
        read_table(spark, data_dir, "saved_lines").where("file_kind = 'ranking'")
    )
