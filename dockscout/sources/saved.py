"""Readers for the text output of earlier runs: plain or compacted rankings, and lists of served blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscout.functions.text import is_blank, parse_integer
from dockscout.operators.frames import with_columns_evaluated_once
from dockscout.sinks.rankings import compact_line
from dockscout.sources.lines import read_lines

# Matches a compacted ranking line, u'NAME',[id,count,id,count,...], and captures the list as group 1.
_RANKING_LINE_PATTERN = r"(?s)^u'.*',(\[(?:\d++,\d++(?:,\d++,\d++)*+)?\])\z"


def read_rankings(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read plain or compacted ranking files and parse them with ``parse_ranking_entries``."""
    return parse_ranking_entries(read_lines(spark, paths))


def read_block_ids(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lists of served blocks and parse them with ``parse_block_ids``."""
    return parse_block_ids(read_lines(spark, paths, numbered=False))


def parse_ranking_entries(lines: DataFrame) -> DataFrame:
    """Explode each valid ranking line into one row per (block, count) pair. Borough names are kept verbatim."""
    block_rank_sql = "explode(sequence(1, int(size(numbers) / 2))) AS block_rank"
    return (
        _parse_rankings(lines)
        .where("size(numbers) > 0")
        .selectExpr("*", block_rank_sql)
        .selectExpr(
            "file_name",
            "line_no",
            "block_rank",
            "borough",
            "numbers[2 * block_rank - 2] AS block_id",
            "numbers[2 * block_rank - 1] AS trip_ends",
        )
    )


def get_malformed_rankings(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines that are not valid rankings."""
    malformed_lines = _parse_rankings(lines.where(~is_blank(F.col("line_text")))).where(
        "numbers IS NULL"
    )
    return malformed_lines.selectExpr(
        "file_name", "line_no", "'not_a_ranking' AS reason", "line_text"
    )


def _parse_rankings(lines: DataFrame) -> DataFrame:
    """Add ``borough`` and ``numbers``. The latter is null if the line is not a ranking or a value overflows bigint."""
    list_text = F.nullif(
        F.regexp_extract(compact_line("line_text"), _RANKING_LINE_PATTERN, 1), F.lit("")
    )
    parsed = with_columns_evaluated_once(
        lines,
        borough=F.regexp_extract("line_text", r"(?s)'(.*)'", 1),
        numbers=F.regexp_extract_all(list_text, F.lit(r"(\d+)")).try_cast(
            "array<bigint>"
        ),
    )
    return parsed.withColumn(
        "numbers", F.expr("if(array_compact(numbers) = numbers, numbers, NULL)")
    )


def parse_block_ids(lines: DataFrame) -> DataFrame:
    """Parse one ``block_id`` from each integer line. Duplicates are kept because each represents one station."""
    trimmed = with_columns_evaluated_once(
        lines, text=F.regexp_replace("line_text", r"(?U)^\s+|\s+\z", "")
    )
    return trimmed.select(parse_integer(F.col("text")).alias("block_id")).dropna()
