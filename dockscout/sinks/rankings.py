"""Text writers for rankings, in the line formats consumed by the map job and other analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dockscout.sinks.outputs import overwrite_output

# Characters removed in the compact format.
COMPACT_STRIP_CHARS = "() "


def compact_line(line_col: str) -> Column:
    """``(u'Staten Island', [(12, 7)])`` becomes ``u'StatenIsland',[12,7]``."""
    return F.translate(line_col, COMPACT_STRIP_CHARS, "")


def escape_name(name_col: str) -> Column:
    """Escape apostrophes and backslashes in a name.

    The formatters write names verbatim, so use this when a line has several names that may contain apostrophes.
    """
    return F.regexp_replace(name_col, r"(['\\])", r"\\$1")


def format_grouped_lines(
    ranking: DataFrame,
    group_col: str,
    rank_col: str,
    item_col: str,
    count_col: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """One ``saved_line`` for each group of a top-k ranking: ``(u'Staten Island', [(12, 7), (13, 5)])``."""
    pair = F.format_string(
        "(%s, %s)", _format_literal(ranking, item_col), count_col
    ).alias("pair")
    pairs = F.array_join(
        F.sort_array(F.collect_list(F.struct(rank_col, pair)))["pair"], ", "
    )
    line = F.format_string("(%s, [%s])", _format_literal(ranking, group_col), pairs)
    return ranking.groupBy(*per, group_col).agg(line.alias("saved_line"))


def format_flat_lines(
    ranking: DataFrame, group_col: str, item_col: str, count_col: str
) -> DataFrame:
    """Add one ``saved_line`` per ranked item: ``((12, u'Queens'), 7)``."""
    line = F.format_string(
        "((%s, %s), %s)",
        _format_literal(ranking, item_col),
        _format_literal(ranking, group_col),
        count_col,
    )
    return ranking.withColumn("saved_line", line)


def write_rankings(lines: DataFrame, folder: str, order_by: Sequence[str]) -> None:
    """Write the ``saved_line`` column as text files, overwriting existing output."""
    overwrite_output(lines.orderBy(*order_by).select("saved_line"), folder, "text")


def compact_rankings(
    spark: SparkSession, input_folder: str, output_folder: str
) -> None:
    """Merge the part files of a saved ranking (one line per group) into a single file in the compact format."""
    lines = spark.read.text(input_folder).select(compact_line("value").alias("value"))
    overwrite_output(
        lines.repartition(1).sortWithinPartitions("value"), output_folder, "text"
    )


def _format_literal(ranking: DataFrame, column: str) -> Column:
    is_string = isinstance(ranking.schema[column].dataType, StringType)
    return F.format_string("u'%s'" if is_string else "%s", column)
