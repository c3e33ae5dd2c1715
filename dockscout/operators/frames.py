"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from dockscout.settings import get_broadcast_limit, get_fixed_partition_count
from dockscout.storage import materialize

_MAX_PARTITIONS = 10**8


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row.

    Catalyst inlines a projected expression into every filter and join condition that uses it, which would split or
    parse the same line repeatedly. Generator output is not inlined.
    """
    columns_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(columns_struct)))


def add_codegen_barrier(rows: DataFrame) -> DataFrame:
    """Break whole-stage codegen without adding a shuffle or blocking predicate pushdown or column pruning.

    Spark fuses a chain of joins into one method, and the JVM does not JIT-compile methods over 8 KB, which makes them
    ten times slower. Coalescing to more partitions than the input has is otherwise a no-op.
    """
    return rows.coalesce(_MAX_PARTITIONS)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores, by ``keys`` if given. Use before CPU-heavy work that outweighs the shuffle cost."""
    return rows.repartition(get_fixed_partition_count(rows.sparkSession), *keys)


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join and hint a broadcast or sort-merge join based on its estimated size."""
    lookup_df = materialize(rows)
    return with_join_hint(
        lookup_df, lookup_df.agg(estimate_total_bytes(lookup_df)).first()[0]
    )


def with_join_hint(rows: DataFrame, size_in_bytes: int) -> DataFrame:
    """Hint a broadcast join up to the configured size limit, otherwise a sort-merge join, where Spark handles skew."""
    return rows.hint(
        "broadcast"
        if size_in_bytes <= get_broadcast_limit(rows.sparkSession)
        else "merge"
    )


def estimate_total_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``rows`` in bytes."""
    row_size = " + ".join(
        _value_size_sql(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    return F.expr(f"coalesce(sum(8L + {row_size}), 0)")


def _value_size_sql(value: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _value_size_sql(f"{value}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        item_size = _value_size_sql("item", data_type.elementType)
        return f"24 + coalesce(aggregate({value}, 0L, (size, item) -> size + {item_size}), 0)"
    return "8"
