"""DataFrame helpers for unions, joins and aggregations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.functions.names import make_unique_name, quoted
from edgeloom.functions.types import is_fixed_width

_MAX_BROADCAST_BYTES = 48 * 2**20
_BYTES_PER_VALUE = 8
_BYTES_PER_HASHED_ROW = 48


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with each input's name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def aggregate(
    rows: DataFrame, keys: str | Sequence[str], /, **agg_exprs: str
) -> DataFrame:
    """Group by ``keys``, with one result column per named SQL aggregate."""
    grouped = rows.groupBy(keys if isinstance(keys, str) else list(keys))
    return grouped.agg(
        *(F.expr(f"{sql} AS {quoted(name)}") for name, sql in agg_exprs.items())
    )


def checksum(rows: DataFrame) -> int:
    """Compute an order-independent, null-sensitive checksum. Rows must be distinct."""
    null_flags_sql = ", ".join(f"{quoted(name)} IS NULL" for name in rows.columns)
    return rows.selectExpr(
        f"coalesce(bit_xor(xxhash64(*, {null_flags_sql})), 0)"
    ).first()[0]


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Hide a DataFrame's partitioning from the planner to enable skew join optimization.

    Adaptive query execution splits a skewed join partition only if both sides read directly from a
    shuffle. An aggregate that is already partitioned by the join key doesn't, so this re-emits the
    same rows as new columns with unknown partitioning.
    """
    return aggregated_df.selectExpr("inline(array(struct(*)))")


def left_join_spreading_nulls(
    rows: DataFrame, lookup_df: DataFrame, join_key: str
) -> DataFrame:
    """Left join on ``join_key``, salting null keys to distribute them across tasks."""
    salt_col = make_unique_name("lane", [*rows.columns, *lookup_df.columns])
    salt_expr = f"IF({quoted(join_key)} IS NULL, spark_partition_id(), 0) AS {salt_col}"
    left_df, right_df = (df.selectExpr("*", salt_expr) for df in (rows, lookup_df))
    return left_df.join(right_df, [join_key, salt_col], "left").drop(salt_col)


def fits_broadcast(rows: DataFrame, row_count: int) -> bool:
    """Return whether broadcasts are enabled and the rows are fixed-width and fit the size limit."""
    row_bytes = _BYTES_PER_HASHED_ROW + _BYTES_PER_VALUE * len(rows.schema)
    return (
        row_count * row_bytes <= _MAX_BROADCAST_BYTES
        and all(is_fixed_width(field.dataType) for field in rows.schema)
        and not rows.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")
    )


def top_per_group(
    rows: DataFrame, group_col: str, order: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with a one-based ``position`` column.

    Spark applies the limit before the shuffle, so each task shuffles at most ``k`` rows per group.
    This holds for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    position = F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return rows.withColumn("position", position).filter(f"position <= {k}")
