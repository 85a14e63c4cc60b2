"""Dense row numbers and running totals without a global or per-key window.

Both use two phases. Each task processes its own range partition, and the partition totals are
collected to compute starting offsets. The driver receives only one number per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.functions.names import make_unique_name, quoted
from edgeloom.functions.values import long_array_literal
from edgeloom.plans.combine import aggregate, prepare_for_skew_join
from edgeloom.plans.parallel import get_shuffle_partitions, choose_task_count
from edgeloom.plans.scratch import materialize_ordered

# monotonically_increasing_id() stores the row number within each partition in the lower 33 bits.
_ROW_BITS = 33
_RANGE_CHUNK_SIZE = 65_536


class NumberedRows(NamedTuple):
    """A DataFrame with rows numbered from 0 to ``size - 1``."""

    rows: DataFrame
    size: int


@dataclass(frozen=True)
class IndexBlocks:
    """A dense index range split into ``count`` contiguous blocks of ``length``, one per task."""

    count: int
    length: int

    @classmethod
    def of(cls, df: DataFrame, row_count: int) -> IndexBlocks:
        """Compute the block layout for rows numbered from 0 to ``row_count - 1``."""
        block_count = choose_task_count(df.sparkSession, row_count)
        return cls(block_count, max(1, ceil(row_count / block_count)))

    def containing(self, index_expr: str) -> str:
        """Return a SQL expression that maps an index to its block id."""
        return f"CAST({index_expr} DIV {self.length} AS INT)"


def number_rows(
    df: DataFrame, order: Sequence[str | Column], output_col: str
) -> NumberedRows:
    """Prepend a zero-based row number column ``output_col``, sorted by ``order``.

    Column names sort ascending with nulls last, and ties get consecutive numbers. The rows are
    range-sorted once and materialized, so their numbers are stable across task retries. The input
    partition id is a range partitioning tiebreaker, so even a hot sort key spans multiple tasks.
    Each output partition holds consecutive numbers in order.
    """
    sort_keys = _sort_keys(order)
    input_cols = [quoted(column) for column in df.columns]
    input_partition_col = make_unique_name("origin", df.columns)
    row_number_col = quoted(output_col)
    sorted_df = materialize_ordered(
        df.selectExpr("*", f"spark_partition_id() AS {input_partition_col}")
        .repartitionByRange(*sort_keys, input_partition_col)
        .sortWithinPartitions(*sort_keys)
        .selectExpr(f"monotonically_increasing_id() AS {row_number_col}", *input_cols)
    )
    partition_expr = f"CAST(shiftright({row_number_col}, {_ROW_BITS}) AS INT)"
    partition_sizes = dict(sorted_df.groupBy(F.expr(partition_expr)).count().collect())
    dense_id_expr = f"{_slice_offsets_sql(partition_sizes)}[{partition_expr}] + ({row_number_col} & {(1 << _ROW_BITS) - 1}L)"
    return NumberedRows(
        sorted_df.selectExpr(f"{dense_id_expr} AS {row_number_col}", *input_cols),
        sum(partition_sizes.values()),
    )


def rank_within_groups(
    df: DataFrame,
    group_col: str,
    order: Sequence[str | Column],
    output_col: str,
    skewed_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Assign zero-based row numbers per group. Unlike with a window, large groups span tasks.

    If ``skewed_keys_df`` is given, only those groups span tasks and the rest use a window function.
    """
    if skewed_keys_df is not None:
        row_number = F.row_number().over(
            Window.partitionBy(group_col).orderBy(*_sort_keys(order))
        )
        unskewed_df = df.filter(F.col(group_col).isNotNull()).join(
            skewed_keys_df, group_col, "anti"
        )
        ranked_skewed_df = rank_within_groups(
            df.join(skewed_keys_df, group_col, "semi"), group_col, order, output_col
        )
        return ranked_skewed_df.unionByName(
            unskewed_df.withColumn(output_col, row_number - 1)
        )
    numbered_df = number_rows(df, [group_col, *order], output_col).rows
    offset_col = make_unique_name("first", numbered_df.columns)
    offsets_df = prepare_for_skew_join(
        numbered_df.groupBy(group_col).agg(F.min(output_col).alias(offset_col))
    )
    return (
        numbered_df.join(offsets_df, group_col)
        .withColumn(output_col, F.expr(f"{output_col} - {offset_col}"))
        .drop(offset_col)
    )


def add_running_totals(
    numbered: NumberedRows,
    index_col: str,
    total_exprs: Mapping[str, str],
    addends_df: DataFrame | None = None,
) -> DataFrame:
    """Add inclusive running totals ordered by the dense index ``index_col``.

    ``total_exprs`` maps each output column to a non-null integer SQL expression to sum. The input
    is scanned twice, first to compute per-block totals. If given, ``addends_df`` is used for that
    first pass. It can be any cheaper DataFrame where the expressions have the same sum per index.

    The result has the same partitioning and sort order as the output of ``repartition_by_index``.
    """
    df = numbered.rows
    blocks = IndexBlocks.of(numbered.rows, numbered.size)
    sum_exprs = {name: f"sum({expr})" for name, expr in total_exprs.items()}
    block_col = make_unique_name("block", df.columns)
    block_expr = f"{blocks.containing(index_col)} AS {block_col}"
    first_pass_df = (df if addends_df is None else addends_df).selectExpr(
        "*", block_expr
    )
    block_sums = aggregate(first_pass_df, block_col, **sum_exprs).collect()
    window_spec = (
        f"PARTITION BY {block_col} ORDER BY {index_col} ROWS UNBOUNDED PRECEDING"
    )
    running_total_exprs = []
    for name, sum_expr in sum_exprs.items():
        offsets_sql = _slice_offsets_sql(
            {row[block_col]: row[name] for row in block_sums}, blocks.count
        )
        running_total_exprs.append(
            f"{offsets_sql}[{block_col}] + {sum_expr} OVER ({window_spec}) AS {name}"
        )
    partitioned_df = df.selectExpr("*", block_expr).repartitionById(
        blocks.count, block_col
    )
    return partitioned_df.selectExpr(*map(quoted, df.columns), *running_total_exprs)


def repartition_by_index(df: DataFrame, index_col: str, row_count: int) -> DataFrame:
    """Range-partition by a dense index into evenly sized, sorted partitions, without sampling."""
    blocks = IndexBlocks.of(df, row_count)
    partitioned_df = df.repartitionById(
        blocks.count, F.expr(blocks.containing(index_col))
    )
    return partitioned_df.sortWithinPartitions(index_col)


def expand_ranges(df: DataFrame, length_expr: str, output_col: str) -> DataFrame:
    """Explode each row into one row per ``output_col`` value from 0 to ``length_expr - 1``.

    Long ranges are chunked across tasks. Spark estimates the result to be as small as ``df``, so a
    merge join hint prevents it from being broadcast.
    """
    chunk_start_col = make_unique_name("piece", df.columns)
    chunks_df = df.filter(f"{length_expr} > 0").selectExpr(
        "*",
        f"explode(sequence(0L, {length_expr} - 1, {_RANGE_CHUNK_SIZE})) AS {chunk_start_col}",
    )
    chunk_end_expr = (
        f"least({chunk_start_col} + {_RANGE_CHUNK_SIZE}, {length_expr}) - 1"
    )
    return (
        chunks_df.repartition(
            get_shuffle_partitions(df.sparkSession), *chunks_df.columns
        )
        .selectExpr(
            "*",
            f"explode(sequence({chunk_start_col}, {chunk_end_expr})) AS {output_col}",
        )
        .drop(chunk_start_col)
        .hint("merge")
    )


def _sort_keys(order: Sequence[str | Column]) -> list[Column]:
    return [
        F.asc_nulls_last(quoted(key)) if isinstance(key, str) else key for key in order
    ]


def _slice_offsets_sql(
    sizes: Mapping[int, int], partition_count: int | None = None
) -> str:
    """Return a SQL array of partition offsets, the exclusive prefix sum of ``sizes``."""
    last_partition_id = (
        partition_count - 1 if partition_count else max(sizes, default=0)
    )
    return long_array_literal(
        accumulate((sizes.get(i, 0) for i in range(last_partition_id)), initial=0)
    )
