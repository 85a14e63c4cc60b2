"""Maintain vertex and edge tables with bulk inserts, partial upserts and change data capture (CDC).

Feeds may contain duplicate and out-of-order records. Each feed is first aggregated to one row per
key, so hot keys are combined map-side before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edgeloom.errors import SchemaMismatchError
from edgeloom.functions.names import columns_except, quoted, alias_expr
from edgeloom.functions.types import can_widen_to
from edgeloom.plans.combine import aggregate, union_all
from edgeloom.sources.frames import TableLike, as_frame
from edgeloom.sources.tables import TableStore


def append_rows(tables: TableStore, table_name: str, records: TableLike) -> None:
    """Append records to a table in a single write, filling missing columns with null."""
    df = as_frame(tables.spark, records)
    schema = tables.read(table_name).schema
    validate_schema_compatibility(df, schema)
    input_cols = {column: F.col(quoted(column)) for column in df.columns}
    output_cols = (
        input_cols.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema
    )
    tables.append(table_name, df.select(*output_cols))


def validate_schema_compatibility(df: DataFrame, schema: StructType) -> None:
    """Raise if a column of ``df`` is missing from ``schema`` or can't be cast losslessly."""
    for field in df.schema:
        if field.name not in schema.names:
            raise SchemaMismatchError(f"the table has no column {field.name}")
        target_type = schema[field.name].dataType
        if not can_widen_to(field.dataType, target_type):
            raise SchemaMismatchError(
                f"the table's column {field.name} is {target_type.simpleString()}, "
                f"which can't hold every {field.dataType.simpleString()}"
            )


@dataclass(frozen=True)
class UpdateFeed:
    """Key, timestamp and sequence number columns of a partial update feed.

    All other columns are value columns, where null means unchanged.
    """

    key: str
    time: str
    number: str

    def without_key(self, updates_df: DataFrame) -> DataFrame:
        """Return the updates with a null key."""
        return updates_df.filter(f"{quoted(self.key)} IS NULL")

    def winning(self, updates_df: DataFrame) -> DataFrame:
        """Compact the feed to the latest non-null value per key and column, one value per row.

        This is the only state needed to merge late-arriving updates correctly. A key whose values
        are all null still gets a row, since it may need to be inserted.
        """
        key = quoted(self.key)
        order_cols = [quoted(self.time), quoted(self.number)]
        value_cols = self._values(updates_df)
        order_sql = ", ".join(order_cols)
        latest_exprs = {
            f"latest{i}": f"max(struct({order_sql}, {column})) FILTER (WHERE {column} IS NOT NULL)"
            for i, column in enumerate(value_cols)
        }

        def build_update_expr(struct_col: str, *updated_cols: str) -> str:
            selected_cols = (*order_cols, *updated_cols)
            fields = (
                f"{struct_col}.{c}" if c in selected_cols else f"NULL AS {c}"
                for c in order_cols + value_cols
            )
            return f"IF({struct_col} IS NULL, NULL, struct({', '.join(fields)}))"

        updates_sql = ", ".join(map(build_update_expr, latest_exprs, value_cols))
        fallback_expr = (
            f"IF(coalesce({updates_sql}) IS NULL, {build_update_expr('mention')}, NULL)"
        )
        valid_df = updates_df.filter(f"{key} IS NOT NULL")
        latest_df = aggregate(
            valid_df, key, **latest_exprs, mention=f"max(struct({order_sql}))"
        )
        return latest_df.selectExpr(
            key, f"inline(array_compact(array({updates_sql}, {fallback_expr})))"
        )

    def merge(self, target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Upsert updates into the target, using the latest non-null value per key and column.

        For incremental merges, ``updates_df`` must include the previous output of ``winning``.
        """
        validate_schema_compatibility(
            updates_df.drop(self.time, self.number), target_df.schema
        )
        key = quoted(self.key)
        order_expr = f"struct({quoted(self.time)}, {quoted(self.number)})"
        value_cols = self._values(updates_df)
        latest_exprs = [
            f"max_by({c}, {order_expr}) FILTER (WHERE {c} IS NOT NULL) AS {c}"
            for c in value_cols
        ]
        latest_df = (
            updates_df.filter(f"{key} IS NOT NULL")
            .groupBy(key)
            .agg(*map(F.expr, latest_exprs))
        )
        merge_exprs = [
            (
                f"coalesce(new.{name}, old.{name}) AS {name}"
                if name in (key, *value_cols)
                else f"old.{name}"
            )
            for name in map(quoted, target_df.columns)
        ]
        joined_df = target_df.alias("old").join(
            latest_df.alias("new"), F.expr(f"old.{key} = new.{key}"), "full"
        )
        return joined_df.selectExpr(*merge_exprs)

    def report(self, original_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Return the deduplicated ``update_count`` and the merge ``outcome`` for each key.

        ``outcome`` is ``inserted``, ``updated`` or ``kept``.
        """
        key = quoted(self.key)
        sequence_col = quoted(self.number)
        deduplicated_df = (
            updates_df.filter(f"{key} IS NOT NULL").select(key, sequence_col).distinct()
        )
        outcome_expr = f"""CASE count({sequence_col}) WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted'
                      ELSE 'updated' END"""
        combined_df = union_all([original_df.select(key), deduplicated_df])
        return aggregate(
            combined_df,
            key,
            update_count=f"count({sequence_col})",
            outcome=outcome_expr,
        )

    def _values(self, updates_df: DataFrame) -> list[str]:
        return [
            quoted(name)
            for name in columns_except(updates_df, self.key, self.time, self.number)
        ]


@dataclass(frozen=True)
class ChangeFeed:
    """Key and metadata columns of a CDC feed. All other columns hold the row's full after-image.

    ``add`` and ``update`` both upsert a row, ``delete`` removes it, and other operations are
    ignored. The latest change is applied, ordered by timestamp and then by sequence number.
    """

    key: str
    time: str
    number: str
    operation: str = "op"

    def deciding(self, changes_df: DataFrame) -> DataFrame:
        """Return the latest change for each key, including deletes."""
        non_key_sql = ", ".join(map(quoted, columns_except(changes_df, self.key)))
        order_expr = f"struct({quoted(self.time)}, {quoted(self.number)})"
        return (
            changes_df.filter(
                f"{quoted(self.operation)} IN ('add', 'update', 'delete')"
            )
            .groupBy(quoted(self.key))
            .agg(F.expr(f"max_by(struct({non_key_sql}), {order_expr}) AS latest"))
            .select(quoted(self.key), "latest.*")
        )

    def apply(self, target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Apply the latest change per key and record its sequence number in ``last_change_id``.

        For incremental runs, ``changes_df`` must include the previous output of ``deciding``, so
        that a late-arriving change can't overwrite a newer one or restore a deleted row.
        """
        latest_df = self.deciding(changes_df)
        data_cols = columns_except(latest_df, self.time, self.number, self.operation)
        upserts_df = latest_df.filter(
            f"{quoted(self.operation)} <> 'delete'"
        ).selectExpr(
            *(quoted(name) for name in data_cols if name in target_df.columns),
            alias_expr(self.number, "last_change_id"),
        )
        unchanged_df = target_df.join(
            latest_df.select(quoted(self.key)), self.key, "anti"
        )
        return union_all([unchanged_df, upserts_df])
