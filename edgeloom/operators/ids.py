"""Assign dense ids to vertices and edges."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from edgeloom.errors import InvalidKeyError
from edgeloom.functions.names import (
    columns_except,
    rename_reserved_columns,
    alias_expr,
    resolve_name_conflicts,
)
from edgeloom.functions.types import is_orderable
from edgeloom.graph import PropertyGraph, VertexTable
from edgeloom.operators.quality import key_problems
from edgeloom.plans.numbering import number_rows
from edgeloom.plans.parallel import map_concurrently, run_concurrently

# Reserved column names. A conflicting vertex property is renamed to the first unused <name>_<i>.
VERTEX_COLUMNS = ("vid", "vkey", "out_degree", "in_degree", "row_start", "row_end")


@dataclass(frozen=True)
class VertexIndex:
    """Vertices of one type, with id ``vid`` (0 to ``size - 1``), key ``vkey`` and properties."""

    rows: DataFrame
    size: int

    @property
    def properties(self) -> list[str]:
        """The names of the property columns."""
        return columns_except(self.rows, "vid", "vkey")

    def lookup(self, key: str, vid: str) -> DataFrame:
        """Return a key-to-id lookup table with the given column names."""
        return self.rows.selectExpr(alias_expr("vkey", key), alias_expr("vid", vid))


def index_vertices(table: VertexTable, order: Sequence[str] = ()) -> VertexIndex:
    """Assign zero-based vertex ids, sorting by any ``order`` properties and then by key.

    Integers sort by value and strings by their UTF-8 bytes. Null and duplicate keys are rejected,
    because edges can't reference a null key and a duplicate key would fan out the edge join.
    """
    rename_map = resolve_name_conflicts([*table.properties, *order], VERTEX_COLUMNS)
    vertices_df = table.rows.selectExpr(
        alias_expr(table.key, "vkey"),
        *(alias_expr(*pair) for pair in rename_map.items()),
    )
    _, numbered = run_concurrently(
        vertices_df.sparkSession,
        lambda: validate_primary_key(table),
        lambda: number_rows(
            vertices_df, [*(rename_map[name] for name in order), "vkey"], "vid"
        ),
    )
    return VertexIndex(*numbered)


def index_graph(graph: PropertyGraph) -> dict[str, VertexIndex]:
    """Build one index per vertex type, shared by all relations."""
    indexes = map_concurrently(graph.spark, index_vertices, graph.vertex_tables)
    return {table.name: index for table, index in zip(graph.vertex_tables, indexes)}


def validate_primary_key(table: VertexTable) -> None:
    """Raise ``InvalidKeyError`` if the key column contains nulls or duplicates."""
    violation = (
        key_problems(table.rows, table.key).orderBy("problem", "key_text").first()
    )
    if violation:
        value = "null" if violation.problem == "null" else repr(violation.key_text)
        raise InvalidKeyError(
            f"{table.name}.{table.key} can't be a vertex key: "
            f"it is {value} in {violation.row_count} row(s)"
        )


def number_edges(
    rows: DataFrame, order: Sequence[str] = (), name: str = "rowid"
) -> DataFrame:
    """Prepend a row number column ``name`` to a table that may have no primary key.

    An existing column with that name is renamed to the first unused ``<name>_<i>``.
    """
    rename_map = resolve_name_conflicts(rows.columns, [name])
    rows = rename_reserved_columns(rows, name)
    return number_rows(
        rows, get_total_order(rows, [rename_map[column] for column in order]), name
    ).rows


def get_total_order(rows: DataFrame, leading_cols: Sequence[str]) -> list[str]:
    """Return ``leading_cols`` followed by all other sortable columns as tiebreakers."""
    sortable_cols = [
        field.name for field in rows.schema if is_orderable(field.dataType)
    ]
    return list(dict.fromkeys([*leading_cols, *sortable_cols]))
