"""Named graphs, defined by a control table with one entry per member table."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from edgeloom.errors import GraphError
from edgeloom.functions.names import make_unique_name
from edgeloom.graph import EdgeTable, PropertyGraph, Relation, VertexTable

# Entries are configuration, and each one triggers its own Spark jobs. Larger catalogs are rejected.
MAX_ENTRIES = 10_000


@dataclass(frozen=True)
class Endpoint:
    """A foreign key column of an edge table, and the table and column it references."""

    key: str | None
    table: str | None
    column: str | None


@dataclass(frozen=True)
class CatalogEntry:
    """One member table of a named graph. ``kind`` is ``vertex`` or ``edge``."""

    entry_id: int
    graph_name: str
    kind: str
    member_table: str
    source: Endpoint
    target: Endpoint
    properties: tuple[str, ...]

    @classmethod
    def from_row(cls, row: Row) -> CatalogEntry:
        """Parse a catalog row. The destination table and column each default to the source's."""
        source = Endpoint(row.src_key, row.src_ref_table, row.src_ref_col)
        target = Endpoint(
            row.dst_key,
            source.table if row.dst_ref_table is None else row.dst_ref_table,
            source.column if row.dst_ref_col is None else row.dst_ref_col,
        )
        properties = tuple(
            dict.fromkeys(n for n in row.property_names or () if n is not None)
        )
        return cls(
            row.entry_id,
            row.graph_name,
            row.kind,
            row.member_table,
            source,
            target,
            properties,
        )


class GraphCatalog:
    """The entries of a catalog table and the tables they can reference. Names must match exactly."""

    def __init__(self, entries: DataFrame, tables: Mapping[str, DataFrame]):
        rows = entries.orderBy("entry_id").take(MAX_ENTRIES + 1)
        if len(rows) > MAX_ENTRIES:
            raise GraphError(f"a catalog may have at most {MAX_ENTRIES} entries")
        self.spark = entries.sparkSession
        self.entries = [CatalogEntry.from_row(row) for row in rows]
        self.tables = tables
        self._kinds = Counter((entry.graph_name, entry.kind) for entry in self.entries)

    def column(self, table: str | None, name: str | None) -> StructField | None:
        """Return a column's schema field, or ``None`` if the table or column is unknown."""
        if table in self.tables and name in self.tables[table].columns:
            return self.tables[table].schema[name]
        return None

    def is_homogeneous(self, graph_name: str) -> bool:
        """Return whether the graph has exactly one vertex entry and one edge entry."""
        return self._kinds[graph_name, "vertex"] == self._kinds[graph_name, "edge"] == 1

    def members(self, name: str, kind: str) -> list[CatalogEntry]:
        """Return a graph's entries of one kind, in the order that ``graph`` lists their tables."""
        return [
            entry
            for entry in self.entries
            if (entry.graph_name, entry.kind) == (name, kind)
        ]

    def graph(self, name: str) -> PropertyGraph:
        """Resolve a named graph to its tables.

        A vertex table's key is the column referenced by the graph's edges, falling back to its
        first column. Edge types are named after their tables, suffixed with the entry id if a table
        is used more than once. A declared property that is missing from its table becomes a
        ``NullType`` column and is not used as a feature.
        """
        vertex_entries = self.members(name, "vertex")
        edge_entries = self.members(name, "edge")
        if not vertex_entries and not edge_entries:
            raise GraphError(f"the catalog has no graph {name}")
        unknown_tables = sorted(
            {entry.member_table for entry in vertex_entries + edge_entries}
            - set(self.tables)
        )
        if unknown_tables:
            raise GraphError(
                f"graph {name} names the unknown table {', '.join(unknown_tables)}"
            )
        return PropertyGraph(
            name,
            [
                self._vertex_table(entry, vertex_entries, edge_entries)
                for entry in vertex_entries
            ],
            [self._edge_table(entry, edge_entries) for entry in edge_entries],
        )

    def _rows(self, entry: CatalogEntry) -> tuple[DataFrame, list[str]]:
        df = self.tables[entry.member_table]
        properties = []
        for name in entry.properties:
            if not self.column(entry.member_table, name):
                name = make_unique_name(name, df.columns)
                df = df.withColumn(name, F.lit(None))
            properties.append(name)
        return df, properties

    def _vertex_table(
        self,
        entry: CatalogEntry,
        vertex_entries: list[CatalogEntry],
        edge_entries: list[CatalogEntry],
    ) -> VertexTable:
        name, (df, properties) = entry.member_table, self._rows(entry)
        endpoints = [
            ep
            for edge in edge_entries
            for ep in (edge.source, edge.target)
            if ep.table == name
        ]
        key_cols = {ep.column for ep in endpoints} or {df.columns[0]}
        if len(key_cols) > 1:
            raise GraphError(
                f"graph {entry.graph_name} refers to {name} by different columns"
            )
        if entry != next(
            other for other in vertex_entries if other.member_table == name
        ):
            name = f"{name}_{entry.entry_id}"
        return VertexTable(name, df, key_cols.pop(), properties)

    def _edge_table(
        self, entry: CatalogEntry, edge_entries: list[CatalogEntry]
    ) -> EdgeTable:
        name, (df, properties) = entry.member_table, self._rows(entry)
        if sum(other.member_table == name for other in edge_entries) > 1:
            name = f"{name}_{entry.entry_id}"
        relation = Relation(entry.source.table, name, entry.target.table)
        return EdgeTable(relation, df, entry.source.key, entry.target.key, properties)
