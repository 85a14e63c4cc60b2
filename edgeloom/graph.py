"""Graph definitions backed by DataFrames. Constructing one triggers no Spark jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from edgeloom.errors import GraphError, GraphKindError, InvalidKeyError
from edgeloom.functions.names import quoted, alias_expr, resolve_name_conflicts
from edgeloom.functions.types import are_key_types_compatible


class Relation(NamedTuple):
    """An edge type with its source and destination vertex types."""

    src_type: str
    edge_type: str
    dst_type: str


@dataclass(frozen=True)
class VertexTable:
    """A table with one vertex per row, identified by the ``key`` column.

    ``key_is_checked`` tells exports that a build already validated the key as non-null and unique.
    """

    name: str
    rows: DataFrame
    key: str
    properties: Sequence[str] = ()
    key_is_checked: bool = False

    def __post_init__(self) -> None:
        _require_columns(self.name, self.rows, [self.key, *self.properties])

    def keys(self, alias: str) -> DataFrame:
        """Select only the key column, renamed to ``alias``."""
        return self.rows.selectExpr(alias_expr(self.key, alias))


@dataclass(frozen=True)
class EdgeTable:
    """A table of directed edges. A row counts as an edge only if both keys match a vertex.

    ``order`` lists the sort columns for parallel edges. Remaining ties are broken by weight and
    properties, so the result never depends on physical row order.
    """

    relation: Relation
    rows: DataFrame
    src_key: str
    dst_key: str
    properties: Sequence[str] = ()
    order: Sequence[str] = ()
    weight: str | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "relation", Relation(*self.relation))
        columns = [self.src_key, self.dst_key, *self.properties, *self.order]
        _require_columns(
            self.name, self.rows, [*columns, self.weight] if self.weight else columns
        )

    @property
    def name(self) -> str:
        """The edge type."""
        return self.relation.edge_type

    def require_comparable(
        self, src_keys_df: DataFrame, dst_keys_df: DataFrame
    ) -> None:
        """Raise ``InvalidKeyError`` unless each edge key is exactly comparable to its ``vkey``."""
        for key, keys_df in ((self.src_key, src_keys_df), (self.dst_key, dst_keys_df)):
            key_type = self.rows.schema[key].dataType
            vkey_type = keys_df.schema["vkey"].dataType
            if not are_key_types_compatible(key_type, vkey_type):
                raise InvalidKeyError(
                    f"{self.name}.{key} is {key_type.simpleString()}, but the vertex key that it "
                    f"refers to is {vkey_type.simpleString()}"
                )


@dataclass(frozen=True)
class PropertyGraph:
    """A named set of vertex tables and edge tables."""

    name: str
    vertex_tables: Sequence[VertexTable]
    edge_tables: Sequence[EdgeTable]

    def __post_init__(self) -> None:
        if not self.vertex_tables:
            raise GraphError(f"graph {self.name} has no vertex table")
        for tables in (self.vertex_tables, self.edge_tables):
            if len({table.name for table in tables}) < len(tables):
                raise GraphError(f"graph {self.name} uses a type name twice")
        for edges in self.edge_tables:
            self.ends(edges)

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the tables belong to."""
        return self.vertex_tables[0].rows.sparkSession

    @property
    def is_homogeneous(self) -> bool:
        """Whether there is exactly one vertex table and one edge table."""
        return len(self.vertex_tables) == 1 and len(self.edge_tables) == 1

    def vertex_table(self, name: str) -> VertexTable:
        """Return the table for the given vertex type."""
        for table in self.vertex_tables:
            if table.name == name:
                return table
        raise GraphError(f"graph {self.name} has no vertex type {name}")

    def edge_table(self, relation: tuple[str, str, str]) -> EdgeTable:
        """Return the table for the given ``(source type, edge type, destination type)``."""
        for table in self.edge_tables:
            if table.relation == tuple(relation):
                return table
        raise GraphError(f"graph {self.name} has no relation {tuple(relation)}")

    def ends(self, edges: EdgeTable) -> tuple[VertexTable, VertexTable]:
        """Return the source and destination vertex tables of an edge table."""
        relation = edges.relation
        return self.vertex_table(relation.src_type), self.vertex_table(
            relation.dst_type
        )

    def edge_rows(self, edges: EdgeTable) -> DataFrame:
        """Return ``src``, ``dst`` and properties for all rows, including dangling edges."""
        edges.require_comparable(
            *(vertices.keys("vkey") for vertices in self.ends(edges))
        )
        aliases = resolve_name_conflicts(edges.properties, ("src", "dst"))
        return edges.rows.selectExpr(
            alias_expr(edges.src_key, "src"),
            alias_expr(edges.dst_key, "dst"),
            *(alias_expr(*pair) for pair in aliases.items()),
        )

    def valid_edges(self, edges: EdgeTable) -> DataFrame:
        """Return ``src``, ``dst`` and properties for edges whose endpoints both exist."""
        (src_table, dst_table), edges_df = self.ends(edges), self.edge_rows(edges)
        return (
            edges_df.join(src_table.keys("src"), "src", "semi")
            .join(dst_table.keys("dst"), "dst", "semi")
            .select(*map(quoted, edges_df.columns))
        )

    def keyed(self) -> Graph:
        """Convert this homogeneous graph to a ``Graph`` that uses natural keys, not dense ids."""
        if not self.is_homogeneous:
            raise GraphKindError(
                f"graph {self.name} must have one vertex and one edge table"
            )
        table = self.vertex_tables[0]
        aliases = resolve_name_conflicts(table.properties, ("id",))
        vertices = table.rows.selectExpr(
            alias_expr(table.key, "id"),
            *(alias_expr(*pair) for pair in aliases.items()),
        )
        return Graph(vertices, self.valid_edges(self.edge_tables[0]))


@dataclass(frozen=True)
class Graph:
    """A directed multigraph: ``vertices`` with a unique ``id``, ``edges`` from ``src`` to ``dst``.

    Every ``src`` and ``dst`` must match a vertex ``id``; ``PropertyGraph.keyed`` guarantees this.
    """

    vertices: DataFrame
    edges: DataFrame

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the DataFrames belong to."""
        return self.vertices.sparkSession

    def ids(self) -> DataFrame:
        """Return the ``id`` of every vertex."""
        return self.vertices.select("id")

    def where_edges(self, condition: str) -> Graph:
        """Filter the edges by a SQL condition, keeping all vertices."""
        return Graph(self.vertices, self.edges.filter(condition))

    def arcs(self) -> DataFrame:
        """Return the distinct directed ``(src, dst)`` pairs, excluding self-loops."""
        return self.edges.filter("src <> dst").select("src", "dst").distinct()

    def pairs(self) -> DataFrame:
        """Return the distinct undirected edges as ``src < dst``, excluding self-loops."""
        return unordered_pairs(self.edges)

    def neighbours(self) -> DataFrame:
        """Return two ``(src, dst)`` rows per pair of neighbours, one in each direction."""
        return symmetrise_edges(self.pairs())

    def with_loops(self, edges: DataFrame) -> DataFrame:
        """Add a self-loop per vertex to ``edges``, so each vertex also receives its own value."""
        self_loops = self.vertices.selectExpr("id AS src", "id AS dst")
        return edges.unionByName(self_loops, allowMissingColumns=True)


def unordered_pairs(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges as ``src < dst``, excluding self-loops."""
    endpoint_exprs = ("least(src, dst) AS src", "greatest(src, dst) AS dst")
    return edges.filter("src <> dst").selectExpr(*endpoint_exprs).distinct()


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge and its reverse in a single pass, copying all other columns."""
    other_columns = [
        quoted(name) for name in edges.columns if name not in ("src", "dst")
    ]
    return edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", *other_columns
    )


def symmetrise_with_direction(edges: DataFrame) -> DataFrame:
    """Like ``symmetrise_edges``, but add a ``forward`` column that is false for reversed edges."""
    other_columns = [
        quoted(name) for name in edges.columns if name not in ("src", "dst")
    ]
    return edges.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (src, dst, forward)",
        *other_columns,
    )


def _require_columns(table_name: str, df: DataFrame, columns: Sequence[str]) -> None:
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise GraphError(f"table {table_name} has no column {', '.join(missing)}")
