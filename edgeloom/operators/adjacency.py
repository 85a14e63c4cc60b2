"""Compressed sparse row (CSR) adjacency as distributed tables.

A build assigns vertex ids, joins both endpoints of each edge to their ids, and range-sorts the
edges by ``(src, dst)``. An edge's index in that order is its ``pos``. No step collects a source's
edges into one partition, so a high-degree vertex's CSR row can span as many tasks as needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from edgeloom.errors import GraphError, GraphKindError
from edgeloom.functions.names import (
    columns_except,
    make_unique_name,
    quoted,
    alias_expr,
    resolve_name_conflicts,
)
from edgeloom.graph import EdgeTable, PropertyGraph, Relation, VertexTable
from edgeloom.operators.ids import VertexIndex, get_total_order, index_graph
from edgeloom.plans.combine import aggregate, prepare_for_skew_join, union_all
from edgeloom.plans.numbering import (
    IndexBlocks,
    NumberedRows,
    repartition_by_index,
    number_rows,
    add_running_totals,
)
from edgeloom.plans.parallel import map_concurrently, run_concurrently
from edgeloom.sources.frames import TableLike, as_frame
from edgeloom.sources.tables import TableStore

# Reserved column names. A conflicting edge property is renamed to the first available <name>_<i>.
EDGE_COLUMNS = (
    "pos",
    "src",
    "dst",
    "eid",
    "weight",
    "src_vkey",
    "dst_vkey",
    "row_start",
    "row_end",
)

_EXPANSION_BLOCK = 4096


@dataclass(frozen=True)
class IndexedEdges:
    """A relation mapped to dense ids: ``edges`` has ``src``, ``dst`` and pass-through columns."""

    sources: VertexIndex
    targets: VertexIndex
    edges: DataFrame

    @property
    def shape(self) -> tuple[int, int]:
        """The source and destination vertex counts, including isolated vertices."""
        return self.sources.size, self.targets.size

    def out_degrees(self) -> DataFrame:
        """Return the ``vid`` and ``out_degree`` of every source vertex."""
        return self._sources_with_degree().select("vid", "out_degree")

    def incoming(self) -> DataFrame:
        """Return every destination with its ``in_degree`` and minimum source id, ``first_src``."""
        degrees = aggregate(
            self.edges, "dst", in_degree="count(*)", first_src="min(src)"
        )
        targets = self.targets.rows.select("vid", "vkey")
        return targets.join(
            degrees.withColumnRenamed("dst", "vid"), "vid", "left"
        ).fillna(0, "in_degree")

    @cached_property
    def offsets(self) -> DataFrame:
        """Sources in ``vid`` order, with ``out_degree`` and the range ``[row_start, row_end)``."""
        ones = self.edges.selectExpr("src AS vid", "1L AS out_degree")
        return add_row_ranges(
            NumberedRows(self._sources_with_degree(), self.sources.size), ones
        )

    def _sources_with_degree(self) -> DataFrame:
        degrees = self.edges.groupBy(F.expr("src AS vid")).agg(
            F.expr("count(*) AS out_degree")
        )
        return self.sources.rows.join(degrees, "vid", "left").withColumn(
            "out_degree", F.expr("coalesce(out_degree, 0L)")
        )


@dataclass(frozen=True)
class Adjacency(IndexedEdges):
    """Indexed edges in CSR order: ``pos`` runs from 0 to ``edge_count - 1`` by ``(src, dst)``."""

    edge_count: int

    @property
    def weight_kind(self) -> str:
        """The edge weight type: ``integer``, ``double`` or ``none``."""
        if "weight" not in self.edges.columns:
            return "none"
        return weight_kind(self.edges, "weight")

    def weighted_by(self, column: str | None) -> Adjacency:
        """Return a copy weighted by ``column``, or unweighted if None, keeping edge positions."""
        if column is None:
            return replace(self, edges=self.edges.drop("weight"))
        weight = F.expr(weight_sql(self.edges, column))
        return replace(self, edges=self.edges.withColumn("weight", weight))

    def weights(self) -> Column:
        """Return the weight column, or a literal 1.0 if the adjacency is unweighted."""
        return F.lit(1.0) if self.weight_kind == "none" else F.col("weight")

    def coo(self) -> DataFrame:
        """Return the edges in coordinate (COO) format: ``(pos, src, dst, weight)``."""
        return self.edges.select("pos", "src", "dst", self.weights().alias("weight"))

    def ranges(self) -> DataFrame:
        """Return ``vid``, ``row_start`` and ``row_end`` for every source, in ``vid`` order."""
        return self.offsets.select("vid", "row_start", "row_end")

    def edges_in_order(self) -> DataFrame:
        """Return the edges range-partitioned and sorted by ``pos``."""
        return repartition_by_index(self.edges, "pos", self.edge_count)

    def edges_with_ranges(self) -> DataFrame:
        """Return every edge with the ``row_start`` and ``row_end`` of its source."""
        ranges = self.edges.groupBy("src").agg(
            F.expr("min(pos) AS row_start"), F.expr("max(pos) + 1 AS row_end")
        )
        return self.edges.join(prepare_for_skew_join(ranges), "src")


def build_csr(
    spark: SparkSession,
    edges: TableLike,
    src_key: str,
    dst_key: str,
    src_table: TableLike,
    src_column: str,
    dst_table: TableLike | None = None,
    dst_column: str | None = None,
    *,
    order: Sequence[str] = (),
    weight: str | None = None,
    properties: Sequence[str] = (),
    edge_ids: bool = False,
    tables: TableStore | None = None,
) -> Adjacency:
    """Build the adjacency of one edge table. Each table is a name, a DataFrame or a container.

    ``src_key`` is a foreign key to ``src_column`` of ``src_table``, and likewise for ``dst_key``;
    the destination table and column each default to the source's. See ``EdgeTable`` for ``order``,
    ``weight`` and ``properties``, and ``resolve_graph`` for ``edge_ids``. Table names are resolved
    in ``tables``, or by default in the session catalog.
    """
    read = partial(as_frame, spark, tables=tables)
    source = VertexTable(
        _get_table_label(src_table, "sources"), read(src_table), src_column
    )
    vertex_tables = [source]
    if dst_table is not None or dst_column not in (None, src_column):
        dst_name = _get_table_label(dst_table, "destinations")
        rows = source.rows if dst_table is None else read(dst_table)
        dst_name = (
            f"{dst_name} (as destination)" if dst_name == source.name else dst_name
        )
        vertex_tables.append(VertexTable(dst_name, rows, dst_column or src_column))
    relation = Relation(
        source.name, _get_table_label(edges, "edges"), vertex_tables[-1].name
    )
    table = EdgeTable(
        relation, read(edges), src_key, dst_key, properties, order, weight
    )
    return build_adjacency(PropertyGraph(table.name, vertex_tables, [table]), edge_ids)


def build_adjacency(graph: PropertyGraph, edge_ids: bool = False) -> Adjacency:
    """Build the adjacency of a graph with exactly one relation."""
    if len(graph.edge_tables) != 1:
        raise GraphKindError(
            f"graph {graph.name} must have one relation; use build_adjacencies"
        )
    (adjacency,) = build_adjacencies(graph, edge_ids)[1].values()
    return adjacency


def build_adjacencies(
    graph: PropertyGraph, edge_ids: bool = False
) -> tuple[dict[str, VertexIndex], dict[Relation, Adjacency]]:
    """Build an index per vertex type, and an adjacency per relation over those shared indexes."""
    indexes, resolved = resolve_graph(graph, edge_ids)

    def build(table: EdgeTable) -> Adjacency:
        aliases = get_edge_column_aliases(table)
        order = ["eid"] if edge_ids else [aliases[column] for column in table.order]
        return compress(resolved[table.relation], order)

    return indexes, dict(
        zip(resolved, map_concurrently(graph.spark, build, graph.edge_tables))
    )


def resolve_graph(
    graph: PropertyGraph, edge_ids: bool = False
) -> tuple[dict[str, VertexIndex], dict[Relation, IndexedEdges]]:
    """Index each vertex type and map every relation to dense ids, leaving the edges unsorted.

    With ``edge_ids``, an ``eid`` column numbers all input rows, so dropped rows leave gaps. This
    costs an extra sort and isn't needed to align features, which are stored on the edge rows.
    """
    indexes, edge_dfs = run_concurrently(
        graph.spark,
        lambda: index_graph(graph),
        lambda: map_concurrently(
            graph.spark, lambda t: _select_edge_rows(t, edge_ids), graph.edge_tables
        ),
    )
    resolved = {}
    for table, rows in zip(graph.edge_tables, edge_dfs):
        sources = indexes[table.relation.src_type]
        targets = indexes[table.relation.dst_type]
        resolved[table.relation] = _join_ids(table, rows, sources, targets)
    return indexes, resolved


def resolve_edges(
    table: EdgeTable, sources: VertexIndex, targets: VertexIndex
) -> IndexedEdges:
    """Map endpoint keys to vertex ids, dropping edges with a null or unmatched endpoint."""
    return _join_ids(table, _select_edge_rows(table, edge_ids=False), sources, targets)


def compress(indexed: IndexedEdges, order: Sequence[str] = ()) -> Adjacency:
    """Sort edges into CSR order: by source, destination, ``order``, then the remaining columns."""
    sort_keys: list = get_total_order(indexed.edges, ["src", "dst", *order])
    num_sources, num_targets = indexed.shape
    if num_sources * num_targets < 2**63:
        # Pack (src, dst) into one long: Spark sorts by one numeric key much faster than by two.
        sort_keys[:2] = [F.expr(f"src * {num_targets} + dst")]
    numbered_edges = number_rows(indexed.edges, sort_keys, "pos")
    return Adjacency(
        indexed.sources, indexed.targets, numbered_edges.rows, numbered_edges.size
    )


def add_row_ranges(
    vertices: NumberedRows, addends: DataFrame | None = None
) -> DataFrame:
    """Add ``row_start`` and ``row_end`` to vertices that have a ``vid`` and an ``out_degree``."""
    return add_running_totals(
        vertices, "vid", {"row_end": "out_degree"}, addends
    ).selectExpr(
        *map(quoted, vertices.rows.columns),
        "row_end - out_degree AS row_start",
        "row_end",
    )


def add_edge_sources(
    offsets: DataFrame, edges: DataFrame, edge_count: int | None = None
) -> DataFrame:
    """Add ``src`` and ``src_vkey`` from the CSR offsets to edges that have ``pos`` and ``dst``.

    Positions are split into fixed-size blocks. Each source emits a marker row at the start of its
    range and of every later block it spans, and a window forward-fills the markers onto the edges.
    This needs one shuffle and no range join, and spreads a high-degree vertex over many small
    blocks. If ``edge_count`` is given, the same shuffle leaves the result range-partitioned and
    sorted by ``pos``.
    """
    block_size = _EXPANSION_BLOCK
    if edge_count is not None:
        partitions = IndexBlocks.of(edges, edge_count)
        blocks_per_partition = ceil(partitions.length / block_size)
        block_size = ceil(partitions.length / blocks_per_partition)
        partitions = replace(partitions, length=block_size * blocks_per_partition)
    blocks_sql = f"sequence(row_start DIV {block_size}, (row_end - 1) DIV {block_size})"
    markers = (
        offsets.filter("row_end > row_start")
        .selectExpr("vid", "vkey", "row_start", f"explode({blocks_sql}) AS block")
        .selectExpr(
            f"greatest(row_start, block * {block_size}) AS pos",
            "vid AS src",
            "vkey AS src_vkey",
        )
    )
    rows = union_all([edges, markers])
    window_keys = f"pos DIV {block_size}"
    if edge_count is not None:
        partition_col = make_unique_name("task", rows.columns)
        rows = rows.selectExpr(
            "*", f"{partitions.containing('pos')} AS {partition_col}"
        )
        rows = rows.repartitionById(partitions.count, partition_col)
        window_keys = f"{window_keys}, {partition_col}"
    window_spec = (
        f"PARTITION BY {window_keys} ORDER BY pos, dst ROWS UNBOUNDED PRECEDING"
    )
    filled = rows.selectExpr(
        "pos",
        f"last(src, true) OVER ({window_spec}) AS src",
        "dst",
        f"last(src_vkey, true) OVER ({window_spec}) AS src_vkey",
        *map(quoted, columns_except(edges, "pos", "dst")),
    )
    return filled.filter("dst IS NOT NULL")


def offsets_from_degrees(degrees: DataFrame) -> DataFrame:
    """Compute vertex ids and row ranges from ``(vkey, out_degree)``, without needing the edges."""
    return add_row_ranges(number_rows(degrees, ["vkey"], "vid"))


def weight_kind(rows: DataFrame, column: str | None) -> str:
    """Return a column's weight type, ``integer`` or ``double``, or ``none`` if it is None."""
    if column is None:
        return "none"
    data_type = rows.schema[column].dataType
    if not isinstance(data_type, NumericType):
        raise GraphError(
            f"weight column {column} is {data_type.simpleString()}, not a number"
        )
    return "integer" if isinstance(data_type, IntegralType) else "double"


def weight_sql(rows: DataFrame, column: str | None) -> str:
    """Return SQL that casts ``column`` to a 64-bit weight, or a literal 1.0 if it is None."""
    kind = weight_kind(rows, column)
    if kind == "none":
        return "1.0D"
    return f"CAST({quoted(column)} AS {'BIGINT' if kind == 'integer' else 'DOUBLE'})"


def get_edge_column_aliases(table: EdgeTable) -> dict[str, str]:
    """Map each property and sort column to an alias that avoids the reserved edge column names."""
    return resolve_name_conflicts([*table.properties, *table.order], EDGE_COLUMNS)


def _select_edge_rows(table: EdgeTable, edge_ids: bool) -> DataFrame:
    aliases = get_edge_column_aliases(table)
    weight = (
        [f"{weight_sql(table.rows, table.weight)} AS weight"] if table.weight else []
    )
    rows = table.rows.selectExpr(
        alias_expr(table.src_key, "src_vkey"),
        alias_expr(table.dst_key, "dst_vkey"),
        *(alias_expr(*pair) for pair in aliases.items()),
        *weight,
    )
    if not edge_ids:
        return rows
    return number_rows(
        rows, get_total_order(rows, [aliases[name] for name in table.order]), "eid"
    ).rows


def _join_ids(
    table: EdgeTable, rows: DataFrame, sources: VertexIndex, targets: VertexIndex
) -> IndexedEdges:
    table.require_comparable(sources.rows, targets.rows)
    edges = (
        rows.join(sources.lookup("src_vkey", "src"), "src_vkey")
        .join(targets.lookup("dst_vkey", "dst"), "dst_vkey")
        .select(
            "src", "dst", *map(quoted, columns_except(rows, "src_vkey", "dst_vkey"))
        )
    )
    return IndexedEdges(sources, targets, edges)


def _get_table_label(table: TableLike | None, fallback: str) -> str:
    return table if isinstance(table, str) else fallback
