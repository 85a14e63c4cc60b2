"""Graph datasets: topology with aligned, typed features, ready to export or to save as tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from edgeloom.errors import GraphError, GraphKindError, InvalidKeyError
from edgeloom.functions.names import (
    columns_except,
    quoted,
    alias_expr,
    resolve_name_conflicts,
)
from edgeloom.functions.types import are_key_types_compatible
from edgeloom.graph import PropertyGraph, Relation, VertexTable
from edgeloom.operators.adjacency import (
    Adjacency,
    build_adjacencies,
    get_edge_column_aliases,
)
from edgeloom.operators.features import DEFAULT_POLICY, FeaturePolicy
from edgeloom.operators.ids import (
    VERTEX_COLUMNS,
    VertexIndex,
    index_vertices,
    validate_primary_key,
)
from edgeloom.plans.combine import checksum
from edgeloom.plans.numbering import repartition_by_index
from edgeloom.plans.parallel import map_concurrently
from edgeloom.sources.frames import TableLike, as_frame


@dataclass(frozen=True)
class GraphDataset:
    """One node set per vertex type and one adjacency per relation, with features as columns."""

    nodes: Mapping[str, VertexIndex]
    relations: Mapping[Relation, Adjacency]

    def single(self) -> tuple[VertexIndex, Adjacency]:
        """Return the node set and the adjacency of a homogeneous dataset."""
        if len(self.nodes) != 1 or len(self.relations) != 1:
            raise GraphKindError("the dataset is heterogeneous; use save_heterogeneous")
        return next(iter(self.nodes.values())), next(iter(self.relations.values()))

    def with_node_features(self, vertex_type: str, features: TableLike) -> GraphDataset:
        """Add node features, such as model predictions, from a table with one row per ``vid``."""
        index = self.nodes[vertex_type]
        enriched = replace(index, rows=_join_features(index.rows, features, "vid"))
        return replace(self, nodes={**self.nodes, vertex_type: enriched})

    def with_edge_features(
        self, relation: Sequence[str], features: TableLike
    ) -> GraphDataset:
        """Add edge features from a table with one row per ``pos``."""
        key = Relation(*relation)
        adjacency = self.relations[key]
        enriched = replace(
            adjacency, edges=_join_features(adjacency.edges, features, "pos")
        )
        return replace(self, relations={**self.relations, key: enriched})


def build_dataset(
    graph: PropertyGraph, policy: FeaturePolicy = DEFAULT_POLICY
) -> GraphDataset:
    """Build every relation of a graph, keeping the properties that ``policy`` accepts."""
    graph = policy.select_all(graph)
    nodes, relations = build_adjacencies(graph)
    for table in graph.edge_tables:
        aliases, adjacency = get_edge_column_aliases(table), relations[table.relation]
        sort_only_cols = [
            aliases[name] for name in table.order if name not in table.properties
        ]
        relations[table.relation] = replace(
            adjacency, edges=adjacency.edges.drop(*sort_only_cols)
        )
    return GraphDataset(nodes, relations)


def assemble_dataset(
    graph: PropertyGraph,
    adjacencies: Mapping[str, Adjacency],
    policy: FeaturePolicy = DEFAULT_POLICY,
) -> GraphDataset:
    """Build a dataset like ``build_dataset``, but from existing adjacencies keyed by edge type.

    Ids, edges, weights and edge features come from the adjacencies. Vertex features are joined by
    key and are null for vertices since deleted from their table. All relations must use the same id
    mapping for a given vertex type.
    """
    graph = policy.select_all(graph)
    indexes_by_type, columns = defaultdict(list), {}
    for table in graph.edge_tables:
        if table.name not in adjacencies:
            raise GraphError(
                f"no adjacency is given for {table.name} of graph {graph.name}"
            )
        adjacency = adjacencies[table.name]
        features = [get_edge_column_aliases(table)[name] for name in table.properties]
        if missing := [
            name for name in features if name not in adjacency.edges.columns
        ]:
            raise GraphError(
                f"the adjacency of {table.name} was built without {', '.join(missing)}"
            )
        weight = [] if adjacency.weight_kind == "none" else ["weight"]
        columns[table.name] = ["pos", "src", "dst", *map(quoted, features), *weight]
        indexes_by_type[table.relation.src_type].append(adjacency.sources)
        indexes_by_type[table.relation.dst_type].append(adjacency.targets)

    def build_index(table: VertexTable) -> tuple[str, VertexIndex]:
        indexes = indexes_by_type.get(table.name)
        return table.name, (
            _with_properties(table, indexes) if indexes else index_vertices(table)
        )

    nodes = dict(map_concurrently(graph.spark, build_index, graph.vertex_tables))
    relations = {}
    for table in graph.edge_tables:
        source, name, target = table.relation
        edges = adjacencies[name].edges_in_order().select(columns[name])
        relations[table.relation] = replace(
            adjacencies[name], sources=nodes[source], targets=nodes[target], edges=edges
        )
    # Sort only the node sets, since relations rejoin their vertices and sort the result anyway.
    for name in indexes_by_type:
        vertices = nodes[name].rows
        size = nodes[name].size
        nodes[name] = VertexIndex(repartition_by_index(vertices, "vid", size), size)
    return GraphDataset(nodes, relations)


def edge_features(adjacency: Adjacency) -> list[str]:
    """Return the names of all edge columns except ``pos``, ``src`` and ``dst``."""
    return columns_except(adjacency.edges, "pos", "src", "dst")


def _with_properties(table: VertexTable, indexes: Sequence[VertexIndex]) -> VertexIndex:
    first, *others = {id(index): index for index in indexes}.values()
    id_maps = [index.rows.select("vid", "vkey") for index in (first, *others)]
    if (
        others
        and len(set(map_concurrently(first.rows.sparkSession, checksum, id_maps))) > 1
    ):
        raise GraphError(
            f"the adjacencies were built on different versions of {table.name}"
        )
    if not are_key_types_compatible(
        first.rows.schema["vkey"].dataType, table.rows.schema[table.key].dataType
    ):
        raise InvalidKeyError(
            f"an adjacency has keys of another type than {table.name}.{table.key}"
        )
    if not table.key_is_checked:
        validate_primary_key(table)
    aliases = resolve_name_conflicts(table.properties, VERTEX_COLUMNS)
    properties_df = table.rows.selectExpr(
        alias_expr(table.key, "vkey"), *(alias_expr(*p) for p in aliases.items())
    )
    joined = (
        id_maps[0]
        .join(properties_df, "vkey", "left")
        .select("vid", *map(quoted, properties_df.columns))
    )
    return VertexIndex(joined, first.size)


def _join_features(df: DataFrame, features: TableLike, join_key: str) -> DataFrame:
    features_df = as_frame(df.sparkSession, features)
    existing_columns = {name.lower() for name in df.columns}
    conflicts = [
        name
        for name in columns_except(features_df, join_key)
        if name.lower() in existing_columns
    ]
    if conflicts:
        raise GraphError(f"the dataset already has a column {', '.join(conflicts)}")
    validate_primary_key(VertexTable("added features", features_df, join_key))
    return df.join(features_df, join_key, "left")
