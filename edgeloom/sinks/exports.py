"""Export graphs as sharded Parquet in the layouts graph learning libraries use, and read them back.

Each table is split into files of sorted, consecutive ids. The manifest lists those files in order,
along with counts and feature names. A trainer that concatenates them gets arrays in which row ``i``
belongs to vertex or edge ``i``. A single sort both assigns edge ids and orders the files.

Every export builds its graph unless ``adjacencies`` is provided, with one adjacency per edge type
(for example, restored from an ``AdjacencyStore``).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from edgeloom.errors import GraphKindError
from edgeloom.functions.names import (
    columns_except,
    quoted,
    alias_expr,
    resolve_name_conflicts,
)
from edgeloom.graph import PropertyGraph, Relation
from edgeloom.operators.adjacency import EDGE_COLUMNS, Adjacency, add_edge_sources
from edgeloom.operators.datasets import GraphDataset, assemble_dataset, build_dataset
from edgeloom.operators.features import (
    DEFAULT_POLICY,
    FeaturePolicy,
    build_edge_matrix,
    build_node_matrix,
)
from edgeloom.operators.ids import VERTEX_COLUMNS, VertexIndex
from edgeloom.plans.parallel import map_concurrently
from edgeloom.sinks.bundles import Bundle

Adjacencies = Mapping[str, Adjacency] | None


def export_coo(
    graph: PropertyGraph,
    path: str,
    policy: FeaturePolicy = DEFAULT_POLICY,
    adjacencies: Adjacencies = None,
) -> Bundle:
    """Write a homogeneous graph as the tables ``x``, ``edge_index`` and ``edge_attr``."""
    _require_homogeneous(graph)
    graph = policy.select_all(graph)
    dataset = _resolve_dataset(graph, policy, adjacencies)
    nodes, adjacency = dataset.single()
    x = build_node_matrix(graph.vertex_tables[0], nodes, policy)
    edge_attr = build_edge_matrix(graph.edge_tables[0], adjacency, policy)
    tables = {
        "x": x.rows,
        "edge_index": adjacency.coo(),
        "edge_attr": edge_attr.rows.drop("src", "dst"),
    }
    return _write_homogeneous(dataset, path, "coo", tables, x.names, edge_attr.names)


def export_csr(
    graph: PropertyGraph,
    path: str,
    policy: FeaturePolicy = DEFAULT_POLICY,
    adjacencies: Adjacencies = None,
) -> Bundle:
    """Write a homogeneous graph as ``nodes`` with row offsets and ``edges`` with destinations.

    Each feature keeps its name and type, so 64-bit integers lose no precision.
    """
    _require_homogeneous(graph)
    dataset = _resolve_dataset(graph, policy, adjacencies)
    nodes, adjacency = dataset.single()
    tables = {
        "nodes": adjacency.offsets.drop("out_degree"),
        "edges": adjacency.edges.drop("src"),
    }
    return _write_homogeneous(
        dataset, path, "csr", tables, nodes.properties, _get_feature_columns(adjacency)
    )


def export_hetero(
    graph: PropertyGraph,
    path: str,
    relations: Iterable[tuple[str, str, str]] | None = None,
    policy: FeaturePolicy = DEFAULT_POLICY,
    adjacencies: Adjacencies = None,
) -> Bundle:
    """Write ``nodes_<type>`` per vertex type, and ``offsets_`` and ``edges_<type>`` per relation.

    ``relations`` selects the ``(source type, edge type, destination type)`` triples to export and
    defaults to all of them. Features are named ``<table>.<column>``.
    """
    if graph.is_homogeneous:
        raise GraphKindError(
            f"graph {graph.name} is homogeneous; use export_csr or export_coo"
        )
    if relations is not None:
        graph = replace(
            graph, edge_tables=[graph.edge_table(triple) for triple in relations]
        )
    dataset = _resolve_dataset(graph, policy, adjacencies)
    tables = {
        f"nodes_{name}": _qualify(nodes.rows, name, nodes.properties)
        for name, nodes in dataset.nodes.items()
    }
    offsets = map_concurrently(
        graph.spark, lambda adj: adj.ranges(), dataset.relations.values()
    )
    for ((_, name, _), adjacency), ranges in zip(dataset.relations.items(), offsets):
        tables[f"offsets_{name}"] = ranges
        tables[f"edges_{name}"] = _qualify(
            adjacency.edges, name, _get_feature_columns(adjacency)
        )
    features = {
        name: [c for c in df.columns if "." in c] for name, df in tables.items()
    }
    return _write(dataset, path, "hetero", tables, features=features)


def open_dataset(spark: SparkSession, path: str) -> GraphDataset:
    """Load an export of any layout from its files alone, to add features or save it as tables.

    COO feature vectors are expanded into one double column per feature.
    """
    bundle = Bundle.open(spark, path)
    nodes = {
        name: VertexIndex(_read_nodes(bundle, name), count)
        for name, count in bundle.facts["node_counts"].items()
    }
    relations = {}
    for entry in bundle.facts["relations"]:
        source, name, target = relation = Relation(*map(entry.get, Relation._fields))
        edges = _read_edges(bundle, name)
        if entry["weight_kind"] == "none":
            edges = edges.drop("weight")
        relations[relation] = Adjacency(
            nodes[source], nodes[target], edges, entry["edge_count"]
        )
    return GraphDataset(nodes, relations)


def _resolve_dataset(
    graph: PropertyGraph, policy: FeaturePolicy, adjacencies: Adjacencies
) -> GraphDataset:
    if adjacencies is None:
        return build_dataset(graph, policy)
    return assemble_dataset(graph, adjacencies, policy)


def _write_homogeneous(
    dataset: GraphDataset,
    path: str,
    layout: str,
    tables: Mapping[str, DataFrame],
    node_features: Sequence[str],
    edge_features: Sequence[str],
) -> Bundle:
    nodes, adjacency = dataset.single()
    counts = {"node_count": nodes.size, "edge_count": adjacency.edge_count}
    feature_names = {"node_features": node_features, "edge_features": edge_features}
    return _write(dataset, path, layout, tables, **counts, **feature_names)


def _write(
    dataset: GraphDataset,
    path: str,
    layout: str,
    tables: Mapping[str, DataFrame],
    **facts: Any,
) -> Bundle:
    return Bundle.write(
        next(iter(tables.values())).sparkSession,
        path,
        tables,
        numbered_by={name: df.columns[0] for name, df in tables.items()},
        layout=layout,
        node_counts={name: nodes.size for name, nodes in dataset.nodes.items()},
        relations=[
            {
                **relation._asdict(),
                "edge_count": adj.edge_count,
                "weight_kind": adj.weight_kind,
            }
            for relation, adj in dataset.relations.items()
        ],
        **facts,
    )


def _read_nodes(bundle: Bundle, node_type: str) -> DataFrame:
    if bundle.facts["layout"] == "coo":
        return _expand_feature_vector(
            bundle.table("x"), "x", bundle.facts["node_features"], VERTEX_COLUMNS
        )
    if bundle.facts["layout"] == "csr":
        return bundle.table("nodes").drop("row_start", "row_end")
    return _unqualify(bundle.table(f"nodes_{node_type}"), node_type)


def _read_edges(bundle: Bundle, edge_type: str) -> DataFrame:
    if bundle.facts["layout"] == "coo":
        edges = bundle.table("edge_index").join(bundle.table("edge_attr"), "pos")
        return _expand_feature_vector(
            edges, "edge_attr", bundle.facts["edge_features"], EDGE_COLUMNS
        )
    if bundle.facts["layout"] == "csr":
        return add_edge_sources(bundle.table("nodes"), bundle.table("edges")).drop(
            "src_vkey"
        )
    return _unqualify(bundle.table(f"edges_{edge_type}"), edge_type)


def _require_homogeneous(graph: PropertyGraph) -> None:
    if not graph.is_homogeneous:
        raise GraphKindError(
            f"graph {graph.name} has {len(graph.vertex_tables)} vertex table(s) and "
            f"{len(graph.edge_tables)} edge table(s), not one of each; use export_hetero"
        )


def _get_feature_columns(adjacency: Adjacency) -> list[str]:
    return columns_except(adjacency.edges, *EDGE_COLUMNS)


def _qualify(df: DataFrame, table_name: str, features: Sequence[str]) -> DataFrame:
    qualified_exprs = (alias_expr(name, f"{table_name}.{name}") for name in features)
    return df.selectExpr(*columns_except(df, *features), *qualified_exprs)


def _unqualify(df: DataFrame, table_name: str) -> DataFrame:
    return df.toDF(*(name.removeprefix(f"{table_name}.") for name in df.columns))


def _expand_feature_vector(
    df: DataFrame,
    vector_col: str,
    feature_names: Sequence[str],
    reserved_names: Sequence[str],
) -> DataFrame:
    aliases = resolve_name_conflicts(feature_names, reserved_names).values()
    feature_exprs = (
        f"{vector_col}[{i}] AS {quoted(name)}" for i, name in enumerate(aliases)
    )
    return df.selectExpr(*columns_except(df, vector_col), *feature_exprs)
