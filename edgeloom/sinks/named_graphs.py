"""Store the graphs of a catalog once, and export them by name as often as needed."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from edgeloom.errors import GraphError
from edgeloom.functions.names import make_unique_name, alias_expr
from edgeloom.functions.types import is_orderable
from edgeloom.graph import EdgeTable, PropertyGraph, VertexTable
from edgeloom.operators.adjacency import Adjacency, get_edge_column_aliases
from edgeloom.operators.datasets import build_dataset
from edgeloom.operators.features import DEFAULT_POLICY, FeaturePolicy, Table
from edgeloom.plans.parallel import map_concurrently
from edgeloom.sinks.adjacency_store import AdjacencyStore
from edgeloom.sinks.bundles import Bundle
from edgeloom.sinks.exports import export_csr, export_hetero
from edgeloom.sources.catalog import CatalogEntry, Endpoint, GraphCatalog


def find_valid_graphs(
    catalog: GraphCatalog, vertex_keys: Mapping[str, str]
) -> list[str]:
    """Return the names of graphs whose tables exist and whose edges all have valid foreign keys.

    A foreign key must reference the key of a vertex table in the same graph and match its type.
    ``vertex_keys`` maps each allowed vertex table to its key column.
    """

    def is_valid_graph(name: str) -> bool:
        vertex_tables = {
            entry.member_table for entry in catalog.members(name, "vertex")
        }
        keys = {
            table: catalog.column(table, vertex_keys.get(table))
            for table in vertex_tables
        }

        def references_key(entry: CatalogEntry, endpoint: Endpoint) -> bool:
            foreign_key = catalog.column(entry.member_table, endpoint.key)
            vertex_key = keys.get(endpoint.table)
            if not foreign_key or not vertex_key:
                return False
            return (
                endpoint.column == vertex_key.name
                and foreign_key.dataType == vertex_key.dataType
            )

        edge_entries = catalog.members(name, "edge")
        endpoint_checks = (
            references_key(entry, endpoint)
            for entry in edge_entries
            for endpoint in (entry.source, entry.target)
        )
        return bool(keys) and all(keys.values()) and all(endpoint_checks)

    return sorted(
        filter(is_valid_graph, {entry.graph_name for entry in catalog.entries})
    )


def store_named(
    catalog: GraphCatalog,
    name: str | Sequence[str],
    store: AdjacencyStore,
    weights: Mapping[str, str] | None = None,
    keyed: Collection[str] = (),
    policy: FeaturePolicy = DEFAULT_POLICY,
) -> list[int]:
    """Store each relation with its features under its ``entry_id``, and return those ids.

    ``name`` is one graph name or several. Shared vertex tables and relations are built only once.

    ``weights`` maps table names to their weight columns. Parallel edges are sorted by all orderable
    columns of their table, from left to right. Tables listed in ``keyed`` have a unique first
    column, which is sufficient as the sort key.
    """
    vertex_tables: dict[tuple[str, str], VertexTable] = {}
    edge_tables: dict[CatalogEntry, EdgeTable] = {}

    def configure_edge_table(table: EdgeTable, entry: CatalogEntry) -> EdgeTable:
        schema = catalog.tables[entry.member_table].schema
        sort_cols = [field.name for field in schema if is_orderable(field.dataType)]
        source, target = (
            vertex_tables[endpoint.table, endpoint.column]
            for endpoint in (entry.source, entry.target)
        )
        return replace(
            table,
            relation=(
                source.name,
                _unique_type_name(table, edge_tables.values()),
                target.name,
            ),
            order=sort_cols[:1] if entry.member_table in keyed else sort_cols,
            weight=(weights or {}).get(entry.member_table),
        )

    graph_names = [name] if isinstance(name, str) else name
    for graph in (
        policy.select_all(catalog.graph(graph_name)) for graph_name in graph_names
    ):
        for table in graph.vertex_tables:
            key_table = replace(
                table,
                name=_unique_type_name(table, vertex_tables.values()),
                properties=(),
            )
            vertex_tables.setdefault((table.name, table.key), key_table)
        for table, entry in zip(graph.edge_tables, catalog.members(graph.name, "edge")):
            edge_tables[entry] = configure_edge_table(table, entry)
    if not vertex_tables:
        return []
    builds = _group_shared_builds(edge_tables)
    merged_graph = PropertyGraph(
        ", ".join(graph_names), list(vertex_tables.values()), [b.table for b in builds]
    )
    adjacencies = build_dataset(merged_graph, replace(policy, by_name=False)).relations

    def save_build(build: _SharedBuild) -> None:
        shared_adjacency = adjacencies[build.table.relation]
        offsets = None
        for entry in build.entries:
            entry_adjacency = _select_table_features(
                edge_tables[entry], shared_adjacency, build.table
            )
            offsets = store.save(entry_adjacency, entry.entry_id, offsets).offsets()

    map_concurrently(catalog.spark, save_build, builds)
    return [entry.entry_id for entry in edge_tables]


def export_named(
    catalog: GraphCatalog,
    name: str,
    store: AdjacencyStore,
    adjacency_ids: Sequence[int],
    path: str,
    policy: FeaturePolicy = DEFAULT_POLICY,
    keys_are_checked: bool = False,
) -> Bundle:
    """Export a graph from stored adjacencies, given one id per edge entry in entry order.

    Homogeneous graphs use the CSR layout; all others use the heterogeneous layout. Set
    ``keys_are_checked`` if ``store_named`` has just built the graph from the same ``catalog``.
    """
    graph = catalog.graph(name)
    vertex_tables = [
        replace(t, key_is_checked=keys_are_checked) for t in graph.vertex_tables
    ]
    graph = replace(graph, vertex_tables=vertex_tables)
    if len(adjacency_ids) != len(graph.edge_tables):
        raise GraphError(f"graph {name} needs {len(graph.edge_tables)} adjacency id(s)")
    adjacencies = {
        t.name: store.load(adjacency_id).restore()
        for t, adjacency_id in zip(graph.edge_tables, adjacency_ids)
    }
    export = export_csr if graph.is_homogeneous else export_hetero
    return export(graph, path, policy=policy, adjacencies=adjacencies)


class _SharedBuild(NamedTuple):
    """An edge table built once for a group of entries, with the union of their features."""

    table: EdgeTable
    entries: list[CatalogEntry]


def _group_shared_builds(
    edge_tables: Mapping[CatalogEntry, EdgeTable],
) -> list[_SharedBuild]:
    """Group entries that have the same edges in the same sort order.

    Features and weight are the final tiebreakers, so an entry is grouped with one whose sort
    columns have its own as a prefix.
    """
    sort_specs = {}
    for entry, table in edge_tables.items():
        sort_cols = dict.fromkeys(
            filter(None, [*table.order, *table.properties, table.weight])
        )
        sort_specs[entry] = (entry.member_table, entry.source, entry.target, *sort_cols)
    groups, builds = defaultdict(list), []
    for entry, prefix in sort_specs.items():
        candidates = (
            other for other, spec in sort_specs.items() if spec[: len(prefix)] == prefix
        )
        groups[max(candidates, key=lambda other: len(sort_specs[other]))].append(entry)
    for base_entry, entries in groups.items():
        features = dict.fromkeys(
            name for e in (base_entry, *entries) for name in edge_tables[e].properties
        )
        builds.append(
            _SharedBuild(
                replace(edge_tables[base_entry], properties=list(features)), entries
            )
        )
    return builds


def _select_table_features(
    table: EdgeTable, adjacency: Adjacency, shared_table: EdgeTable
) -> Adjacency:
    shared_aliases = get_edge_column_aliases(shared_table)
    table_aliases = get_edge_column_aliases(table)
    features = (
        alias_expr(shared_aliases[name], table_aliases[name])
        for name in table.properties
    )
    weight = ["weight"] if table.weight else []
    return replace(
        adjacency,
        edges=adjacency.edges.selectExpr("pos", "src", "dst", *features, *weight),
    )


def _unique_type_name(table: Table, existing_tables: Iterable[Table]) -> str:
    """The table's name, with a number added if another graph has taken it."""
    return make_unique_name(table.name, (other.name for other in existing_tables))
