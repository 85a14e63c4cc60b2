"""Write a graph dataset back as regular tables.

Every table includes its id (``vid`` or ``pos``) because storage does not preserve row order. Node
tables also keep the original key. Edge lists name their endpoint columns ``src`` and ``_dst``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from edgeloom.errors import GraphError
from edgeloom.operators.adjacency import Adjacency
from edgeloom.operators.datasets import GraphDataset, edge_features
from edgeloom.sources.tables import TableStore


def save_homogeneous(
    dataset: GraphDataset,
    tables: TableStore,
    node_table: str,
    edge_feature_table: str,
    edge_table: str,
) -> None:
    """Create the node feature table, the edge feature table and the edge list."""
    if len({node_table, edge_feature_table, edge_table}) < 3:
        raise GraphError("the three tables need three different names")
    nodes, adjacency = dataset.single()
    tables.create(
        {
            node_table: nodes.rows,
            edge_feature_table: edge_feature_rows(adjacency),
            edge_table: edge_list(adjacency),
        }
    )


def save_heterogeneous(dataset: GraphDataset, tables: TableStore) -> list[str]:
    """Create the tables for every node and edge type, and return their names.

    The tables are ``nodes_<type>``, ``edges_<type>`` and, for edge types that have features,
    ``edge_features_<type>``.
    """
    table_dfs = {f"nodes_{name}": nodes.rows for name, nodes in dataset.nodes.items()}
    for relation, adjacency in dataset.relations.items():
        table_dfs[f"edges_{relation.edge_type}"] = edge_list(adjacency)
        if edge_features(adjacency):
            table_dfs[f"edge_features_{relation.edge_type}"] = edge_feature_rows(
                adjacency
            )
    tables.create(table_dfs)
    return list(table_dfs)


def edge_list(adjacency: Adjacency) -> DataFrame:
    """Return ``pos``, ``src`` and ``_dst`` for every edge."""
    return adjacency.edges.selectExpr("pos", "src", "dst AS _dst")


def edge_feature_rows(adjacency: Adjacency) -> DataFrame:
    """Return ``pos`` and the feature columns for every edge."""
    return adjacency.edges.drop("src", "dst")
