"""Turn relational tables into graph datasets on Spark, and graphs back into tables."""

from edgeloom.graph import EdgeTable, Graph, PropertyGraph, Relation, VertexTable
from edgeloom.operators.adjacency import Adjacency, build_adjacency, build_csr
from edgeloom.operators.datasets import GraphDataset, build_dataset
from edgeloom.operators.features import FeaturePolicy
from edgeloom.operators.statements import expose, run_sql, run_sql_for_each
from edgeloom.operators.upkeep import append_rows
from edgeloom.plans.scratch import scratch_scope
from edgeloom.session import get_session
from edgeloom.sinks.adjacency_store import AdjacencyStore
from edgeloom.sinks.exports import export_coo, export_csr, export_hetero, open_dataset
from edgeloom.sinks.graph_tables import save_heterogeneous, save_homogeneous
from edgeloom.sinks.named_graphs import export_named, store_named
from edgeloom.sources.catalog import GraphCatalog
from edgeloom.sources.tables import DatabaseTables, FolderTables

__all__ = [
    "Adjacency",
    "AdjacencyStore",
    "DatabaseTables",
    "EdgeTable",
    "FeaturePolicy",
    "FolderTables",
    "Graph",
    "GraphCatalog",
    "GraphDataset",
    "PropertyGraph",
    "Relation",
    "VertexTable",
    "append_rows",
    "build_adjacency",
    "build_csr",
    "build_dataset",
    "export_coo",
    "export_csr",
    "export_hetero",
    "export_named",
    "expose",
    "get_session",
    "open_dataset",
    "run_sql",
    "run_sql_for_each",
    "save_heterogeneous",
    "save_homogeneous",
    "scratch_scope",
    "store_named",
]
