"""Detect drift between a stored adjacency and the current source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from edgeloom.errors import GraphError, GraphKindError
from edgeloom.functions.names import alias_expr
from edgeloom.graph import EdgeTable, PropertyGraph
from edgeloom.operators.adjacency import get_edge_column_aliases, weight_sql
from edgeloom.sinks.adjacency_store import StoredAdjacency

_DIFFERENCE_SQL = """CASE WHEN stored_ends IS NULL THEN 'added' WHEN current_ends IS NULL THEN 'removed'
                      WHEN stored_ends <> current_ends THEN 'moved'
                      WHEN NOT stored_weight <=> current_weight THEN 'reweighted' END"""


def find_drift(
    stored: StoredAdjacency, current: PropertyGraph, join_key: str
) -> DataFrame:
    """Return one row per changed edge, matched on ``join_key``, which the adjacency must include.

    ``difference`` is the first match among ``added``, ``removed``, ``moved`` and ``reweighted``.
    ``stored_pos``, ``stored_weight`` and ``current_weight`` are null when the edge is missing from
    that side. Endpoints are compared by key, since adding one vertex can shift many vertex ids.
    """
    if len(current.edge_tables) != 1:
        raise GraphKindError(f"graph {current.name} must have one relation")
    table = current.edge_tables[0]
    stored_edges = stored.expand()
    key_alias = get_edge_column_aliases(table).get(join_key, join_key)
    if key_alias not in stored_edges.columns:
        raise GraphError(f"the adjacency was stored without {join_key}")
    weight_col = None if stored.weight_kind == "none" else "weight"
    before = stored_edges.selectExpr(
        alias_expr(key_alias, "key"),
        "(src_vkey AS src, dst_vkey AS dst) AS stored_ends",
        "pos AS stored_pos",
        f"{weight_sql(stored_edges, weight_col)} AS stored_weight",
    )
    current_edges = table.rows.selectExpr(
        alias_expr(table.src_key, "src"),
        alias_expr(table.dst_key, "dst"),
        alias_expr(join_key, "key"),
        f"{weight_sql(table.rows, table.weight)} AS current_weight",
    )
    valid_edges = current.valid_edges(
        EdgeTable(
            table.relation, current_edges, "src", "dst", current_edges.columns[2:]
        )
    )
    after = valid_edges.selectExpr(
        "key", "(src, dst) AS current_ends", "current_weight"
    )
    return (
        before.join(after, "key", "full")
        .selectExpr(
            alias_expr("key", join_key),
            f"{_DIFFERENCE_SQL} AS difference",
            "stored_pos",
            "stored_weight",
            "current_weight",
        )
        .filter("difference IS NOT NULL")
    )
