"""Pre-build data quality checks for invalid vertex keys and dangling edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.names import alias_expr, resolve_name_conflicts
from edgeloom.graph import EdgeTable, PropertyGraph
from edgeloom.plans.combine import fits_broadcast, left_join_spreading_nulls
from edgeloom.plans.scratch import materialize_with_metrics

_DIAGNOSTIC_COLUMNS = ("src_problem", "src_text", "dst_problem", "dst_text")


def key_problems(df: DataFrame, key: str) -> DataFrame:
    """Return primary key violations as ``problem``, ``key_text`` and ``row_count``.

    The result has one ``repeated`` row per duplicated value, and a ``null`` row if any key is null.
    """
    counts_df = df.selectExpr(alias_expr(key, "value")).groupBy("value").count()
    return counts_df.filter("value IS NULL OR count > 1").selectExpr(
        "IF(value IS NULL, 'null', 'repeated') AS problem",
        "coalesce(CAST(value AS STRING), '') AS key_text",
        "count AS row_count",
    )


def find_dangling_edges(graph: PropertyGraph, edges: EdgeTable) -> DataFrame:
    """Return the full edge rows that a build would drop, with the reason for each endpoint.

    ``src_problem`` and ``dst_problem`` are ``'null'``, ``'unknown'``, or NULL for a valid endpoint.
    ``src_text`` and ``dst_text`` hold the endpoint keys as strings.

    Unknown keys are found using only the key columns. Full rows are shuffled only if there are
    too many unknown keys to broadcast.
    """
    sources, targets = graph.ends(edges)
    edges.require_comparable(sources.keys("vkey"), targets.keys("vkey"))
    key_exprs = alias_expr(edges.src_key, "src"), alias_expr(edges.dst_key, "dst")
    edges_df = edges.rows.selectExpr(*key_exprs, "struct(*) AS edge")
    diagnostic_exprs = []
    endpoints_df = edges.rows.selectExpr(*key_exprs)
    for side, vertices in (("src", sources), ("dst", targets)):
        edges_df = left_join_spreading_nulls(
            edges_df, _find_unknown_keys(endpoints_df, vertices.keys(side), side), side
        )
        diagnostic_exprs += [
            f"CASE WHEN {side} IS NULL THEN 'null' WHEN {side}_unknown THEN 'unknown' END"
            f" AS {side}_problem",
            f"coalesce(CAST({side} AS STRING), '') AS {side}_text",
        ]
    edge_exprs = (
        f"edge.{alias_expr(*pair)}"
        for pair in resolve_name_conflicts(
            edges.rows.columns, _DIAGNOSTIC_COLUMNS
        ).items()
    )
    return edges_df.selectExpr(*edge_exprs, *diagnostic_exprs).filter(
        "coalesce(src_problem, dst_problem) IS NOT NULL"
    )


def dangling_report(dangling: DataFrame) -> DataFrame:
    """Count the output of ``find_dangling_edges`` by ``side``, ``problem`` and ``key_text``."""
    endpoints_df = dangling.selectExpr(
        "stack(2, 'src', src_problem, src_text, 'dst', dst_problem, dst_text)"
        " AS (side, problem, key_text)"
    )
    return (
        endpoints_df.filter("problem IS NOT NULL")
        .groupBy("side", "problem", "key_text")
        .agg(F.expr("count(*) AS row_count"))
    )


def _find_unknown_keys(df: DataFrame, known_keys_df: DataFrame, key: str) -> DataFrame:
    """Return distinct non-null keys missing from ``known_keys_df``, flagged ``<key>_unknown``."""
    unmatched_df = (
        df.select(key)
        .filter(f"{key} IS NOT NULL")
        .distinct()
        .join(known_keys_df, key, "anti")
    )
    # Estimate the size as one row per key, plus one for every 32 bytes of its string form.
    size_expr = f"coalesce(sum(1 + octet_length(CAST({key} AS STRING)) DIV 32), 0)"
    flagged_df, metrics = materialize_with_metrics(
        unmatched_df.selectExpr(key, f"true AS {key}_unknown"), size=size_expr
    )
    can_broadcast = fits_broadcast(flagged_df.drop(key), metrics["size"])
    return flagged_df.hint("broadcast" if can_broadcast else "merge")
