"""Degree, size and feature statistics, using map-side aggregation to limit skew from hubs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.names import quoted, alias_expr
from edgeloom.functions.values import finite_or_null
from edgeloom.graph import EdgeTable, Graph, PropertyGraph
from edgeloom.plans.combine import union_all

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def degrees(graph: Graph) -> DataFrame:
    """Return ``out_degree`` and ``in_degree`` per vertex ``id``. Self-loops count once in each."""
    endpoints_df = graph.edges.selectExpr(
        "stack(2, src, 1L, 0L, dst, 0L, 1L) AS (id, leaving, entering)"
    )
    zero_counts_df = graph.vertices.selectExpr("id", "0L AS leaving", "0L AS entering")
    return (
        endpoints_df.unionByName(zero_counts_df)
        .groupBy("id")
        .agg(F.expr("sum(leaving) AS out_degree"), F.expr("sum(entering) AS in_degree"))
    )


def out_degrees(graph: Graph) -> DataFrame:
    """Return the ``id`` and ``out_degree`` of every vertex."""
    endpoints_df = graph.edges.selectExpr("src AS id", "1L AS leaving")
    zero_counts_df = graph.vertices.selectExpr("id", "0L AS leaving")
    return (
        endpoints_df.unionByName(zero_counts_df)
        .groupBy("id")
        .agg(F.expr("sum(leaving) AS out_degree"))
    )


def graph_counts(graph: PropertyGraph) -> DataFrame:
    """Return one row of summary counts and the maximum out-degree for a homogeneous graph."""
    keyed_graph = graph.keyed()
    pair_counts_df = keyed_graph.edges.groupBy("src", "dst").count()
    endpoints_df = pair_counts_df.selectExpr(
        "stack(2, src, count, 1L, IF(src = dst, count, 0L), dst, 0L, 0L, 0L)"
        " AS (id, edges, pairs, loops)"
    )
    vertex_stats_df = (
        union_all([endpoints_df, keyed_graph.ids()])
        .groupBy("id")
        .agg(
            *(F.expr(f"sum({name}) AS {name}") for name in ("edges", "pairs", "loops"))
        )
    )
    raw_count_df = graph.edge_tables[0].rows.selectExpr("count(*) AS stored_rows")
    return union_all([vertex_stats_df, raw_count_df]).selectExpr(
        "count(id) AS vertex_count",
        "coalesce(sum(edges), 0) AS edge_count",
        "sum(stored_rows) - coalesce(sum(edges), 0) AS dropped_rows",
        "coalesce(sum(pairs), 0) AS distinct_pairs",
        "coalesce(sum(loops), 0) AS self_loops",
        "count(id) - count(edges) AS isolated_vertices",
        "coalesce(max(edges), 0) AS max_out_degree",
    )


def degree_distribution(graph: PropertyGraph, edges: EdgeTable) -> DataFrame:
    """Return a relation's ``vertex_count`` by ``direction`` (``out``, ``in``) and ``degree``."""
    sources, targets = graph.ends(edges)
    endpoints_df = union_all(
        [
            graph.valid_edges(edges).selectExpr(
                "stack(2, 'out', src, NULL, 'in', NULL, dst) AS (direction, src, dst)",
                "1L AS edge",
            ),
            sources.keys("src").selectExpr("*", "'out' AS direction"),
            targets.keys("dst").selectExpr("*", "'in' AS direction"),
        ]
    )
    return (
        endpoints_df.groupBy("direction", "src", "dst")
        .agg(F.expr("count(edge) AS degree"))
        .groupBy("direction", "degree")
        .agg(F.expr("count(*) AS vertex_count"))
    )


def profile_features(
    df: DataFrame, features: Sequence[str], table_name: str, accuracy: int = 2000
) -> DataFrame:
    """Return each feature's finite and missing counts, exact range and approximate quantiles.

    Each quantile is an observed value, with a relative rank error of at most ``1 / accuracy``.
    """
    finite_exprs = (finite_or_null(quoted(name)) for name in features)
    values_df = df.selectExpr(
        *(f"{expr} AS v{i}" for i, expr in enumerate(finite_exprs))
    )
    probabilities = ", ".join(map(str, _QUANTILES.values()))
    summaries = [
        F.struct(
            F.lit(f"{table_name}.{name}").alias("feature"),
            F.expr(f"count(v{i}) AS finite_count"),
            F.expr(f"count(*) - count(v{i}) AS missing_count"),
            F.expr(f"min(v{i}) AS min_value"),
            F.expr(f"max(v{i}) AS max_value"),
            F.expr(
                f"percentile_approx(v{i}, array({probabilities}), {accuracy}) AS quantiles"
            ),
        )
        for i, name in enumerate(features)
    ]
    return (
        values_df.agg(F.array(*summaries).alias("summaries"))
        .selectExpr("inline(summaries)")
        .selectExpr(
            "*", *(f"quantiles[{i}] AS {name}" for i, name in enumerate(_QUANTILES))
        )
        .drop("quantiles")
    )


def estimate_relation_size(edges: EdgeTable, precision: int = 14) -> DataFrame:
    """Count edges with non-null endpoints and estimate distinct sources, destinations and pairs.

    ``row_count`` is exact, and the distinct counts use HyperLogLog sketches. This takes one scan
    and shuffles only ``2 ** precision`` bytes per sketch per task. The standard error is
    ``1.04 / sqrt(2 ** precision)``, or 0.8% by default.
    """
    endpoints_df = edges.rows.selectExpr(
        alias_expr(edges.src_key, "src"), alias_expr(edges.dst_key, "dst")
    )
    sketch_cols = {"sources": "src", "destinations": "dst", "pairs": "src, dst"}
    return endpoints_df.filter("src IS NOT NULL AND dst IS NOT NULL").selectExpr(
        "count(*) AS row_count",
        *(
            f"hll_sketch_estimate(hll_sketch_agg(xxhash64({columns}), {precision})) AS {name}"
            for name, columns in sketch_cols.items()
        ),
    )
