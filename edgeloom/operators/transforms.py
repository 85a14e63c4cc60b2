"""Graph transformations: transpose, symmetrise, subgraph, type merge and point-in-time snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.names import rename_reserved_columns
from edgeloom.graph import PropertyGraph, symmetrise_edges
from edgeloom.operators.adjacency import (
    Adjacency,
    IndexedEdges,
    compress,
    resolve_graph,
)
from edgeloom.operators.ids import VertexIndex
from edgeloom.plans.combine import union_all, union_labelled
from edgeloom.plans.numbering import number_rows, add_running_totals


def transpose(adjacency: Adjacency) -> Adjacency:
    """Reverse every edge. ``forward_pos`` references the original edge for feature lookups."""
    reversed_df = rename_reserved_columns(adjacency.edges, "forward_pos")
    rename_map = {"src": "dst", "dst": "src", "pos": "forward_pos"}
    reversed_df = reversed_df.toDF(
        *(rename_map.get(name, name) for name in reversed_df.columns)
    )
    return compress(
        IndexedEdges(adjacency.targets, adjacency.sources, reversed_df), ["forward_pos"]
    )


def symmetrise(indexed: IndexedEdges) -> Adjacency:
    """Return a homogeneous graph with one edge per direction per adjacent pair and no self-loops.

    ``merged_edges`` counts the pair's original edges, ``weight`` sums their weights (null as 0, or
    1 per edge if unweighted) and ``mutual`` indicates whether the input has both directions.
    """
    weight_expr = "coalesce(weight, 0)" if "weight" in indexed.edges.columns else "1L"
    pairs_df = (
        indexed.edges.filter("src <> dst")
        .groupBy(F.expr("least(src, dst) AS low"), F.expr("greatest(src, dst) AS high"))
        .agg(
            F.expr("count(*) AS merged_edges"),
            F.expr(f"sum({weight_expr}) AS weight"),
            F.expr("min(src) <> max(src) AS mutual"),
        )
        .withColumnsRenamed({"low": "src", "high": "dst"})
    )
    return compress(
        IndexedEdges(indexed.sources, indexed.targets, symmetrise_edges(pairs_df))
    )


def induced_subgraph(
    adjacency: Adjacency,
    vertex_filter: Column | str,
    edge_filter: Column | str = "true",
) -> Adjacency:
    """Filter a homogeneous graph to the matching vertices and the matching edges between them.

    The result is reindexed in its original order. ``parent_vid`` and ``parent_pos`` reference the
    parent graph.
    """
    vertices_df = rename_reserved_columns(
        adjacency.sources.rows.filter(vertex_filter), "parent_vid"
    )
    vertex_index = VertexIndex(
        *number_rows(
            vertices_df.withColumnRenamed("vid", "parent_vid"), ["parent_vid"], "vid"
        )
    )
    edges_df = rename_reserved_columns(
        adjacency.edges.filter(edge_filter), "parent_pos"
    ).withColumnsRenamed({"pos": "parent_pos", "src": "src_vkey", "dst": "dst_vkey"})
    for side in ("src", "dst"):
        id_lookup_df = vertex_index.rows.selectExpr(
            f"parent_vid AS {side}_vkey", f"vid AS {side}"
        )
        edges_df = edges_df.join(id_lookup_df, f"{side}_vkey").drop(f"{side}_vkey")
    return compress(IndexedEdges(vertex_index, vertex_index, edges_df), ["parent_pos"])


def merge_types(graph: PropertyGraph) -> tuple[Adjacency, dict[str, range]]:
    """Merge all relations into one adjacency and return it with each vertex type's id range.

    Types get consecutive ranges of a shared id space, in the graph's order. Vertices retain their
    ``vertex_type`` and their key as a string, and edges retain their ``relation``.
    """
    key_only_tables = [replace(table, properties=()) for table in graph.vertex_tables]
    indexes, relations = resolve_graph(replace(graph, vertex_tables=key_only_tables))
    offsets = accumulate((index.size for index in indexes.values()), initial=0)
    id_ranges = {
        name: range(offset, offset + indexes[name].size)
        for name, offset in zip(indexes, offsets)
    }
    vertex_dfs = {
        name: index.rows.selectExpr(
            f"vid + {id_ranges[name].start} AS vid", "string(vkey) AS vkey"
        )
        for name, index in indexes.items()
    }
    edge_dfs = {
        relation.edge_type: indexed.edges.selectExpr(
            f"src + {id_ranges[relation.src_type].start} AS src",
            f"dst + {id_ranges[relation.dst_type].start} AS dst",
        )
        for relation, indexed in relations.items()
    }
    vertex_index = VertexIndex(
        union_labelled("vertex_type", vertex_dfs), sum(map(len, id_ranges.values()))
    )
    return (
        compress(
            IndexedEdges(
                vertex_index, vertex_index, union_labelled("relation", edge_dfs)
            )
        ),
        id_ranges,
    )


def snapshot_offsets(
    vertices_df: DataFrame, edges_df: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Compute adjacency offsets as of just before the start of each cutoff date.

    The result has the columns ``cutoff``, ``id``, ``vid``, ``out_degree`` and ``row_start``.
    Vertices and edges are valid from ``since``, and an edge is included only once both endpoints
    exist. All snapshots share one pass over the edges and one sort of the vertices, because ids and
    row offsets are running totals of membership and degree.
    """
    vertices_df = vertices_df.filter("since IS NOT NULL").selectExpr(
        "id", "since AS joined"
    )
    edges_df = (
        edges_df.filter("since IS NOT NULL")
        .join(vertices_df.toDF("src", "src_joined"), "src")
        .join(vertices_df.toDF("dst", "dst_joined"), "dst")
        .selectExpr("src AS id", "greatest(since, src_joined, dst_joined) AS usable")
    )
    count_exprs = []
    total_exprs = {}
    snapshot_exprs = []
    for i, cutoff in enumerate(cutoffs):
        cutoff_sql = f"DATE '{cutoff.isoformat()}'"
        count_exprs += [
            f"count_if(joined < {cutoff_sql}) AS member{i}",
            f"count_if(usable < {cutoff_sql}) AS out{i}",
        ]
        total_exprs |= {f"members{i}": f"member{i}", f"end{i}": f"out{i}"}
        snapshot_exprs.append(
            f"{cutoff_sql}, member{i}, members{i} - 1, out{i}, end{i} - out{i}"
        )
    vertex_stats_df = (
        union_all([edges_df, vertices_df]).groupBy("id").agg(*map(F.expr, count_exprs))
    )
    stack_expr = f"stack({len(cutoffs)}, {', '.join(snapshot_exprs)})"
    return (
        add_running_totals(
            number_rows(vertex_stats_df, ["id"], "place"), "place", total_exprs
        )
        .selectExpr(
            "id", f"{stack_expr} AS (cutoff, member, vid, out_degree, row_start)"
        )
        .filter("member > 0")
        .select("cutoff", "id", "vid", "out_degree", "row_start")
    )
