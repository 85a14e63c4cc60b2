"""Dangling edges are detected without shuffling the valid edges."""

from __future__ import annotations

from edgeloom.operators.quality import find_dangling_edges
from tests import tiny
from tests.support import plan_of, rows_of, settings


def test_edges_are_not_shuffled_when_vertices_exceed_broadcast_threshold(spark):
    graph = tiny.social(spark)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        dangling_df = find_dangling_edges(graph, graph.edge_tables[0])
        assert "Exchange hashpartitioning" not in plan_of(dangling_df)
        assert rows_of(dangling_df, "k", "src_problem", "dst_problem") == [
            (106, None, "unknown"),
            (107, "unknown", None),
            (108, "null", None),
            (109, None, "null"),
        ]
