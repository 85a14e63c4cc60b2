"""Edges are aggregated into community-level edges with a single shuffle."""

from __future__ import annotations

from collections import Counter

import pytest

from edgeloom.algorithms import communities
from edgeloom.plans.routing import MessageRouter
from tests.support import create_graph, plan_of, rows_of
from tests.test_algorithms import IDS, generate_skewed_edges


@pytest.mark.usefixtures("as_on_a_cluster")
def test_community_aggregation_reuses_cached_edges(spark):
    graph = create_graph(spark, IDS, generate_skewed_edges(8))
    edges = graph.neighbours().selectExpr("*", "1L AS weight")
    expected = Counter((src % 3, dst % 3) for src, dst, _ in rows_of(edges))
    with MessageRouter(edges) as router:
        membership_df = graph.vertices.selectExpr("id", "id % 3 AS first_label")
        community_edges = communities._aggregate_community_edges(router, membership_df)
        assert "InMemoryTableScan" in plan_of(community_edges)
        assert rows_of(community_edges) == sorted(
            (*pair, count) for pair, count in expected.items()
        )
