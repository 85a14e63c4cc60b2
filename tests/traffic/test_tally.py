"""Tests that votes reach their destination in one shuffle, with hubs split across partitions."""

from __future__ import annotations

from collections import Counter

import pytest

from edgeloom.graph import symmetrise_edges
from edgeloom.plans.routing import MessageRouter
from tests.support import plan_of, rows_of


@pytest.mark.usefixtures("as_on_a_cluster")
def test_votes_are_joined_to_destination_vertices_without_a_second_shuffle(spark):
    star_edges_df = symmetrise_edges(
        spark.range(1, 2000).selectExpr("0L AS src", "id AS dst")
    )
    vertices_df = spark.range(2000).selectExpr("id", "-id AS mark")
    with MessageRouter(star_edges_df) as router:
        messages_df = router.edges.selectExpr("*", "src % 500 AS label")
        votes_df = router.tally(messages_df, "label", vertices_df, votes="count(*)")
        assert plan_of(votes_df).count("Exchange") == 2
        expected = Counter(
            (dst, src % 500, -dst) for src, dst in rows_of(star_edges_df)
        )
        actual = rows_of(votes_df, "id", "label", "mark", "votes")
        assert actual == sorted((*key, count) for key, count in expected.items())
        vertex_partitions = rows_of(votes_df.selectExpr("id", "spark_partition_id()"))
        assert (
            max(
                Counter(
                    pid for vertex, pid in vertex_partitions if vertex == 0
                ).values()
            )
            < 300
        )
