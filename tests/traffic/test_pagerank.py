"""Tests that PageRank message volume does not grow between iterations."""

from __future__ import annotations

from unittest.mock import patch

from edgeloom.algorithms.centrality import pagerank
from edgeloom.plans.routing import MessageRouter
from tests import brute
from tests.support import assert_same_rows, create_graph, rows_of


def test_sends_one_message_per_distinct_edge_with_constant_column_count(spark):
    ids = range(30)
    edges = [(0, 1), (0, 1), (0, 2), (1, 1), (1, 3), (2, 0)]
    original_send = MessageRouter.send
    message_shapes = set()

    def send_spy(*args):
        messages_df = original_send(*args)
        message_shapes.add((messages_df.count(), len(messages_df.columns)))
        return messages_df

    with patch.object(MessageRouter, "send", send_spy):
        actual = rows_of(pagerank(create_graph(spark, ids, edges), iterations=3))
    assert_same_rows(actual, list(brute.pagerank(ids, edges, ids, 3).items()))
    assert [count for count, _ in message_shapes] == [len(set(edges))]
