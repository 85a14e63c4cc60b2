"""Computing embeddings shuffles neither the edges nor the initial random vectors."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from edgeloom.learning.embeddings import embed_vertices
from edgeloom.plans.routing import MessageRouter
from tests.support import create_graph, plan_of
from tests.test_algorithms import IDS, generate_skewed_edges


def test_first_hop_sends_no_vectors(spark):
    with patch.object(
        MessageRouter, "send", autospec=True, side_effect=MessageRouter.send
    ) as send_spy:
        embeddings_df = embed_vertices(
            create_graph(spark, IDS, generate_skewed_edges(9)), width=2, hops=3
        )
    assert (embeddings_df.count(), send_spy.call_count) == (len(IDS), 2)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_chained_steps_do_not_reshuffle_edges(spark):
    graph = create_graph(spark, range(100), [(v, (v + 1) % 100) for v in range(100)])
    with MessageRouter(graph.with_loops(graph.edges)) as router:
        values_df = router.gather(graph.ids(), size="count(*)")
        plan_above_cache, _, _ = plan_of(router.send(values_df)).partition(
            "InMemoryRelation"
        )
        assert "Exchange" not in plan_above_cache
