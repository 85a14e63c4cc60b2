"""Each k-core decomposition iteration processes only messages that can update a vertex."""

from __future__ import annotations

from itertools import pairwise

from edgeloom.algorithms import cores
from edgeloom.plans import scratch
from tests import brute
from tests.support import create_graph, rows_of


def test_converged_levels_receive_no_further_messages(spark, monkeypatch):
    monkeypatch.setattr(scratch, "_MAX_PARTS", 1)
    dense_edges = [(v, v + offset) for v in range(10) for offset in (1, 2, 3)]
    edges = [*dense_edges, *pairwise(range(12, 22)), *((22, v) for v in (5, 6))]
    ids = range(23)
    original_recount = cores._recount
    redundant_counts = []

    def recount_spy(state_df, messages_df):
        if "core" in state_df.columns:
            redundant_counts.append(
                messages_df.join(state_df, "id").filter("level >= core").count()
            )
        return original_recount(state_df, messages_df)

    monkeypatch.setattr(cores, "_recount", recount_spy)
    result_df = cores.core_numbers(create_graph(spark, ids, edges))
    assert rows_of(result_df) == sorted(brute.core_numbers(ids, edges).items())
    assert len(redundant_counts) > 1 and not any(redundant_counts[1:])
