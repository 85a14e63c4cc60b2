"""Tests that suggestions avoid shuffling a row per path and broadcasts that grow with the graph."""

from __future__ import annotations

import re

import pytest

from edgeloom.algorithms import suggestions
from edgeloom.plans import tiles
from edgeloom.plans.numbering import expand_ranges
from tests import brute
from tests.support import create_graph, plan_of, rows_of
from tests.test_algorithms import IDS, generate_skewed_edges
from tests.traffic.meter import measure_rows_shuffled


def test_large_ranges_expanded_from_few_rows_are_not_broadcast(spark):
    ranges = expand_ranges(
        spark.range(2).selectExpr("id + 100000000 AS length"), "length", "id"
    )
    assert "Broadcast" not in plan_of(ranges.join(spark.range(10**9), "id"))


def test_hub_scores_are_joined_by_group_and_stay_exact_across_lanes(spark, monkeypatch):
    monkeypatch.setattr(suggestions, "_CONTACTS_PER_LANE", 2)
    edges = generate_skewed_edges(7)
    result_df = suggestions.rank_two_hop_candidates(
        create_graph(spark, IDS, edges).edges, 3, hub_paths=12
    )
    assert re.search(r"Join \[roster#\w+\]", plan_of(result_df))
    assert rows_of(result_df) == brute.two_hop_candidates(edges, 3)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_shuffles_far_fewer_rows_than_two_hop_paths(spark):
    edges = [
        (src, (src + step * step) % 101) for src in range(101) for step in range(1, 41)
    ]
    edges_df = create_graph(spark, [], edges).edges
    actual, rows_shuffled = measure_rows_shuffled(
        spark, lambda: rows_of(suggestions.rank_two_hop_candidates(edges_df, 3))
    )
    assert actual == brute.two_hop_candidates(edges, 3)
    assert rows_shuffled < 10 * len(edges)


@pytest.mark.parametrize(("hub_paths", "score"), [(2, 2), (10**9, 3)])
def test_ignores_null_endpoints_and_deduplicates_only_hub_edges(
    spark, monkeypatch, hub_paths, score
):
    monkeypatch.setattr(suggestions, "_CONTACTS_PER_LANE", 2)
    monkeypatch.setattr(tiles, "MATCHES_PER_TILE", 2)
    edges = [(1, 2), (1, 5), (2, 3), (2, 4), (2, 4), (2, 1), (5, 4), (5, 2)]
    edges += [(1, None), (2, None), (None, 2), (None, 6)]
    result_df = suggestions.rank_two_hop_candidates(
        create_graph(spark, [], edges).edges, 3, hub_paths=hub_paths
    )
    unaffected_rows = [(1, 2, 3, 1), (2, 1, 5, 1), (5, 1, 1, 1), (5, 2, 3, 1)]
    assert rows_of(result_df) == [(1, 1, 4, score), *unaffected_rows]


def test_empty_edges_return_no_suggestions(spark):
    assert (
        rows_of(
            suggestions.rank_two_hop_candidates(create_graph(spark, [], []).edges, 3)
        )
        == []
    )
