"""Tests for the graph algorithm code paths that handle hubs, long chains and large inputs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise
from math import comb
from unittest.mock import patch

import pytest

from edgeloom.algorithms import centrality, components, cores, paths
from edgeloom.algorithms.communities import find_communities
from edgeloom.algorithms.hierarchies import find_roots
from edgeloom.algorithms.neighbourhoods import find_similar_pairs
from edgeloom.algorithms.propagation import Layer, run_gnn_inference
from edgeloom.algorithms.spreading import find_nearest_source
from edgeloom.algorithms.suggestions import rank_two_hop_candidates
from edgeloom.algorithms.triangles import Triangles
from edgeloom.graph import Graph
from edgeloom.learning.links import predict_links
from edgeloom.operators.derived import project_onto_targets
from edgeloom.plans import scratch, tiles
from edgeloom.plans.routing import MessageRouter
from edgeloom.sources.frames import create_small_df
from tests import brute
from tests.support import assert_same_rows, create_graph, recorded_writes, rows_of

IDS = range(40)
REQUEST_SCHEMA = "request int, src bigint, dst bigint"


@pytest.fixture(autouse=True)
def small_tiles(monkeypatch):
    monkeypatch.setattr(tiles, "MATCHES_PER_TILE", 5)


def generate_skewed_edges(seed: int, count: int = 170) -> list[tuple[int, int]]:
    """Generate distinct random edges without self-loops, skewed towards low vertex IDs."""
    rng = random.Random(seed)
    weights = [1 / (vertex + 1) for vertex in IDS]
    sampled_edges = {tuple(rng.choices(IDS, weights, k=2)) for _ in range(count)}
    return sorted(edge for edge in sampled_edges if edge[0] != edge[1])


@pytest.mark.parametrize("hub_paths", [0, 12, 10**9])
def test_two_hop_candidates_are_exact_for_any_hub_threshold(spark, hub_paths):
    edges = generate_skewed_edges(hub_paths)
    result_df = rank_two_hop_candidates(
        create_graph(spark, IDS, edges).edges, 3, hub_paths=hub_paths
    )
    assert rows_of(result_df) == brute.two_hop_candidates(edges, 3)


def test_two_hop_candidates_apply_intermediate_vertex_weights(spark):
    edges = generate_skewed_edges(1)
    weights = {vertex: 1 + vertex % 4 for vertex in IDS if vertex % 3 != 1}
    weights_df = create_small_df(spark, weights.items(), "id bigint, vote bigint")
    result_df = rank_two_hop_candidates(
        create_graph(spark, IDS, edges).edges, 4, weights_df, hub_paths=12
    )
    assert rows_of(result_df) == brute.two_hop_candidates(edges, 4, weights)


@pytest.mark.parametrize(("min_jaccard", "min_shared"), [(0.2, 1), (1 / 3, 2), (1, 1)])
def test_similar_pairs_are_exact_with_chunked_sets(spark, min_jaccard, min_shared):
    edges = generate_skewed_edges(2)
    result_df = find_similar_pairs(
        create_graph(spark, IDS, edges), min_jaccard, min_shared, chunk=2
    )
    assert_same_rows(
        rows_of(result_df), brute.similar_pairs(IDS, edges, min_jaccard, min_shared)
    )


def test_projection_is_exact_with_tiled_sources(spark):
    edges = generate_skewed_edges(3)
    shared_counts = Counter(
        (a, b) for (s, a), (t, b) in combinations(edges, 2) if s == t
    )
    result_df = project_onto_targets(create_graph(spark, IDS, edges).edges)
    assert rows_of(result_df, "a", "b", "shared") == sorted(
        (*pair, n) for pair, n in shared_counts.items()
    )


def test_dense_core_does_not_bias_clustering_estimate(spark):
    wedge_edges = [
        (v + a, v + b) for v in range(1000, 4600, 3) for a, b in [(0, 1), (1, 2)]
    ]
    closing_edges = [(v, v + 2) for v in range(1000, 1900, 3)]
    graph = create_graph(
        spark,
        range(4600),
        [*combinations(range(1000), 2), *wedge_edges, *closing_edges],
    )
    (estimate,) = Triangles.of(graph).estimate().collect()
    assert estimate.triangles == pytest.approx(comb(1000, 3) + 300, rel=0.1)
    assert estimate.mean_clustering == pytest.approx(
        (1000 + 900) / (1000 + 900 + 900), abs=0.02
    )


def test_communities_keep_merging_while_modularity_improves(spark):
    ring = [(v, (v + 1) % 1500) for v in range(1500)]
    labels = dict(
        find_communities(create_graph(spark, range(1500), ring))
        .drop("degree")
        .collect()
    )
    internal_edge_fraction = sum(labels[a] == labels[b] for a, b in ring) / 1500
    assert (
        internal_edge_fraction
        - sum((size / 1500) ** 2 for size in Counter(labels.values()).values())
        > 0.9
    )


def test_overlapping_hubs_do_not_materialize_full_ranking(spark, monkeypatch):
    monkeypatch.setattr(tiles, "MATCHES_PER_TILE", 20_000)
    rng = random.Random(0)
    hubs = range(10)
    non_hubs = range(10, 400)
    edges = [
        (a, b)
        for h in hubs
        for v in non_hubs
        for a, b in ((h, v), (v, h))
        if rng.random() < 0.5
    ]
    with recorded_writes() as writes:
        actual = rows_of(
            rank_two_hop_candidates(create_graph(spark, [], edges).edges, 3)
        )
    assert actual == brute.two_hop_candidates(edges, 3)
    assert max(spark.read.parquet(path).count() for _, path in writes) < 3 * len(edges)


def test_predicts_links_when_only_common_neighbour_is_a_hub(spark):
    edges = [(0, leaf) for leaf in range(1, 200)] + [
        (500, leaf) for leaf in range(501, 900)
    ]
    result_df = predict_links(create_graph(spark, range(900), edges), k=2).filter(
        "id = 7"
    )
    assert rows_of(result_df, "position", "candidate") == [(1, 1), (2, 2)]


def test_nearest_source_sends_only_frontier_per_iteration(spark):
    graph = create_graph(spark, range(1000), pairwise(range(30)))
    with patch.object(
        MessageRouter, "send", autospec=True, side_effect=MessageRouter.send
    ) as send_spy:
        actual = rows_of(find_nearest_source(graph, "id = 0").dropna())
    assert actual == [(vertex, vertex, 0) for vertex in range(30)]
    assert [size for (_, _, size), _ in send_spy.call_args_list] == [1] * 30


def test_core_numbers_are_exact_when_converged_vertices_are_pruned(spark, monkeypatch):
    monkeypatch.setattr(scratch, "_MAX_PARTS", 3)
    ladder = [(v, v + step) for v in range(40, 62) for step in (1, 2)]
    edges = [*generate_skewed_edges(6), *ladder, *pairwise(range(70, 79))]
    ids = range(80)
    result_df = cores.core_numbers(create_graph(spark, ids, edges))
    assert rows_of(result_df) == sorted(brute.core_numbers(ids, edges).items())


def test_long_chain_is_one_component(spark):
    ids = range(3000)
    result_df = components.weak_components(create_graph(spark, ids, pairwise(ids)))
    assert rows_of(result_df) == [(vertex, 0, 3000) for vertex in ids]


def test_finds_root_of_deep_hierarchy(spark):
    nodes = spark.range(1000).selectExpr("id", "nullif(id - 1, -1) AS parent")
    assert rows_of(find_roots(nodes)) == [
        (i, "rooted", 0, i, 1000) for i in range(1000)
    ]


def test_shortest_path_handles_many_hops_and_fractional_weights(spark):
    chain = [(a, b, 0.25) for a, b in pairwise(range(13))]
    graph = create_graph(spark, range(13), [*chain, (0, 12, 3.5)], "w double")
    result_df = paths.find_shortest_paths(
        graph, create_small_df(spark, [(1, 0, 12)], REQUEST_SCHEMA), "w"
    )
    assert rows_of(result_df) == [(1, 3.0, 12, list(range(13)))]


def test_supports_string_vertex_ids(spark):
    ids = ["", "7", "007", "a", "A"]
    edges = [("a", "7"), ("7", "a"), ("7", "007"), ("A", "")]
    vertices = create_small_df(spark, zip(ids), "id string")
    graph = Graph(vertices, create_small_df(spark, edges, "src string, dst string"))
    request_df = create_small_df(
        spark, [(1, "a", "007")], "request int, src string, dst string"
    )
    weak_labels = brute.weak_components(ids, edges)
    strong_labels = brute.strong_components(ids, edges)
    assert rows_of(components.weak_components(graph)) == brute.with_component_sizes(
        weak_labels
    )
    assert rows_of(components.strong_components(graph)) == brute.with_component_sizes(
        strong_labels
    )
    assert rows_of(paths.find_shortest_paths(graph, request_df)) == [
        (1, 2, 2, ["a", "7", "007"])
    ]


def test_chained_cycles_are_separate_strong_components(spark):
    cycles = [(v, v + 1 if v % 3 < 2 else v - 2) for v in range(18)]
    edges = cycles + list(pairwise(range(0, 18, 3)))
    result_df = components.strong_components(create_graph(spark, range(18), edges))
    assert rows_of(result_df) == [(v, v - v % 3, 3) for v in range(18)]


def test_all_non_neighbours_are_link_candidates_in_small_graph(spark):
    result_df = predict_links(create_graph(spark, range(4), [(0, 1), (1, 2)]), k=10)
    expected = [(0, 1, 2), (0, 2, 3), (1, 1, 3), (2, 1, 0), (2, 2, 3)]
    assert rows_of(result_df, "id", "position", "candidate") == expected


def test_gnn_layer_can_change_feature_dimension(spark):
    graph = create_graph(spark, [1, 2, 6], [(1, 2), (6, 2)])
    layer = Layer(own_weights=[[1], [-1]], neighbour_weights=[[0], [1]], bias=[0, 0.5])
    assert rows_of(run_gnn_inference(graph, ["id"], [layer])) == [
        (1, 1, 1.5),
        (2, 2, 2),
        (6, 6, 0),
    ]
    with pytest.raises(ValueError, match="2 by 2"):
        run_gnn_inference(graph, ["id"], [layer, layer])


@pytest.mark.usefixtures("as_on_a_cluster")
class TestWithoutBroadcasts:
    arcs = generate_skewed_edges(5, count=120)

    def test_pagerank(self, spark):
        result_df = centrality.pagerank(
            create_graph(spark, IDS, self.arcs), iterations=7
        )
        assert_same_rows(
            rows_of(result_df), list(brute.pagerank(IDS, self.arcs, IDS, 7).items())
        )

    def test_core_numbers(self, spark):
        result_df = cores.core_numbers(create_graph(spark, IDS, self.arcs))
        assert rows_of(result_df) == sorted(brute.core_numbers(IDS, self.arcs).items())

    def test_strong_components(self, spark):
        result_df = components.strong_components(create_graph(spark, IDS, self.arcs))
        assert rows_of(result_df) == brute.with_component_sizes(
            brute.strong_components(IDS, self.arcs)
        )

    def test_all_pairs_shortest_path_costs(self, spark):
        edges = [(a, b, 2 + (a * b) % 5) for a, b in self.arcs]
        requests = [(a * len(IDS) + b, a, b) for a in IDS for b in IDS]
        graph = create_graph(spark, IDS, edges, "w int")
        adjacency = brute.build_adjacency_list(edges)
        expected = [
            (i, *brute.shortest_distances(adjacency, a).get(b, (None, None)))
            for i, a, b in requests
        ]
        result_df = paths.find_shortest_path_costs(
            graph, create_small_df(spark, requests, REQUEST_SCHEMA), "w"
        )
        assert_same_rows(rows_of(result_df), expected)
