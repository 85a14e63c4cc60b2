"""Check that iterative jobs match single-machine reference implementations."""

from __future__ import annotations

from itertools import pairwise

import pytest

from edgeloom.jobs import paths, streams, structure
from tests import brute
from tests.support import assert_same_rows, query, rows_of, running

JOBS = (
    structure.weak_components,
    structure.strong_components,
    structure.core_numbers,
    structure.pagerank,
    structure.personalized_pagerank,
    paths.shortest_paths,
    paths.cheapest_paths,
    paths.nearest_verified,
    streams.stream_components,
    streams.stream_vertex_ids,
)


@pytest.fixture(scope="module")
def results(spark, folder):
    with running(spark, JOBS, folder) as futures:
        yield futures


def get_verified_person_ids(folder: str) -> set[int]:
    return {
        row[0] for row in query(folder, "SELECT person_id FROM persons WHERE verified")
    }


def shortest_paths_by_request(folder: str, ids, edges) -> dict[int, tuple]:
    adjacency = brute.build_adjacency_list(edges)
    requests = query(folder, "SELECT request_id, from_id, to_id FROM path_requests")
    return {
        request_id: (
            src,
            dst,
            *(brute.shortest_distances(adjacency, src) if src in ids else {}).get(
                dst, (None, None)
            ),
        )
        for request_id, src, dst in requests
    }


def test_weak_components(results, folder):
    expected = brute.with_component_sizes(
        brute.weak_components(*brute.load_social_graph(folder))
    )
    assert rows_of(results["weak_components"].result()) == expected


def test_strong_components(results, folder):
    expected = brute.with_component_sizes(
        brute.strong_components(*brute.load_social_graph(folder))
    )
    assert rows_of(results["strong_components"].result()) == expected


def test_core_numbers(results, folder):
    expected = brute.core_numbers(*brute.load_social_graph(folder))
    assert rows_of(results["core_numbers"].result()) == sorted(expected.items())


def test_pagerank(results, folder):
    ids, edges = brute.load_social_graph(folder)
    expected = brute.pagerank(ids, edges, set(ids), iterations=20)
    assert_same_rows(rows_of(results["pagerank"].result()), list(expected.items()))


def test_personalized_pagerank(results, folder):
    ids, edges = brute.load_social_graph(folder, "strength")
    valid_edges = [edge for edge in edges if edge[2] is not None and 0 < edge[2] <= 1]
    expected = brute.pagerank(
        ids, valid_edges, get_verified_person_ids(folder), iterations=10
    )
    scores = results["personalized_pagerank"].result()
    assert_same_rows(rows_of(scores), list(expected.items()))


def test_shortest_paths_are_valid_and_minimal(results, folder):
    ids, edges = brute.load_social_graph(folder)
    expected = shortest_paths_by_request(folder, ids, edges)
    actual = rows_of(results["shortest_paths"].result())
    assert [row[0] for row in actual] == sorted(expected)
    for request_id, hops, path in actual:
        source, target, _, min_hops = expected[request_id]
        assert hops == min_hops
        if min_hops is None:
            assert path is None
        else:
            assert (path[0], path[-1], len(path)) == (source, target, min_hops + 1)
            assert set(pairwise(path)) <= set(edges)


def test_cheapest_paths(results, folder):
    ids, edges = brute.load_social_graph(folder, "latency")
    valid_edges = [edge for edge in edges if edge[2] is not None and edge[2] >= 0]
    best_paths = shortest_paths_by_request(folder, ids, valid_edges)
    expected = [
        (request_id, cost, hops)
        for request_id, (_, _, cost, hops) in best_paths.items()
    ]
    assert_same_rows(rows_of(results["cheapest_paths"].result()), expected)


def test_nearest_verified(results, folder):
    ids, edges = brute.load_social_graph(folder)
    adjacency = brute.build_adjacency_list(edges)
    candidates = {person: [] for person in ids}
    for source in get_verified_person_ids(folder):
        for person, (hops, _) in brute.shortest_distances(adjacency, source).items():
            candidates[person].append((hops, source))
    expected = [
        (person, *min(pairs, default=(None, None)))
        for person, pairs in candidates.items()
    ]
    assert_same_rows(rows_of(results["nearest_verified"].result()), expected)


def test_stream_components(results, folder):
    ids, edges = brute.load_social_graph(folder)
    added = query(folder, "SELECT from_id, to_id FROM knows_changes WHERE op = 'add'")
    before = brute.weak_components(ids, edges)
    after = brute.weak_components(
        ids, edges + [edge for edge in added if set(edge) <= set(ids)]
    )
    expected = sorted((person, before[person], after[person]) for person in ids)
    assert rows_of(results["stream_components"].result()) == expected


def test_stream_vertex_ids(results, folder):
    existing_ids = sorted(brute.load_social_graph(folder)[0])
    updated_ids = {
        row[0] for row in query(folder, "SELECT person_id FROM person_updates")
    } - {None}
    rows = sorted(
        results["stream_vertex_ids"].result().collect(), key=lambda row: row.vid
    )
    assert [row.vid for row in rows] == list(
        range(len(updated_ids | set(existing_ids)))
    )
    assert rows[: len(existing_ids)] == [
        (person, False, i, i) for i, person in enumerate(existing_ids)
    ]
    expected_new_rows = {
        (person, True, None) for person in updated_ids - set(existing_ids)
    }
    assert {row[:3] for row in rows[len(existing_ids) :]} == expected_new_rows
