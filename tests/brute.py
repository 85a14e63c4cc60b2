"""Brute-force reference implementations for verifying the distributed graph algorithms."""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from itertools import combinations

from tests.support import query


def load_social_graph(folder: str, *columns: str) -> tuple[list[int], list[tuple]]:
    """Load the person IDs and the ``(from_id, to_id, *columns)`` edges between them."""
    ids = [row[0] for row in query(folder, "SELECT person_id FROM persons")]
    known_ids = set(ids)
    edges = query(
        folder, f"SELECT {', '.join(['from_id', 'to_id', *columns])} FROM knows"
    )
    return ids, [
        edge for edge in edges if edge[0] in known_ids and edge[1] in known_ids
    ]


def neighbours(ids, edges) -> dict[int, set[int]]:
    """Return each vertex's neighbours, ignoring edge direction and self-loops."""
    adjacency = {vertex: set() for vertex in ids}
    for source, target, *_ in edges:
        if source != target:
            adjacency[source].add(target)
            adjacency[target].add(source)
    return adjacency


def build_adjacency_list(edges) -> dict[int, list[tuple]]:
    """Map each source vertex to its outgoing ``(target, cost)`` pairs. The default cost is 1."""
    adjacency = defaultdict(list)
    for source, target, *cost in edges:
        adjacency[source].append((target, cost[0] if cost else 1))
    return adjacency


def shortest_distances(adjacency, source) -> dict[int, tuple]:
    """Return the minimum ``(cost, hops)`` from ``source`` to each reachable vertex (Dijkstra)."""
    distances, heap = {}, [(0, 0, source)]
    while heap:
        cost, hops, vertex = heapq.heappop(heap)
        if vertex not in distances:
            distances[vertex] = cost, hops
            for target, edge_cost in adjacency.get(vertex, ()):
                heapq.heappush(heap, (cost + edge_cost, hops + 1, target))
    return distances


def weak_components(ids, edges) -> dict[int, int]:
    """Label each vertex with the smallest ID in its weakly connected component."""
    adjacency = build_adjacency_list(
        (a, b)
        for a, neighbour_ids in neighbours(ids, edges).items()
        for b in neighbour_ids
    )
    labels = {}
    for vertex in sorted(ids):
        if vertex not in labels:
            labels.update(dict.fromkeys(shortest_distances(adjacency, vertex), vertex))
    return labels


def strong_components(ids, edges) -> dict[int, int]:
    """Label each vertex with the smallest ID in its strongly connected component."""
    adjacency = build_adjacency_list(edges)
    reachable = {vertex: shortest_distances(adjacency, vertex) for vertex in ids}
    return {
        v: min(other for other in reachable[v] if v in reachable[other]) for v in ids
    }


def with_component_sizes(labels: dict[int, int]) -> list[tuple]:
    """Return sorted ``(vertex, label, component_size)`` tuples."""
    sizes = Counter(labels.values())
    return sorted((vertex, label, sizes[label]) for vertex, label in labels.items())


def core_numbers(ids, edges) -> dict[int, int]:
    """Compute k-core numbers by repeatedly removing the minimum-degree vertex."""
    remaining = neighbours(ids, edges)
    cores = {}
    core_number = 0
    while remaining:
        vertex = min(remaining, key=lambda candidate: len(remaining[candidate]))
        cores[vertex] = core_number = max(core_number, len(remaining[vertex]))
        for neighbour in remaining.pop(vertex):
            remaining[neighbour].remove(vertex)
    return cores


def pagerank(ids, edges, teleport_ids, iterations: int) -> dict[int, float]:
    """Run power iteration, splitting dangling and teleport mass evenly across ``teleport_ids``."""
    adjacency = build_adjacency_list(edges)
    teleport_probs = {
        vertex: (vertex in teleport_ids) / max(1, len(teleport_ids)) for vertex in ids
    }
    scores = teleport_probs
    for _ in range(iterations):
        dangling_mass = sum(
            score for vertex, score in scores.items() if vertex not in adjacency
        )
        incoming = {
            vertex: dangling_mass * prob for vertex, prob in teleport_probs.items()
        }
        for source, out_edges in adjacency.items():
            total_weight = sum(weight for _, weight in out_edges)
            for target, weight in out_edges:
                incoming[target] += scores[source] * weight / total_weight
        scores = {
            vertex: 0.15 * teleport_probs[vertex] + 0.85 * incoming[vertex]
            for vertex in ids
        }
    return scores


def betweenness(ids, edges) -> dict[int, float]:
    """Compute betweenness centrality by enumerating all shortest paths between all pairs."""
    adjacency = neighbours(ids, edges)
    scores = dict.fromkeys(ids, 0.0)
    for source in ids:
        visited, paths = {source}, [(source,)]
        while paths := [
            (*path, neighbour)
            for path in paths
            for neighbour in adjacency[path[-1]] - visited
        ]:
            path_counts = Counter(path[-1] for path in paths)
            visited |= set(path_counts)
            for path in paths:
                for intermediate in path[1:-1]:
                    scores[intermediate] += 0.5 / path_counts[path[-1]]
    return scores


def similar_pairs(ids, edges, min_jaccard: float, min_shared: int) -> list[tuple]:
    """Return all vertex pairs that meet the Jaccard similarity and shared neighbour thresholds."""
    adjacency, pairs = neighbours(ids, edges), []
    for a, b in combinations(sorted(ids), 2):
        num_shared = len(adjacency[a] & adjacency[b])
        union_size = len(adjacency[a] | adjacency[b])
        if num_shared >= min_shared and num_shared / union_size >= min_jaccard:
            pairs.append((a, b, num_shared, num_shared / union_size))
    return pairs


def two_hop_candidates(edges, k: int, vertex_weights=None) -> list[tuple]:
    """Return each vertex's top ``k`` two-hop candidates, excluding its direct out-neighbours."""
    adjacency, results = defaultdict(set), []
    for source, target in edges:
        adjacency[source].add(target)
    for source in sorted(adjacency):
        scores = Counter()
        for via in adjacency[source]:
            for candidate in adjacency[via] - adjacency[source] - {source}:
                scores[candidate] += (
                    1 if vertex_weights is None else vertex_weights.get(via, 0)
                )
        ranked = sorted((+scores).items(), key=lambda entry: (-entry[1], entry[0]))
        results += [
            (source, rank, *entry) for rank, entry in enumerate(ranked[:k], start=1)
        ]
    return results
