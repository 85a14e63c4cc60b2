"""Check that estimates are within tolerance of the exact values."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest

from edgeloom.algorithms.triangles import Triangles
from edgeloom.jobs.network import JobContext
from tests import brute


@pytest.fixture(scope="module", params=["larger_sample", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def exact_triangle_stats(folder: str) -> tuple[int, int, float]:
    adjacency = brute.neighbours(*brute.load_social_graph(folder))
    triangle_counts = {
        vertex: sum(b in adjacency[a] for a, b in combinations(neighbours, 2))
        for vertex, neighbours in adjacency.items()
    }
    clustering_coeffs = [
        triangle_counts[v] / math.comb(len(adjacency[v]), 2)
        for v in adjacency
        if len(adjacency[v]) > 1
    ]
    return (
        sum(map(len, adjacency.values())) // 2,
        sum(triangle_counts.values()) // 3,
        float(np.mean(clustering_coeffs)),
    )


def test_sampled_triangle_estimate_is_within_tolerance(spark, larger_sample):
    _, exact_count, exact_clustering = exact_triangle_stats(larger_sample)
    triangles = Triangles.of(JobContext(spark, larger_sample).keyed())
    (estimate,) = triangles.estimate().collect()
    assert estimate.triangles != exact_count
    assert estimate.triangles == pytest.approx(exact_count, rel=0.1)
    assert estimate.mean_clustering == pytest.approx(exact_clustering, abs=0.02)
