"""Tests that similarity search avoids shuffling full neighbour sets for every candidate pair."""

from __future__ import annotations

import random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from edgeloom.algorithms import neighbourhoods
from edgeloom.algorithms.neighbourhoods import find_similar_pairs
from edgeloom.plans.numbering import rank_within_groups
from tests import brute
from tests.support import assert_same_rows, create_graph, recorded_writes, rows_of
from tests.test_plans import largest_partition_fraction
from tests.traffic.meter import circles


def test_candidate_pairs_are_pruned_before_comparing_full_neighbour_sets(spark):
    ids, edges = range(1001), circles(1000)
    edges += [(1000, neighbour) for neighbour in brute.neighbours(ids, edges)[7]]
    with patch.object(
        neighbourhoods, "_count_shared", wraps=neighbourhoods._count_shared
    ) as spy:
        actual = rows_of(find_similar_pairs(create_graph(spark, ids, edges), 0.5, 5))
    assert_same_rows(actual, brute.similar_pairs(ids, edges, 0.5, 5))
    assert spy.call_args.args[0].count() < len(ids)


@pytest.mark.parametrize("chunk", [4, 512])
def test_pairs_at_threshold_are_included_regardless_of_neighbourhood_size(spark, chunk):
    ids, edges = range(1000), []
    for vertex, num_shared in zip(range(0, 12, 2), [2, 4, 6, 22, 64, 300]):
        neighbours = random.Random(vertex).sample(ids[12:], 2 * num_shared)
        edges += [
            (vertex, neighbour) for neighbour in neighbours[: num_shared * 3 // 2]
        ]
        edges += [
            (neighbour, vertex + 1) for neighbour in neighbours[num_shared // 2 :]
        ]
    noise = [
        (0, None),
        (None, 1),
        (None, None),
        (2, 2),
        *edges[:50],
        *((b, a) for a, b in edges),
    ]
    actual = rows_of(
        find_similar_pairs(create_graph(spark, ids, edges + noise), 0.5, 4, chunk)
    )
    assert_same_rows(actual, brute.similar_pairs(ids, edges, 0.5, 4))
    assert actual[:2] == [(2, 3, 4, 0.5), (4, 5, 6, 0.5)]


def test_empty_edges_return_no_pairs(spark):
    assert rows_of(find_similar_pairs(create_graph(spark, [1], []), 0.5)) == []


@pytest.mark.usefixtures("as_on_a_cluster")
def test_only_large_groups_are_sorted_across_partitions(spark):
    df = spark.range(4000, numPartitions=8).selectExpr(
        "IF(id < 2000, 100, nullif(id % 50, 3)) AS src", "nullif(id % 97, 5) AS dst"
    )
    with recorded_writes() as writes:
        ranked = rank_within_groups(
            df, "src", ["dst"], "rank", spark.range(100, 101).toDF("src")
        )
    assert rows_of(ranked) == rows_of(rank_within_groups(df, "src", ["dst"], "rank"))
    (stored,) = (spark.read.parquet(path) for _, path in writes)
    assert (
        stored.count() == 2000
        and largest_partition_fraction(stored, F.input_file_name()) < 0.25
    )
