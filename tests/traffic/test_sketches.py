"""Tests that each hop sends a sketch once per region without losing any neighbour's message."""

from __future__ import annotations

import pytest

from edgeloom.algorithms.sketches import estimate_hop_plot
from edgeloom.plans.regions import cut_into_regions
from tests.support import assert_plans_scale, create_graph, plan_of, rows_of
from tests.traffic.meter import circles, measure_bytes_written

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_five_hops_write_less_than_one_sketch_per_edge(spark):
    ids, edges = range(4000), circles(4000)
    reachable_masks = [1 << vertex for vertex in ids]
    exact_counts = []
    for _ in range(5):
        previous_masks = list(reachable_masks)
        for source, target in edges:
            reachable_masks[source] |= previous_masks[target]
        exact_counts.append(sum(mask.bit_count() for mask in reachable_masks))
    graph = create_graph(spark, ids, edges)
    actual, num_bytes = measure_bytes_written(
        spark, lambda: rows_of(estimate_hop_plot(graph, 5))
    )
    assert [num_pairs for _, num_pairs in actual] == pytest.approx(
        exact_counts, rel=0.15
    )
    assert num_bytes / len(edges) < 2**9


def test_hub_in_edges_are_split_across_regions_without_data_loss(spark):
    edges = [*circles(1000), *((vertex, 0) for vertex in range(1, 3000))]
    graph = create_graph(spark, range(3000), edges)
    tables_before = spark.catalog.listTables()
    with cut_into_regions(graph.edges, edges_per_region=2000) as regions:
        region_sizes = [
            size for _, size in regions.edges.groupBy("region").count().collect()
        ]
        values = regions.publish(
            regions.address(graph.ids().selectExpr("id", "id AS value"))
        )
        partial_sums_df = regions.receive(regions.send(values.rows), value="sum(value)")
        totals_df = regions.complete(partial_sums_df, value="sum(value)")
        assert "Exchange" not in plan_of(partial_sums_df)
        assert_plans_scale([totals_df])
        actual = rows_of(totals_df, "id", "value")
    expected = dict.fromkeys((target for _, target in edges), 0)
    for source, target in edges:
        expected[target] += source
    assert actual == sorted(expected.items())
    assert len(region_sizes) == 6 and max(region_sizes) < 2999
    assert spark.catalog.listTables() == tables_before
