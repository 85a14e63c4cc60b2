"""Tests that exporting from an adjacency store reuses the stored sort order and row ranges."""

from __future__ import annotations

import pytest

from edgeloom.graph import EdgeTable, PropertyGraph, VertexTable
from edgeloom.operators import adjacency
from edgeloom.operators.datasets import assemble_dataset
from edgeloom.sinks.adjacency_store import AdjacencyStore
from tests.support import plan_of, rows_of


@pytest.mark.usefixtures("as_on_a_cluster")
def test_stored_edges_are_shuffled_once_and_not_recounted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(adjacency, "_EXPANSION_BLOCK", 7)
    edges_df = spark.range(203).selectExpr(
        "IF(id % 2 = 0, 3, id % 29) AS a", "id % 31 AS b"
    )
    vertices = VertexTable("v", spark.range(31), "id")
    graph = PropertyGraph(
        "g", [vertices], [EdgeTable(("v", "e", "v"), edges_df, "a", "b")]
    )
    original = adjacency.build_adjacency(graph)
    restored = AdjacencyStore(spark, str(tmp_path)).save(original).restore()
    _, assembled = assemble_dataset(graph, {"e": restored}).single()
    assert plan_of(assembled.edges).count("Exchange") == 1
    assert not any("destinations" in path for path in assembled.offsets.inputFiles())
    assert [tuple(row) for row in assembled.edges.collect()] == rows_of(original.edges)
    assert [tuple(row) for row in assembled.offsets.collect()] == rows_of(
        original.offsets
    )
