"""Tests for dense ID assignment and compressed sparse row (CSR) adjacency."""

from __future__ import annotations

from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgeloom.errors import GraphError, GraphKindError, InvalidKeyError
from edgeloom.graph import VertexTable
from edgeloom.operators.adjacency import build_adjacencies, build_adjacency, build_csr
from edgeloom.operators.ids import index_vertices, number_edges
from edgeloom.sources.frames import create_small_df
from tests import tiny
from tests.support import collect_ordered_column, rows_of


def build(spark, edges=None, vertices=None, **options):
    edges = tiny.knows(spark) if edges is None else edges
    vertices = tiny.persons(spark) if vertices is None else vertices
    return build_csr(spark, edges, "s", "d", vertices, "id", **options)


def test_csr_matches_hand_computed_values(spark):
    adjacency = build(spark, order=["k"], weight="w", edge_ids=True)
    assert (adjacency.shape, adjacency.edge_count) == ((5, 5), 6)
    assert rows_of(adjacency.edges, "pos", "src", "dst") == tiny.EXPECTED_INDEXED_EDGES
    assert collect_ordered_column(adjacency.edges, "pos", "eid") == [2, 3, 1, 4, 0, 5]
    assert collect_ordered_column(adjacency.edges, "pos", "weight") == [
        2.0,
        3.0,
        1.0,
        4.0,
        0.5,
        1.5,
    ]
    assert collect_ordered_column(adjacency.offsets, "vid", "out_degree") == [
        3,
        1,
        2,
        0,
        0,
    ]
    assert collect_ordered_column(adjacency.offsets, "vid", "row_end") == [
        3,
        4,
        6,
        6,
        6,
    ]
    assert collect_ordered_column(adjacency.incoming(), "vid", "in_degree") == [
        1,
        3,
        1,
        0,
        1,
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_csr_is_independent_of_partitioning(spark):
    edges = tiny.knows(spark).repartition(7)
    vertices = tiny.persons(spark).repartition(3)
    adjacency = build(spark, edges, vertices, weight="w")
    assert rows_of(adjacency.edges, "pos", "src", "dst") == tiny.EXPECTED_INDEXED_EDGES
    assert collect_ordered_column(adjacency.edges, "pos", "weight") == [
        2.0,
        3.0,
        1.0,
        4.0,
        0.5,
        1.5,
    ]


def test_dropped_rows_leave_gaps_in_edge_ids(spark):
    adjacency = build(
        spark, tiny.knows(spark, [(99, 98, 10, 9.0)]), order=["k"], edge_ids=True
    )
    assert collect_ordered_column(adjacency.edges, "pos", "eid") == [3, 4, 2, 5, 1, 6]


@pytest.mark.parametrize(
    ("weight", "kind", "first"),
    [("k", "integer", 102), ("w", "double", 2.0), (None, "none", 1.0)],
)
def test_weight_kinds(spark, weight, kind, first):
    adjacency = build(spark, weight=weight)
    actual = collect_ordered_column(adjacency.coo(), "pos", "weight")[0]
    assert (adjacency.weight_kind, actual, type(actual)) == (kind, first, type(first))


def test_relations_share_ids_and_keep_unused_destinations(spark):
    _, relations = build_adjacencies(tiny.shop(spark))
    buys = relations[tiny.BUYS]
    assert buys.shape == (5, 3)
    assert buys.sources is relations[tiny.KNOWS].sources
    assert rows_of(buys.edges) == [(0, 0, 0, 5), (1, 0, 1, 2), (2, 2, 0, 1)]


def test_destination_can_use_different_join_key(spark):
    edges = create_small_df(spark, [(10, "e"), (10, "E")], "s int, d string")
    assert rows_of(build(spark, edges, dst_column="name").edges) == [(0, 0, 4)]


def test_preserves_properties_with_reserved_or_special_names(spark):
    special_names = ["SRC", "src_0", "a.b", "select", "origin", "b`c"]
    edges = (
        tiny.knows(spark).selectExpr("s", "d", *"123456").toDF("s", "d", *special_names)
    )
    result_df = build(spark, edges, properties=special_names).edges
    assert result_df.columns[3:] == ["SRC_1", *special_names[1:]]
    assert {row[3:] for row in result_df.collect()} == {(1, 2, 3, 4, 5, 6)}


@pytest.mark.parametrize(
    ("key", "message"), [(10, "'10' in 2 row"), (None, "null in 1 row")]
)
def test_rejects_null_and_duplicate_keys(spark, key, message):
    with pytest.raises(InvalidKeyError, match=message):
        build(spark, vertices=tiny.persons(spark, [(key, "x", 0.0, 1, True)]))


def test_rejects_invalid_graph_definitions(spark):
    with pytest.raises(InvalidKeyError, match="is string"):
        build(spark, tiny.knows(spark).selectExpr("string(s) AS s", "d"))
    with pytest.raises(GraphError, match="not a number"):
        build(spark, tiny.knows(spark).selectExpr("s", "d", "'x' AS w"), weight="w")
    with pytest.raises(GraphError, match="no column absent"):
        build(spark, properties=["absent"])
    with pytest.raises(GraphKindError, match="build_adjacencies"):
        build_adjacency(tiny.shop(spark))


def test_indexes_vertices_in_custom_order(spark):
    index = index_vertices(
        VertexTable("person", tiny.persons(spark), "id"), order=["age"]
    )
    assert collect_ordered_column(index.rows, "vid", "vkey") == [10, 40, 20, 50, 30]


def test_renames_existing_rowid_column(spark):
    df = create_small_df(spark, [(9, 1), (3, 2), (3, 2)], "RowId int, rowid_0 int")
    numbered_df = number_edges(df)
    assert numbered_df.columns == ["rowid", "RowId_1", "rowid_0"]
    assert rows_of(numbered_df) == [(0, 3, 2), (1, 3, 2), (2, 9, 1)]


KEYS = st.integers(-4, 4)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.sets(KEYS),
    st.lists(st.tuples(KEYS | st.none(), KEYS | st.none(), KEYS), max_size=40),
)
def test_csr_contains_exactly_the_valid_edges(spark, keys, rows):
    adjacency = build(
        spark,
        create_small_df(spark, rows, "s bigint, d bigint, w bigint"),
        create_small_df(spark, [(key,) for key in keys], "id bigint"),
        weight="w",
    )
    id_by_key = {key: vid for vid, key in enumerate(sorted(keys))}
    valid_edges = sorted(
        (id_by_key[s], id_by_key[d], w)
        for s, d, w in rows
        if s in id_by_key and d in id_by_key
    )
    out_degrees = (
        sum(edge[0] == vid for edge in valid_edges) for vid in id_by_key.values()
    )
    assert rows_of(adjacency.edges) == [
        (pos, *edge) for pos, edge in enumerate(valid_edges)
    ]
    assert collect_ordered_column(adjacency.offsets, "vid", "row_end") == list(
        accumulate(out_degrees)
    )
