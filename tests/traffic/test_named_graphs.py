"""Catalog graphs build shared tables once and are exported without redundant scans."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from edgeloom.errors import InvalidKeyError
from edgeloom.jobs.catalog import catalog_graph_export
from edgeloom.operators import ids
from edgeloom.sinks.adjacency_store import AdjacencyStore
from edgeloom.sinks.named_graphs import export_named, store_named
from edgeloom.sources.catalog import GraphCatalog
from edgeloom.sources.frames import create_small_df
from edgeloom.sources.tables import FolderTables
from tests.awkward import generate_edge_case_rows, write_tables
from tests.support import plan_of, recorded_writes, rows_of

# Parallel edges sharing an ID, a duplicate row, a self-loop, and null and unknown endpoints.
EDGE_ROWS = [
    (1, 10, 20, 1, 9.0),
    (1, 10, 20, 2, 8.0),
    (1, 10, 20, None, None),
    (2, 30, 30, 3, 7.0),
    (2, 30, 30, 3, 7.0),
    (3, None, 20, 4, 6.0),
    (4, 10, 99, 5, 5.0),
]
FEATURES_BY_GRAPH = {
    "narrow": ["x"],
    "wide": ["x", "weight"],
    "turned": ["weight", "x"],
}


def build_catalog(spark, folder, person_ids=(30, 10, 20)) -> GraphCatalog:
    """Build a catalog of three graphs that share one edge table, with edge entry IDs 0, 1 and 2."""
    dfs = {
        "people": create_small_df(
            spark, [(key, 40) for key in person_ids], "id bigint, age int"
        ),
        "clubs": create_small_df(spark, [], "club string"),
        "ties": create_small_df(
            spark, EDGE_ROWS, "tie bigint, a bigint, b bigint, x int, weight double"
        ),
    }
    tables = FolderTables(spark, str(folder))
    tables.create(dfs)
    entries = [(9, "wide", "vertex", "clubs", *[None] * 7)]
    for i, (name, features) in enumerate(FEATURES_BY_GRAPH.items()):
        entries.append(
            (i, name, "edge", "ties", "a", "b", "people", "id", None, None, features)
        )
        entries.append((i + 3, name, "vertex", "people", *[None] * 6, ["age"]))
    schema = (
        "entry_id bigint, graph_name string, kind string, member_table string, src_key string, "
        "dst_key string, src_ref_table string, src_ref_col string, dst_ref_table string, "
        "dst_ref_col string, property_names array<string>"
    )
    return GraphCatalog(
        create_small_df(spark, entries, schema), {n: tables.read(n) for n in dfs}
    )


def count_table_scans(table_name: str, writes) -> int:
    return sum(
        any(f"/{table_name}.parquet/" in f for f in df.inputFiles()) for df, _ in writes
    )


def test_shared_tables_are_built_once_with_per_graph_sort_order(spark, tmp_path):
    catalog = build_catalog(spark, tmp_path)
    store = AdjacencyStore(spark, str(tmp_path))
    with recorded_writes() as writes:
        assert store_named(catalog, list(FEATURES_BY_GRAPH), store, keyed={"ties"}) == [
            0,
            1,
            2,
        ]
    assert (count_table_scans("people", writes), count_table_scans("ties", writes)) == (
        1,
        2,
    )

    narrow_df, wide_df, reordered_df = (
        store.load(entry_id).destinations() for entry_id in range(3)
    )
    expected_rows = [
        (0, 1, 1, 9.0),
        (1, 1, 2, 8.0),
        (2, 1, None, None),
        (3, 2, 3, 7.0),
        (4, 2, 3, 7.0),
    ]
    assert (wide_df.columns, rows_of(wide_df)) == (
        ["pos", "dst", "x", "weight_0"],
        expected_rows,
    )
    assert rows_of(narrow_df) == [row[:3] for row in expected_rows]
    assert rows_of(reordered_df)[:2] == [(0, 1, 8.0, 2), (1, 1, 9.0, 1)]
    for entry_id in range(3):
        assert rows_of(store.load(entry_id).offsets()) == [
            (0, 10, 0, 3),
            (1, 20, 3, 3),
            (2, 30, 3, 5),
        ]
    assert store_named(catalog, [], store) == []


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", ["narrow", "wide"])
def test_export_scans_and_sorts_vertex_table_once(spark, tmp_path, name):
    catalog = build_catalog(spark, tmp_path)
    store = AdjacencyStore(spark, str(tmp_path))
    stored_ids = store_named(catalog, name, store)
    with recorded_writes() as writes:
        export_named(catalog, name, store, stored_ids, f"{tmp_path}/out")
    assert count_table_scans("people", writes) == 1
    assert all(
        plan_of(df).count("direct_shuffle_partition_id") <= 1 for df, _ in writes
    )


@pytest.mark.parametrize("unfit", [None, 10])
def test_rejects_invalid_keys_and_skips_revalidating_checked_keys(
    spark, tmp_path, unfit
):
    catalog = build_catalog(spark, tmp_path)
    store = AdjacencyStore(spark, str(tmp_path))
    invalid_catalog = build_catalog(spark, tmp_path / "later", (30, 10, 20, unfit))
    stored_ids = store_named(catalog, "narrow", store)
    with pytest.raises(InvalidKeyError, match="people.id"):
        store_named(invalid_catalog, list(FEATURES_BY_GRAPH), store)
    with pytest.raises(InvalidKeyError, match="people.id"):
        export_named(invalid_catalog, "narrow", store, stored_ids, f"{tmp_path}/out")
    with patch.object(ids, "key_problems") as mock_key_problems:
        export_named(
            catalog,
            "narrow",
            store,
            stored_ids,
            f"{tmp_path}/out",
            keys_are_checked=True,
        )
    mock_key_problems.assert_not_called()


def test_duplicate_key_fails_only_affected_graphs(spark, tmp_path):
    rows_by_table = generate_edge_case_rows()
    output_dir = tmp_path / "out"
    input_dir = write_tables(
        tmp_path, {**rows_by_table, "persons": rows_by_table["persons"] * 2}
    )
    with pytest.raises(InvalidKeyError, match="persons.person_id"):
        catalog_graph_export(spark, input_dir, str(output_dir))
    assert [
        file.parent.name for file in output_dir.glob("dataset-*/_manifest.json")
    ] == ["dataset-tags"]
