"""Tests for the adjacency store, dataset exports and graph table sinks."""

from __future__ import annotations

import json
from dataclasses import replace
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from edgeloom import files
from edgeloom.errors import (
    GraphError,
    GraphKindError,
    NonNumericFeatureError,
    DataNotFoundError,
    TargetExistsError,
    InvalidKeyError,
)
from edgeloom.graph import EdgeTable, PropertyGraph, VertexTable
from edgeloom.operators.adjacency import build_adjacency, build_csr
from edgeloom.operators.datasets import build_dataset
from edgeloom.operators.features import FeaturePolicy
from edgeloom.sinks.adjacency_store import AdjacencyStore
from edgeloom.sinks.bundles import MANIFEST, Bundle, VersionedBundleStore
from edgeloom.sinks.exports import export_coo, export_csr, export_hetero, open_dataset
from edgeloom.sinks.graph_tables import save_heterogeneous, save_homogeneous
from edgeloom.sinks.sharded import ShardedExport
from edgeloom.sources.tables import DatabaseTables, FolderTables
from tests import tiny
from tests.support import (
    collect_ordered_column,
    with_read_failure,
    plan_of,
    recorded_writes,
    rows_of,
)


def read_column_in_manifest_order(table_dir: Path, column: str) -> list:
    """Read a column from a table's Parquet files in manifest order, as a training job would."""
    entries = json.loads((table_dir.parent / MANIFEST).read_text())["facts"]["files"][
        table_dir.name
    ]
    paths = [table_dir / entry["name"] for entry in entries]
    return [
        value for file in paths for value in pq.read_table(file)[column].to_pylist()
    ]


@pytest.fixture(params=["folder", "database"])
def tables(request, spark, tmp_path):
    if request.param == "folder":
        return FolderTables(spark, str(tmp_path))
    spark.sql(f"CREATE DATABASE {tmp_path.name}")
    return DatabaseTables(spark, tmp_path.name)


def test_saved_adjacency_loads_with_default_id(spark, tmp_path):
    AdjacencyStore(spark, str(tmp_path)).save(build_adjacency(tiny.social(spark)))
    stored = AdjacencyStore(spark, str(tmp_path)).load(1)
    assert (stored.shape, stored.edge_count, stored.weight_kind) == ((5, 5), 6, "none")
    assert collect_ordered_column(stored.row_pointers(), "vid", "pointer") == [
        0,
        3,
        4,
        6,
        6,
        6,
    ]
    assert "src" not in stored.destinations().columns
    assert rows_of(stored.expand(), "pos", "src", "dst") == tiny.EXPECTED_INDEXED_EDGES


def test_restored_adjacency_matches_original(spark, tmp_path):
    original = build_dataset(tiny.shop(spark)).relations[tiny.BUYS]
    restored = AdjacencyStore(spark, str(tmp_path)).save(original, 7).restore()
    assert (restored.shape, restored.edge_count) == ((5, 3), 3)
    assert rows_of(restored.edges) == rows_of(original.edges)
    assert rows_of(restored.incoming()) == rows_of(original.incoming())


def test_expands_csr_row_spanning_multiple_blocks(spark, tmp_path):
    edges = spark.range(30_000).selectExpr(
        "IF(id < 20000, 3, id % 50) AS s", "id % 97 AS d"
    )
    adjacency = build_csr(spark, edges, "s", "d", spark.range(100), "id")
    expanded_df = AdjacencyStore(spark, str(tmp_path)).save(adjacency).expand()
    assert rows_of(expanded_df, "pos", "src", "dst") == rows_of(adjacency.edges)


def test_refresh_maps_old_ids_and_retains_previous_version(spark, tmp_path):
    store = AdjacencyStore(spark, str(tmp_path))
    store.save(build_adjacency(tiny.social(spark)))
    new_adjacency = build_csr(
        spark, tiny.knows(spark), "s", "d", {"id": [10, 15, 20, 30, 40]}, "id"
    )
    id_map = store.refresh(new_adjacency).id_map()
    assert collect_ordered_column(id_map, "vkey", "old_vid") == [0, None, 1, 2, 3, 4]
    assert collect_ordered_column(id_map, "vkey", "vid") == [0, 1, 2, 3, 4, None]
    assert (store.load().edge_count, store.load(version=1).edge_count) == (5, 6)


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    VersionedBundleStore(spark, str(tmp_path)).publish({"rows": spark.range(2)})
    with pytest.raises(Exception, match="stopped on purpose"):
        tables = {"rows": spark.range(3), "more": with_read_failure(spark.range(3))}
        VersionedBundleStore(spark, str(tmp_path)).publish(tables)
    store = VersionedBundleStore(spark, str(tmp_path))
    assert store.latest().table("rows").count() == 2
    assert store.publish({"rows": spark.range(4)}) == store.latest()


def test_coo_export_aligns_features_with_topology(spark, tmp_path):
    export_coo(tiny.social(spark), str(tmp_path))
    assert Bundle.open(spark, str(tmp_path)).facts["node_features"] == [
        "score",
        "age",
        "active",
    ]
    assert read_column_in_manifest_order(tmp_path / "x", "x")[::4] == [
        [1.5, 23, 1],
        [None, 37, 0],
    ]
    assert read_column_in_manifest_order(tmp_path / "edge_index", "dst") == [
        1,
        1,
        2,
        1,
        0,
        4,
    ]
    assert read_column_in_manifest_order(tmp_path / "edge_attr", "edge_attr") == [
        [2],
        [3],
        [1],
        [4],
        [0.5],
        [1.5],
    ]


def test_export_shuffles_and_sorts_edges_only_once(spark, as_on_a_cluster, tmp_path):
    edges = spark.range(50_000).selectExpr(
        "id * id % 997 AS s", "id % 1000 AS d", "id AS w"
    )
    people = VertexTable("person", spark.range(1000), "id")
    graph = PropertyGraph(
        "large", [people], [EdgeTable(tiny.KNOWS, edges, "s", "d", ["w"])]
    )
    with recorded_writes() as writes:
        export_coo(graph, str(tmp_path))
    plans = [plan_of(df) for df, path in writes if path.startswith(str(tmp_path))]
    assert len(plans) == 3 and not any(
        "Exchange" in plan or "Sort" in plan for plan in plans
    )
    assert len(list(tmp_path.glob("edge_attr/*.parquet"))) > 4
    assert read_column_in_manifest_order(tmp_path / "edge_attr", "edge_attr") == [
        [w] for _, _, w in rows_of(edges)
    ]


@pytest.mark.parametrize(
    ("export", "make"),
    [(export_coo, tiny.social), (export_csr, tiny.social), (export_hetero, tiny.shop)],
)
def test_stored_adjacencies_are_exported_reopened_and_saved(
    spark, tmp_path, export, make
):
    graph, store = make(spark), AdjacencyStore(spark, str(tmp_path))
    graph = replace(
        graph,
        edge_tables=[replace(t, weight=t.properties[0]) for t in graph.edge_tables],
    )
    adjacencies = build_dataset(graph).relations
    restored = {
        r.edge_type: store.save(adjacencies[r], i).restore()
        for i, r in enumerate(adjacencies)
    }
    unreadable_graph = replace(
        graph,
        edge_tables=[
            replace(t, rows=with_read_failure(t.rows)) for t in graph.edge_tables
        ],
    )
    export(unreadable_graph, f"{tmp_path}/export", adjacencies=restored)
    dataset = open_dataset(spark, f"{tmp_path}/export")
    output_tables = FolderTables(spark, str(tmp_path))
    save_heterogeneous(
        dataset.with_node_features("person", {"vid": [1], "guess": [7]}), output_tables
    )
    nodes = rows_of(output_tables.read("nodes_person"), "vkey", "age", "guess")
    assert nodes[:2] == [(10, 23, None), (20, 35, 7)]
    assert rows_of(output_tables.read("edges_knows")) == tiny.EXPECTED_INDEXED_EDGES
    assert rows_of(output_tables.read("edge_features_knows"), "pos", "w", "weight")[
        4
    ] == (4, 0.5, 0.5)


def test_export_rejects_incompatible_adjacencies(spark, tmp_path):
    shop = tiny.shop(spark)
    adjacencies = {
        relation.edge_type: csr
        for relation, csr in build_dataset(shop).relations.items()
    }
    build_mismatched_csr = partial(
        build_csr,
        spark,
        tiny.knows(spark),
        "s",
        "d",
        {"id": [10, 20, 30, 40, 60]},
        "id",
    )
    cases = {
        "built without w": build_mismatched_csr(),
        "different versions": build_mismatched_csr(properties=["w"]),
    }
    for message, knows in cases.items():
        with pytest.raises(GraphError, match=message):
            export_hetero(
                shop, str(tmp_path), adjacencies={**adjacencies, "knows": knows}
            )


def test_csr_export_preserves_feature_types(spark, tmp_path):
    bundle = export_csr(tiny.social(spark), str(tmp_path))
    assert {("age", "int"), ("active", "boolean")} <= set(bundle.table("nodes").dtypes)
    assert read_column_in_manifest_order(tmp_path / "nodes", "row_start") == [
        0,
        3,
        4,
        6,
        6,
    ]
    assert read_column_in_manifest_order(tmp_path / "edges", "w") == [
        2,
        3,
        1,
        4,
        0.5,
        1.5,
    ]


def test_heterogeneous_export_writes_only_selected_relations(spark, tmp_path):
    bundle = export_hetero(
        tiny.shop(spark), str(tmp_path), [("person", "buys", "item")]
    )
    assert set(bundle.schemas) == {
        "nodes_person",
        "nodes_item",
        "offsets_buys",
        "edges_buys",
    }
    assert bundle.facts["node_counts"] == {"person": 5, "item": 3}
    assert read_column_in_manifest_order(tmp_path / "offsets_buys", "row_end") == [
        2,
        2,
        3,
        3,
        3,
    ]
    assert read_column_in_manifest_order(tmp_path / "edges_buys", "buys.qty") == [
        5,
        2,
        1,
    ]


@pytest.mark.parametrize(
    ("export", "fitting", "unfitting", "advice"),
    [
        (export_coo, tiny.social, tiny.shop, "export_hetero"),
        (export_csr, tiny.social, tiny.shop, "export_hetero"),
        (export_hetero, tiny.shop, tiny.social, "export_csr"),
    ],
)
def test_exports_validate_before_writing(
    spark, tmp_path, export, fitting, unfitting, advice
):
    with pytest.raises(GraphKindError, match=advice):
        export(unfitting(spark), str(tmp_path))
    with pytest.raises(NonNumericFeatureError, match="name of table person"):
        export(fitting(spark), str(tmp_path), policy=FeaturePolicy(strict=True))
    (tmp_path / "precious").touch()
    with pytest.raises(TargetExistsError):
        export(fitting(spark), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["precious"]


def test_added_features_are_saved_with_graph(spark, tables):
    dataset = (
        build_dataset(tiny.social(spark))
        .with_node_features(
            "person", {"vid": [4, 0], "vector": [[1.0, 2.0], [3.0, 4.0]]}
        )
        .with_edge_features(tiny.KNOWS, {"pos": [5], "flag": [True]})
    )
    save_homogeneous(dataset, tables, "nodes", "features", "edges")
    assert collect_ordered_column(tables.read("nodes"), "vkey", "vector") == [
        [3, 4],
        None,
        None,
        None,
        [1, 2],
    ]
    assert rows_of(tables.read("features"))[4:] == [(4, 0.5, None), (5, 1.5, True)]
    assert (
        rows_of(tables.read("edges"), "pos", "src", "_dst")
        == tiny.EXPECTED_INDEXED_EDGES
    )


def test_rejects_features_with_conflicting_columns_or_duplicate_keys(spark):
    dataset = build_dataset(tiny.social(spark))
    with pytest.raises(GraphError, match="already has a column Age"):
        dataset.with_node_features("person", {"vid": [0], "Age": [1]})
    with pytest.raises(InvalidKeyError):
        dataset.with_node_features("person", {"vid": [0, 0], "guess": [1, 2]})


def test_save_writes_nothing_if_any_target_table_exists(spark, tables):
    tables.create({"edges_buys": spark.range(1)})
    with pytest.raises(TargetExistsError, match="edges_buys"):
        save_heterogeneous(build_dataset(tiny.shop(spark)), tables)
    assert not tables.exists("nodes_person")


def test_failed_export_resumes_without_data_loss_or_duplicates(spark, tmp_path):
    def open_export() -> ShardedExport:
        return ShardedExport(spark, str(tmp_path), shard_count=4)

    def fail_on_shard_marker(
        session, path: str, content: bytes, original_write=files.write_bytes
    ) -> None:
        if "/_shards/" in path:
            raise OSError("stopped on purpose")
        original_write(session, path, content)

    adjacency = build_adjacency(tiny.social(spark))
    open_export().write(adjacency, stop_after=1)
    with pytest.raises(Exception, match="stopped on purpose"):
        open_export().write(
            replace(adjacency, edges=with_read_failure(adjacency.edges))
        )
    assert open_export().finished_shards() == [0]
    with pytest.raises(DataNotFoundError):
        open_export().nodes()
    with pytest.raises(GraphError, match="another graph"):
        open_export().write(replace(adjacency, edge_count=7))
    with pytest.raises(GraphError, match="another graph"):
        open_export().write(
            replace(adjacency, edges=adjacency.edges.replace(0.5, 0.25, "w"))
        )
    write_patch = patch.object(files, "write_bytes", fail_on_shard_marker)
    with write_patch, pytest.raises(OSError, match="stopped on purpose"):
        open_export().write(adjacency)
    assert (
        open_export().finished_shards() == [0]
        and (tmp_path / "nodes" / "shard=1").exists()
    )
    open_export().write(build_adjacency(tiny.social(spark)), shards_per_commit=2)
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 5 + 6
    )
    assert collect_ordered_column(open_export().nodes(), "vid", "shard") == [
        0,
        0,
        1,
        2,
        3,
    ]
    assert (
        rows_of(open_export().edges(), "pos", "src", "dst")
        == tiny.EXPECTED_INDEXED_EDGES
    )
