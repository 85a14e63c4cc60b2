"""Test the files that jobs persist and the metadata attached to their results."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from edgeloom.jobs import (
    adjacency,
    get_reference_sql,
    derived,
    features,
    ids,
    saves,
    upkeep,
)
from edgeloom.jobs.network import SOCIAL_SQL
from edgeloom.sinks.adjacency_store import AdjacencyStore
from edgeloom.sinks.bundles import VersionedBundleStore
from edgeloom.sources.tables import FolderTables
from tests.support import assert_matches_sql, query, rows_of


def test_dropped_edges_are_quarantined_with_reason(spark, awkward, tmp_path):
    ids.dangling_edges(spark, awkward, str(tmp_path))
    dropped_sql = (
        f"{SOCIAL_SQL} SELECT edge_id FROM knows ANTI JOIN ties USING (edge_id)"
    )
    rows = pq.read_table(tmp_path / "quarantine_knows.parquet").to_pylist()
    assert sorted((row["edge_id"],) for row in rows) == sorted(
        query(awkward, dropped_sql)
    )
    assert all(row["src_problem"] or row["dst_problem"] for row in rows)


def test_upsert_preserves_other_columns_and_quarantines_null_keys(
    spark, awkward, tmp_path
):
    report = upkeep.vertex_upsert(spark, awkward, str(tmp_path))
    bundle = VersionedBundleStore(spark, f"{tmp_path}/persons").latest()
    existing_df = bundle.table("persons").join(
        report.filter("outcome = 'inserted'"), "person_id", "anti"
    )
    assert (
        existing_df.columns == spark.read.parquet(f"{awkward}/persons.parquet").columns
    )
    original = query(
        awkward, "SELECT person_id, fingerprint, balance FROM persons ORDER BY 1"
    )
    null_key_updates = query(
        awkward, "SELECT update_id FROM person_updates WHERE person_id IS NULL"
    )
    assert rows_of(existing_df, "person_id", "fingerprint", "balance") == original
    assert rows_of(bundle.table("quarantine"), "update_id") == sorted(null_key_updates)


@pytest.mark.parametrize("halves", [(0, 1), (1, 0, 1)])
@pytest.mark.parametrize(
    ("job", "table", "feed"),
    [
        (upkeep.vertex_upsert, "persons", "person_updates"),
        (upkeep.edge_changes_merge, "knows", "knows_changes"),
    ],
)
def test_change_feed_can_be_split_reordered_and_replayed(
    spark, larger_sample, tmp_path, job, table, feed, halves
):
    source_tables = FolderTables(spark, larger_sample)
    for run, half in enumerate(halves):
        batch_df = source_tables.read(feed).filter(f"pmod(xxhash64(*), 2) = {half}")
        FolderTables(spark, f"{tmp_path}/{run}").create(
            {table: source_tables.read(table), feed: batch_df}
        )
        result = job(spark, f"{tmp_path}/{run}", f"{tmp_path}/out")
    assert_matches_sql(result, larger_sample, get_reference_sql(job))


def test_second_refresh_starts_from_stored_version(spark, awkward, tmp_path):
    upkeep.csr_refresh(spark, awkward, str(tmp_path))
    second_run_df = upkeep.csr_refresh(spark, awkward, str(tmp_path))
    assert second_run_df.filter("old_vid IS DISTINCT FROM vid").isEmpty()
    assert AdjacencyStore(spark, str(tmp_path)).load().bundle.facts["version"] == 3


def test_saved_features_preserve_names_and_types(spark, awkward, tmp_path):
    saves.save_hetero(spark, awkward, str(tmp_path))
    assert [path.stem for path in tmp_path.glob("edge_features_*")] == [
        "edge_features_likes"
    ]
    stored_df = spark.read.parquet(f"{tmp_path}/edge_features_likes.parquet")
    assert stored_df.dtypes == [("pos", "bigint"), ("stars", "tinyint")]


def test_id_ranges_are_recorded_per_vertex_type(spark, awkward, tmp_path):
    derived.foreign_key_graph(spark, awkward, str(tmp_path))
    ranges = json.loads((tmp_path / "id_ranges.json").read_text())
    assert ranges == {
        "customer": [0, 5],
        "orders": [5, 10],
        "part": [10, 15],
        "supplier": [15, 20],
    }


def test_weight_kinds_and_feature_names_are_recorded(spark, awkward):
    weight_fields = adjacency.csr_weights(spark, awkward).schema.fields[3:]
    assert [field.metadata["weight_kind"] for field in weight_fields] == [
        "integer",
        "double",
        "none",
    ]
    names = features.node_matrix(spark, awkward).schema["x"].metadata["feature_names"]
    assert names == [
        "reputation",
        "age",
        "verified",
        "balance",
        *(f"taste[{i}]" for i in range(8)),
    ]
