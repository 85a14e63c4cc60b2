"""Tests for SQL queries over a graph, and for appends and merges into its tables."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from edgeloom.errors import SchemaMismatchError
from edgeloom.jobs import upkeep
from edgeloom.operators.adjacency import build_adjacency
from edgeloom.operators.statements import expose, run_sql, run_sql_for_each
from edgeloom.operators.upkeep import append_rows
from edgeloom.sources.tables import DatabaseTables, FolderTables
from tests import tiny
from tests.support import assert_same_rows, plan_of, rows_of

SELECT_BY_NAME_SQL = "SELECT id FROM tiny_vertices WHERE name = :name"


def test_adjacency_is_queryable_through_views_and_result_alias(spark):
    expose("built", build_adjacency(tiny.social(spark)))
    result_df = run_sql(
        spark, "SELECT vkey FROM built_offsets WHERE out_degree > ?", [1]
    )
    assert rows_of(result_df, "query_relation.vkey") == [(10,), (30,)]


def test_parameter_binding_prevents_sql_injection(spark):
    expose("tiny", tiny.social(spark).keyed())
    assert rows_of(run_sql(spark, SELECT_BY_NAME_SQL, {"name": "a"})) == [(10,)]
    # This SQL injection payload is synthetic test data.
    assert rows_of(run_sql(spark, SELECT_BY_NAME_SQL, {"name": "a' OR 'x' = 'x"})) == []


def test_missing_parameter_raises(spark):
    expose("tiny", tiny.social(spark).keyed())
    with pytest.raises(AnalysisException, match="UNBOUND_SQL_PARAMETER"):
        run_sql(spark, SELECT_BY_NAME_SQL, {"other": 1})


def test_query_over_multiple_parameter_sets_avoids_nested_loop_join(spark):
    expose("tiny", tiny.social(spark).keyed())
    query = "SELECT count(*) FROM tiny_edges WHERE src = parameters.a AND dst = parameters.b"
    result_df = run_sql_for_each(
        spark, query, {"a": [10, 10, 40, None], "b": [20, 20, 10, 20]}
    )
    assert rows_of(result_df) == [(10, 20, 2), (10, 20, 2), (40, 10, 0), (None, 20, 0)]
    assert "NestedLoop" not in plan_of(result_df)


def test_append_does_not_modify_existing_files(spark, tmp_path):
    tables = FolderTables(spark, str(tmp_path))
    tables.create({"knows": tiny.knows(spark)})
    original_contents = {
        file: file.read_bytes() for file in tmp_path.glob("*/*.parquet")
    }
    append_rows(tables, "knows", {"d": [20, 20], "k": [1, 1]})
    assert rows_of(tables.read("knows")) == [(1, None, 20, None)] * 2 + tiny.KNOWS_ROWS
    assert all(
        file.read_bytes() == content for file, content in original_contents.items()
    )


def test_append_rejects_schema_mismatch(spark):
    tables = DatabaseTables(spark)
    tables.create({"appended": tiny.knows(spark)})
    for invalid_rows in (
        {"unknown": [1]},
        {"k": [1.5]},
        {"k": ["1"]},
        {"w": [2**53 + 1]},
    ):
        with pytest.raises(SchemaMismatchError):
            append_rows(tables, "appended", invalid_rows)
    append_rows(tables, "appended", {"w": [0.5]})
    assert rows_of(tables.read("appended")) == [
        *tiny.KNOWS_ROWS,
        (None, None, None, 0.5),
    ]


@pytest.mark.parametrize("job", [upkeep.vertex_upsert, upkeep.edge_changes_merge])
def test_change_feed_merge_is_idempotent(spark, awkward, tmp_path, job):
    first_df, second_df = (
        job(spark, awkward, str(tmp_path)).drop("outcome") for _ in range(2)
    )
    assert first_df.inputFiles() != second_df.inputFiles()
    assert_same_rows(rows_of(second_df), rows_of(first_df))
