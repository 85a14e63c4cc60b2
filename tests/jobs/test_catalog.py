"""Tests for the named graph catalog: validation, property descriptions and the CLI."""

from __future__ import annotations

import pytest

from edgeloom import cli
from edgeloom.errors import GraphError, NonNumericFeatureError, DataNotFoundError
from edgeloom.jobs import catalog
from edgeloom.jobs.network import NETWORK_SQL, VERTEX_KEYS, JobContext
from edgeloom.operators.features import FeaturePolicy
from edgeloom.sinks.adjacency_store import AdjacencyStore
from edgeloom.sinks.exports import export_csr
from edgeloom.sinks.named_graphs import export_named, store_named
from tests.support import assert_same_rows, query, rows_of


def built(folder: str, source_table: str, target_table: str, edge_table: str) -> tuple:
    (expected_stats,) = query(
        folder,
        f"""{NETWORK_SQL}
        SELECT 'built', (SELECT count(*) FROM {source_table}), (SELECT count(*) FROM {target_table}),
               sum(degree), max(degree)
        FROM (SELECT count(*) AS degree FROM {edge_table} GROUP BY src)""",
    )
    return expected_stats


def test_stores_valid_entries_and_reports_invalid_entries(
    spark, awkward, tmp_path, capsys
):
    cli.main(["catalog_graph_build", awkward, str(tmp_path)])
    null_stats = (None,) * 4
    assert rows_of(spark.read.parquet(capsys.readouterr().out.strip())) == [
        (1, "social", *built(awkward, "persons", "persons", "ties")),
        (4, "tags", *built(awkward, "posts", "topics", "tagged")),
        (6, "stale", "missing", *null_stats),
        (7, "stale", "missing", *null_stats),
        (8, "stale", "bad_type", *null_stats),
        (9, "stale", "bad_keys", *null_stats),
    ]
    store = AdjacencyStore(spark, str(tmp_path))
    expected_edges = query(awkward, f"{NETWORK_SQL} SELECT post_id, topic FROM tagged")
    assert rows_of(store.load(4).expand(), "src_vkey", "dst_vkey") == sorted(
        expected_edges
    )
    with pytest.raises(DataNotFoundError):
        store.load(9)


def test_classifies_properties(spark, awkward):
    def count_non_null(table: str, column: str) -> int:
        return query(awkward, f"SELECT count({column}) FROM {table}")[0][0]

    social = ("social", "vertex", "persons", True)
    tags = ("tags", "vertex", "posts", False)
    assert rows_of(catalog.property_graph(spark, awkward)) == [
        (0, "age", *social, "feature", count_non_null("persons", "age"), True),
        (
            0,
            "verified",
            *social,
            "feature",
            count_non_null("persons", "verified"),
            True,
        ),
        (
            1,
            "muted",
            "social",
            "edge",
            "knows",
            True,
            "feature",
            count_non_null("knows", "muted"),
            True,
        ),
        (2, "View_Count", *tags, "missing", None, False),
        (2, "body", *tags, "dropped", 0, False),
        (5, "title", "stale", "vertex", "forums", False, "missing", None, False),
    ]


def test_exports_named_graph(spark, sample, tmp_path):
    graph_catalog = JobContext(spark, sample).catalog()
    bundle = export_csr(graph_catalog.graph("replies"), str(tmp_path))
    assert bundle.facts["node_features"] == ["view_count", "sentiment", "has_link"]
    assert not graph_catalog.graph("network").is_homogeneous


def expected_export_rows(folder: str, entry) -> list[tuple]:
    """Compute the expected export rows for a catalog entry using plain SQL."""
    table = entry.member_table
    column_types = {
        name: data_type for name, data_type, *_ in query(folder, f"DESCRIBE {table}")
    }
    numeric_types = (
        "BOOLEAN",
        "TINYINT",
        "SMALLINT",
        "INTEGER",
        "BIGINT",
        "FLOAT",
        "DOUBLE",
    )
    feature_cols = [
        name for name in entry.properties if column_types.get(name) in numeric_types
    ]
    feature_cols = (
        feature_cols
        if len(feature_cols) == len(entry.properties)
        else sorted(feature_cols)
    )
    features_expr = f"[{', '.join(f't.{name}::DOUBLE' for name in feature_cols)}]"
    if entry.kind == "vertex":
        order_by = VERTEX_KEYS[table]
        sql_suffix = f"NULL, NULL, NULL, {features_expr} FROM {table} t"
    else:
        order_by = ", ".join(
            ["s.vid", "d.vid", *(f"t.{name}" for name in column_types)]
        )
        weight_expr = catalog.EDGE_WEIGHTS.get(table, "1")
        sql_suffix = (
            f"s.vid, d.vid, {weight_expr}::DOUBLE, {features_expr} FROM {table} t"
        )
        for alias, endpoint in (("s", entry.source), ("d", entry.target)):
            ids_sql = f"SELECT {endpoint.column} AS k, row_number() OVER (ORDER BY k) - 1 AS vid"
            sql_suffix += f" JOIN ({ids_sql} FROM {endpoint.table}) {alias} ON {alias}.k = t.{endpoint.key}"
    rows = query(
        folder, f"SELECT row_number() OVER (ORDER BY {order_by}) - 1, {sql_suffix}"
    )
    return [(entry.graph_name, entry.entry_id, *row) for row in rows]


def test_exports_valid_graphs_from_stored_adjacencies(spark, folder):
    entries = JobContext(spark, folder).catalog().entries
    entries = [
        entry for entry in entries if entry.graph_name not in ("stale", "legacy")
    ]
    expected = [row for entry in entries for row in expected_export_rows(folder, entry)]
    assert_same_rows(rows_of(catalog.catalog_graph_export(spark, folder)), expected)


def test_export_named_rejects_invalid_input(spark, sample, tmp_path):
    graph_catalog = JobContext(spark, sample).catalog()
    store = AdjacencyStore(spark, str(tmp_path))
    ids = store_named(graph_catalog, "social", store)
    with pytest.raises(GraphError, match="no graph"):
        export_named(graph_catalog, "absent", store, ids, f"{tmp_path}/out")
    with pytest.raises(DataNotFoundError):
        export_named(graph_catalog, "social", store, [-1], f"{tmp_path}/out")
    with pytest.raises(NonNumericFeatureError, match=r"column \w+ of table persons"):
        export_named(
            graph_catalog,
            "social",
            store,
            ids,
            f"{tmp_path}/out",
            FeaturePolicy(strict=True),
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("name", "message"), [("absent", "no graph"), ("stale", "unknown table")]
)
def test_rejects_unresolvable_graph(spark, awkward, name, message):
    with pytest.raises(GraphError, match=message):
        JobContext(spark, awkward).catalog().graph(name)


def test_cli_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "dataset_hetero" in capsys.readouterr().out
