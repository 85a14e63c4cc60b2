"""Tests for feature selection and feature vector assembly."""

from __future__ import annotations

import pytest

from edgeloom.errors import NonNumericFeatureError
from edgeloom.graph import VertexTable
from edgeloom.operators.features import FeaturePolicy, build_node_matrix
from edgeloom.operators.ids import index_vertices

NUMERIC_LITERALS = {
    "key": "1L",
    "flag": "true",
    "byte": "2Y",
    "short": "3S",
    "int": "4",
    "float": "0.5F",
}
OTHER_LITERALS = {
    "text": "'7'",
    "money": "1.25BD",
    "bytes": "X'00'",
    "day": "DATE '2024-01-01'",
    "time": "TIMESTAMP_NTZ '2024-01-01'",
    "list": "array(1F, NULL)",
    "record": "named_struct('a', 1)",
    "lookup": "map(1, 2)",
}


@pytest.fixture
def table(spark):
    def create_table(*properties: str) -> VertexTable:
        columns = (
            f"{value} AS {name}"
            for name, value in (NUMERIC_LITERALS | OTHER_LITERALS).items()
        )
        df = spark.range(1).selectExpr(*columns)
        return VertexTable("things", df, "key", properties or df.columns)

    return create_table


def vector(table: VertexTable, policy: FeaturePolicy) -> dict:
    matrix = build_node_matrix(table, index_vertices(table), policy)
    return dict(zip(matrix.names, matrix.rows.first().x, strict=True))


def test_selects_numeric_and_boolean_columns_in_declared_order(table):
    assert FeaturePolicy().select(table()).properties == list(NUMERIC_LITERALS)
    assert FeaturePolicy(by_name=True).select(table()).properties == sorted(
        NUMERIC_LITERALS
    )


def test_strict_mode_reports_first_non_numeric_column_and_table(table):
    with pytest.raises(NonNumericFeatureError, match="column text of table things"):
        FeaturePolicy(strict=True).select(table())


@pytest.mark.parametrize("fill", [None, -1])
def test_includes_decimal_and_array_columns_when_enabled(table, fill):
    policy = FeaturePolicy(decimals=True, list_widths={"list": 3}, fill=fill)
    expected = {
        "money": 1.25,
        "list[0]": 1,
        "list[1]": fill,
        "list[2]": fill,
        "flag": 1,
    }
    assert vector(table("money", "list", "flag"), policy) == expected


def test_table_without_features_produces_empty_vectors(table):
    assert vector(table("text"), FeaturePolicy()) == {}
