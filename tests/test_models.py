"""Models return usable predictions even with little or no training data."""

from __future__ import annotations

from math import inf, nan

import pytest

from edgeloom.errors import GraphError
from edgeloom.graph import Graph
from edgeloom.learning.embeddings import embed_vertices
from edgeloom.learning.labels import classify_vertices
from edgeloom.learning.models import (
    MAX_CLASSES,
    collect_classes,
    predict_probability,
    predict_value,
)
from edgeloom.sources.frames import create_small_df
from tests.support import collect_ordered_column, create_graph


def examples(spark, labels: list, feature_values: list):
    rows = zip(range(len(labels)), labels, feature_values, strict=True)
    return create_small_df(spark, rows, "id bigint, label double, x double")


def collect_predictions(df) -> list:
    return collect_ordered_column(df, "id", "prediction")


def test_regression_fits_line_and_clips_to_label_range(spark):
    df = examples(spark, [0, 2, 4, None, None], [0, 1, 2, 1.5, 50])
    assert collect_predictions(predict_value(df, ["x"])) == pytest.approx(
        [0, 2, 4, 3, 4], abs=0.01
    )


@pytest.mark.parametrize("predict", [predict_value, predict_probability])
@pytest.mark.parametrize(
    ("labels", "expected"),
    [([1, 1, 1, 0], 0.75), ([1, None, 1, None], 1), ([0, *[None] * 3], 0)],
)
def test_predicts_mean_without_usable_features(spark, predict, labels, expected):
    df = examples(spark, labels, [None, nan, inf, -inf])
    assert collect_predictions(predict(df, ["x"])) == pytest.approx([expected] * 4)


@pytest.mark.parametrize(("labels", "expected"), [([None, 7], 7), ([None, None], None)])
def test_predicts_constant_with_fewer_than_two_classes(spark, labels, expected):
    graph = Graph(examples(spark, labels, [1, 2]), create_graph(spark, [], []).edges)
    assert (
        collect_predictions(classify_vertices(graph, "label", ["x"])) == [expected] * 2
    )


def test_rejects_label_with_too_many_classes(spark):
    with pytest.raises(GraphError, match="at most"):
        collect_classes(spark.range(MAX_CLASSES + 1).toDF("label"))


def test_embeddings_are_unit_vectors_when_width_exceeds_vertex_count(spark):
    embeddings_df = embed_vertices(
        create_graph(spark, range(3), [(0, 1)]), width=4, passes=2
    )
    first, second, isolated = collect_ordered_column(embeddings_df, "id", "embedding")
    assert sum(a * b for a, b in zip(first, second)) == pytest.approx(1)
    assert isolated == [0, 0, 0, 0]
