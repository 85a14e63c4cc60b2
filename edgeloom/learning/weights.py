"""Predict edge weights from edge features and graph structure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.algorithms.triangles import Triangles
from edgeloom.functions.names import make_unique_name, quoted
from edgeloom.graph import Graph
from edgeloom.learning.models import predict_value
from edgeloom.plans.combine import prepare_for_skew_join

_STRUCTURAL_FEATURES = (
    "log1p(common)",
    "common / (src_degree + dst_degree - common)",
    "sqrt(common / least(src_degree, dst_degree))",
    "log1p(src_degree)",
    "log1p(dst_degree)",
    "src = dst",
)


def predict_weights(
    graph: Graph,
    key: str,
    label: str,
    features: Sequence[str],
    default: float = 0.0,
    edge_rows: DataFrame | None = None,
) -> DataFrame:
    """Return each edge's ``key`` as ``id`` and its predicted weight as ``prediction``.

    ``label`` and ``features`` are SQL expressions over the edge columns and the endpoint structs
    ``source`` and ``target``. The model also uses endpoint degrees and common neighbour counts,
    since edges within a dense community tend to have higher weights.

    ``edge_rows`` optionally supplies the unfiltered edges, including dangling ones. The endpoint
    joins drop those anyway, which avoids shuffling all properties to validate the endpoints first.
    """
    triangles = Triangles.of(graph)
    edges = graph.edges if edge_rows is None else edge_rows
    feature_cols = [f"x{i}" for i in range(len(features))]
    low_col, high_col, common_col = (
        make_unique_name(name, edges.columns) for name in ("low", "high", "common")
    )
    endpoints = graph.vertices.selectExpr("id", "struct(*) AS vertex").join(
        triangles.degrees, "id"
    )
    # Each join widens the rows and features widen them most, so compute features after the joins.
    feature_df = (
        edges.join(
            prepare_for_skew_join(
                triangles.per_pair().toDF(low_col, high_col, common_col)
            ),
            F.expr(f"least(src, dst) = {low_col} AND greatest(src, dst) = {high_col}"),
            "left",
        )
        .join(
            prepare_for_skew_join(endpoints.toDF("src", "source", "src_degree")), "src"
        )
        .join(
            prepare_for_skew_join(endpoints.toDF("dst", "target", "dst_degree")), "dst"
        )
        .selectExpr(
            f"{quoted(key)} AS id",
            f"{label} AS label",
            f"{common_col} AS common",
            *("src", "dst", "src_degree", "dst_degree"),
            *(f"{sql} AS {name}" for sql, name in zip(features, feature_cols)),
        )
    )
    return predict_value(feature_df, [*feature_cols, *_STRUCTURAL_FEATURES], default)
