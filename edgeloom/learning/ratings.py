"""A mean-rating baseline for evaluating trained edge rating models."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.names import alias_expr
from edgeloom.operators.adjacency import Adjacency
from edgeloom.operators.ids import VertexIndex
from edgeloom.plans.combine import union_all
from edgeloom.plans.parallel import run_concurrently
from edgeloom.plans.scratch import materialize


class MeanRatings(NamedTuple):
    """A ``prediction`` for each source and target vertex (by ``vid``) and edge (by ``pos``)."""

    sources: DataFrame
    targets: DataFrame
    edges: DataFrame


def predict_mean_ratings(adjacency: Adjacency, rating: str) -> MeanRatings:
    """Predict baseline ratings for vertices and edges.

    A vertex's prediction is the mean rating of its edges, falling back to the global mean. An
    edge's prediction is the mean of its two endpoint predictions.
    """
    edges = adjacency.edges.selectExpr(
        "pos", "src", "dst", alias_expr(rating, "rating")
    )
    (global_mean,) = edges.agg(F.avg("rating")).first()

    def compute_vertex_means(endpoint_col: str, vertices: VertexIndex) -> DataFrame:
        ratings = union_all(
            [
                edges.selectExpr(f"{endpoint_col} AS vid", "rating"),
                vertices.rows.select("vid"),
            ]
        )
        mean = F.coalesce(F.avg("rating"), F.lit(global_mean))
        return materialize(ratings.groupBy("vid").agg(mean.alias("prediction")))

    sources, targets = run_concurrently(
        edges.sparkSession,
        lambda: compute_vertex_means("src", adjacency.sources),
        lambda: compute_vertex_means("dst", adjacency.targets),
    )
    joined = edges.join(sources.toDF("src", "a"), "src").join(
        targets.toDF("dst", "b"), "dst"
    )
    return MeanRatings(
        sources, targets, joined.selectExpr("pos", "(a + b) / 2 AS prediction")
    )
