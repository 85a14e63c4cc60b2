"""Predict vertex labels from vertex and neighbourhood features.

A vertex's own label is excluded from its features to avoid target leakage, so the model treats
labelled and unlabelled vertices the same way.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.names import columns_except
from edgeloom.functions.values import finite_or_null
from edgeloom.graph import Graph
from edgeloom.learning.models import collect_classes, predict_class, predict_probability
from edgeloom.plans.combine import aggregate, prepare_for_skew_join
from edgeloom.plans.routing import MessageRouter, neighbour_aggregate_sql, own
from edgeloom.plans.scratch import materialize

# Pseudo-count of labelled members used to smooth a group's label rate towards the global rate.
_PRIOR_WEIGHT = 3


def classify_vertices(graph: Graph, label: str, features: Sequence[str]) -> DataFrame:
    """Return each vertex's ``id`` and ``prediction``, one of the observed ``label`` values.

    ``label`` and ``features`` are SQL expressions over the vertices. The model also uses the mean
    features and class distribution of each vertex's neighbours.
    """
    feature_cols = [f"x{i}" for i in range(len(features))]
    vertices = graph.vertices.selectExpr(
        "id",
        f"{label} AS label",
        *(f"{finite_or_null(sql)} AS {x}" for sql, x in zip(features, feature_cols)),
    )
    classes = collect_classes(vertices)
    class_array = F.lit(classes).cast(
        f"array<{vertices.schema['label'].dataType.simpleString()}>"
    )
    smoothed_count = f"({neighbour_aggregate_sql('count', 'label')} + 1)"
    with MessageRouter(graph.with_loops(graph.neighbours())) as router:
        feature_df = router.gather(
            vertices.withColumn(
                "label", F.array_position(class_array, F.col("label")) - 1
            ),
            label=own("label"),
            degree="ln(count(*))",
            **{f"own_{x}": own(x) for x in feature_cols},
            **{f"mean_{x}": neighbour_aggregate_sql("avg", x) for x in feature_cols},
            **{
                f"share{i}": f"count_if(src <> dst AND label = {i}) / {smoothed_count}"
                for i in range(len(classes))
            },
        )
        predictions = predict_class(
            feature_df, columns_except(feature_df, "id", "label")
        )
    return predictions.select(
        "id", F.get(class_array, "prediction").alias("prediction")
    )


def score_vertices(
    vertices: DataFrame,
    summaries: Sequence[DataFrame] = (),
    groups: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return ``id`` and ``prediction``, the probability that the boolean ``label`` is true.

    Scores one vertex type of a heterogeneous graph. All other columns of ``vertices`` are features,
    as are those of ``summaries``, which each aggregate a relation to one row per ``id``. Each
    DataFrame in ``groups`` maps ``id`` to ``group``, such as a post to its author, and adds a
    leave-one-out target encoding: the label rate among the group's other members.
    """
    labels = vertices.selectExpr("id", "double(label) AS label")
    (prior,) = labels.selectExpr("coalesce(avg(label), 0)").first()
    rates = [
        _compute_peer_label_rate(labels, memberships, prior, name)
        for name, memberships in (groups or {}).items()
    ]
    feature_df = vertices
    for summary in (*summaries, *rates):
        feature_df = feature_df.join(summary, "id", "left")
    return predict_probability(feature_df, columns_except(feature_df, "id", "label"))


def _compute_peer_label_rate(
    labels: DataFrame, memberships: DataFrame, prior: float, name: str
) -> DataFrame:
    members = materialize(
        memberships.select("id", "group").dropna().distinct().join(labels, "id")
    )
    totals = prepare_for_skew_join(
        aggregate(members, "group", hits="sum(label)", known="count(label)")
    )
    numerator = f"coalesce(hits, 0) - coalesce(label, 0) + {_PRIOR_WEIGHT * prior!r}D"
    denominator = f"known - int(label IS NOT NULL) + {_PRIOR_WEIGHT}"
    agg_exprs = {
        f"{name}_rate": f"avg(({numerator}) / ({denominator}))",
        f"{name}_count": "ln(count(*))",
    }
    return aggregate(members.join(totals, "group"), "id", **agg_exprs)
