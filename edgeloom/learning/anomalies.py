"""Unsupervised anomaly detection for vertices.

Each signal is a per-vertex metric where higher values are more anomalous. Signals are heavy-tailed,
so they are log-transformed and compared as z-scores across all vertices, clipped below at 0. A
vertex's score is the L2 norm of its z-scores, so one extreme signal is enough for a high score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from edgeloom.algorithms.neighbourhoods import find_similar_pairs
from edgeloom.functions.names import columns_except
from edgeloom.functions.values import finite_or_null, signed_log
from edgeloom.graph import Graph, symmetrise_with_direction
from edgeloom.plans.combine import aggregate, union_all
from edgeloom.plans.scratch import materialize_with_metrics


def compute_reciprocity_signals(graph: Graph) -> DataFrame:
    """Count the outgoing-only and incoming-only neighbours of each non-isolated ``id``."""
    pairs = aggregate(
        symmetrise_with_direction(
            graph.edges.filter("src <> dst").select("src", "dst")
        ),
        ["src", "dst"],
        sent="count_if(forward)",
        received="count_if(NOT forward)",
    )
    return aggregate(
        pairs.withColumnRenamed("src", "id"),
        "id",
        unanswered_ties="count_if(received = 0)",
        ignored_ties="count_if(sent = 0)",
    )


def compute_near_duplicate_signals(
    graph: Graph, min_jaccard: float = 0.5, min_shared: int = 5
) -> DataFrame:
    """Return each near-duplicate ``id``'s maximum neighbour Jaccard index as ``copied_ties``."""
    similar_pairs = find_similar_pairs(graph, min_jaccard, min_shared)
    similarities = similar_pairs.selectExpr("explode(array(a, b)) AS id", "jaccard")
    return aggregate(similarities, "id", copied_ties="max(jaccard)")


def compute_activity_signals(events: DataFrame) -> DataFrame:
    """Return the total ``event_count`` and peak hourly count (``busiest_hour``) per ``id``.

    ``events`` must have ``id`` and ``time`` columns.
    """
    event_hours = events.selectExpr("id", "date(time) AS day", "hour(time) AS hour")
    return aggregate(
        aggregate(event_hours, event_hours.columns, events="count(*)"),
        "id",
        event_count="sum(events)",
        busiest_hour="max(IF(day IS NULL, NULL, events))",
    )


def score_anomalies(vertices: DataFrame, signals: Sequence[DataFrame]) -> DataFrame:
    """Return each ``id`` with its anomaly ``score``, top signal (``reason``) and signal values.

    Every column of ``vertices`` and ``signals`` other than ``id`` is a signal. Each DataFrame in
    ``signals`` must have at most one row per ``id``. Missing values default to 0. If no signal is
    above its mean, the score is 0 and the reason is null.
    """
    combined = union_all([vertices.selectExpr("*", "true AS known"), *signals])
    signal_cols = columns_except(combined, "id", "known")
    agg_exprs = {
        name: f"coalesce(max({finite_or_null(name)}), 0)" for name in signal_cols
    }
    signal_df, stats = materialize_with_metrics(
        aggregate(combined, "id", known="bool_or(known)", **agg_exprs).filter("known"),
        **{
            f"mean_{name}": f"coalesce(avg({signed_log(name)}), 0)"
            for name in signal_cols
        },
        **{
            f"spread_{name}": f"coalesce(stddev_pop({signed_log(name)}), 0)"
            for name in signal_cols
        },
    )
    z_scores = {
        name: _positive_z_score_expr(
            name, stats[f"mean_{name}"], stats[f"spread_{name}"]
        )
        for name in signal_cols
    }
    squared_norm = " + ".join(f"pow({z_score}, 2)" for z_score in z_scores.values())
    reasons = ", ".join(
        f"({sql} AS excess, '{name}' AS name)" for name, sql in z_scores.items()
    )
    return signal_df.selectExpr("*", f"sqrt({squared_norm}) AS score").selectExpr(
        "id",
        "score",
        f"IF(score > 0, array_max(array({reasons})).name, NULL) AS reason",
        *signal_cols,
    )


def _positive_z_score_expr(signal: str, mean: float, stddev: float) -> str:
    return f"greatest(try_divide({signed_log(signal)} - {mean!r}D, {stddev!r}D), 0)"
