"""Label propagation until convergence. Each iteration processes only newly improved labels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from edgeloom.graph import Graph
from edgeloom.plans.combine import aggregate
from edgeloom.plans.routing import MessageRouter
from edgeloom.plans.scratch import DeltaLog, materialize


def propagate_min_labels(
    edges: DataFrame,
    seeds: DataFrame,
    message_expr: str = "label",
    match: Sequence[str] = (),
) -> DataFrame:
    """Return the minimum ``label`` of each ``id`` reachable from ``seeds``, including the seeds.

    Each edge evaluates the SQL ``message_expr`` over its columns and its source's label, and sends
    any non-null result to its destination. Labels with different values in the ``match`` columns
    propagate independently, each along the edges with the same values. Each iteration sends
    messages from the frontier and stores only the improved labels.
    """
    keys = ["id", *match]
    label_log = DeltaLog(edges.sparkSession)
    frontier, metrics = label_log.append(seeds.select(*keys, "label"), size="count(*)")
    with MessageRouter(edges, match) as router:
        while metrics["size"]:
            if label_log.is_fragmented:
                frontier = materialize(frontier)
                label_log.replace(aggregate(label_log.rows, keys, label="min(label)"))
            messages = router.send(frontier, metrics["size"]).withColumnRenamed(
                "dst", "id"
            )
            candidates = aggregate(messages, keys, label=f"min({message_expr})").filter(
                "label IS NOT NULL"
            )
            current = label_log.rows
            not_improved = [
                *(candidates[key] == current[key] for key in keys),
                current.label <= candidates.label,
            ]
            frontier, metrics = label_log.append(
                candidates.join(current, not_improved, "anti"), size="count(*)"
            )
    return aggregate(label_log.rows, keys, label="min(label)")


def find_nearest_source(graph: Graph, source_condition: str) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` for every ``id``.

    Sources are the vertices that match the SQL condition, and ties go to the smallest source ID.
    Both columns are null for unreachable vertices.
    """
    seeds = graph.vertices.filter(source_condition).selectExpr(
        "id", "(0 AS hops, id AS source) AS label"
    )
    reached = propagate_min_labels(
        graph.arcs(), seeds, "struct(label.hops + 1 AS hops, label.source AS source)"
    )
    return graph.ids().join(reached, "id", "left").select("id", "label.*")


def earliest_arrival(graph: Graph, source_condition: str, start: datetime) -> DataFrame:
    """Return the earliest ``reached_at`` time of each ``id``, leaving the sources at ``start``.

    An edge is traversed at its ``time``, and only if its source has been reached by then.
    """
    start_expr = f"CAST('{start.isoformat()}' AS {graph.edges.schema['time'].dataType.simpleString()})"
    seeds = graph.vertices.filter(source_condition).selectExpr(
        "id", f"{start_expr} AS label"
    )
    eligible_edges = graph.edges.filter(f"src <> dst AND time >= {start_expr}").select(
        "src", "dst", "time"
    )
    reached = propagate_min_labels(
        eligible_edges.distinct(), seeds, "IF(label <= time, time, NULL)"
    )
    return graph.ids().join(reached.toDF("id", "reached_at"), "id", "left")
