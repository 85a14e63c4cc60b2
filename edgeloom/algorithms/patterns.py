"""Temporal motifs: edge patterns with time-ordering constraints."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from edgeloom.functions.values import interval_literal
from edgeloom.plans.combine import aggregate, prepare_for_skew_join
from edgeloom.plans.numbering import number_rows, add_running_totals


def find_already_linked_paths(
    first_hop: DataFrame, second_hop: DataFrame, direct_edges: DataFrame
) -> DataFrame:
    """Find two-hop paths between distinct vertices already connected by an earlier direct edge.

    ``first_hop`` and ``direct_edges`` need a ``time`` column, and ``second_hop`` is many-to-one.
    Returns one row per ``src``, ``via`` and ``dst``, with the times of the earliest matching first
    hop (``first_time``) and the earliest direct edge (``linked_since``).
    """
    earliest_links = prepare_for_skew_join(
        aggregate(direct_edges, ["src", "dst"], linked_since="min(time)")
    )
    matches = (
        first_hop.selectExpr("src", "dst AS via", "time")
        .join(second_hop.selectExpr("src AS via", "dst"), "via")
        .join(earliest_links, ["src", "dst"])
        .filter("src <> dst AND linked_since < time")
    )
    return aggregate(
        matches,
        ["src", "via", "dst"],
        first_time="min(time)",
        linked_since="min(linked_since)",
    )


def count_relays(edges: DataFrame, max_delay: timedelta) -> DataFrame:
    """Count relays per vertex: an incoming edge and a later outgoing edge within ``max_delay``.

    ``edges`` needs a ``time`` column. Returns ``id``, ``relay_count`` and ``return_count``, the
    number of relays that lead back to the original source.

    A sweep line avoids enumerating edge pairs. Each incoming edge emits interval start and end
    events, and each outgoing edge reads the number of open intervals. The events of each vertex sum
    to zero, so one global running total works for all vertices and a hub's timeline can span many
    tasks.
    """
    interval = interval_literal(max_delay)
    events = (
        edges.filter("src <> dst AND time IS NOT NULL")
        .selectExpr(
            f"stack(3, src, dst, time, 0, dst, src, time, 1, dst, src, time + {interval}, -1)"
            " AS (id, other, time, change)"
        )
        .selectExpr("id", "explode(array(NULL, other)) AS other", "time", "change")
        .selectExpr("*", "change <> 0 AS after_reads")
    )
    timeline = number_rows(events, ["id", "other", "time", "after_reads"], "place")
    outgoing_events = add_running_totals(timeline, "place", {"open": "change"}).filter(
        "change = 0 AND open > 0"
    )
    return aggregate(
        outgoing_events,
        "id",
        relay_count="sum(IF(other IS NULL, open, 0))",
        return_count="sum(IF(other IS NULL, 0, open))",
    )
