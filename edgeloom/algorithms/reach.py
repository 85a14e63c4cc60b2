"""Multi-source reachability with a per-request hop limit."""

from __future__ import annotations

from pyspark.sql import DataFrame

from edgeloom.graph import Graph
from edgeloom.plans.combine import aggregate, union_all
from edgeloom.plans.numbering import number_rows
from edgeloom.plans.routing import MessageRouter
from edgeloom.plans.scratch import LoopState

_WORD_BITS = 64


def compute_bounded_reach(graph: Graph, requests: DataFrame) -> DataFrame:
    """Per ``request``, count vertices within ``max_hops`` of ``src`` and check if ``dst`` is reached.

    The source counts as reached, and a null or negative limit is treated as 0. The BFS is
    bit-parallel: each request is one bit, so 64 searches share every row and message. Searches
    with lower limits start later, so that all of them finish in the same iteration.
    """
    valid_requests = requests.join(graph.ids().toDF("src"), "src", "semi")
    searches = number_rows(
        valid_requests, ["max_hops", "request"], "slot"
    ).rows.selectExpr(
        "request",
        "src",
        "dst",
        "greatest(max_hops, 0) AS hops",
        f"slot DIV {_WORD_BITS} AS word",
        f"CAST(slot % {_WORD_BITS} AS INT) AS bit",
    )
    seeds = searches.selectExpr(
        "hops", "word", "src AS id", "shiftleft(1L, bit) AS offered"
    )
    state = LoopState(seeds.selectExpr("word", "id", "0L AS seen", "0L AS fresh"))
    with MessageRouter(graph.arcs()) as router:
        (hops_left,) = seeds.selectExpr("max(hops)").first()
        frontier_size = None
        while hops_left is not None:
            messages = router.send(
                state.rows.filter("fresh <> 0").drop("seen"), frontier_size
            )
            merge_inputs = [
                state.rows.drop("fresh"),
                messages.selectExpr("word", "dst AS id", "fresh AS offered"),
                seeds.filter(f"hops = {hops_left}").drop("hops"),
            ]
            merged = aggregate(
                union_all(merge_inputs).fillna(0, ["seen", "offered"]),
                ["word", "id"],
                seen="bit_or(seen) | bit_or(offered)",
                fresh="bit_or(offered) & ~bit_or(seen)",
            )
            frontier_size = state.advance(merged, fresh="count_if(fresh <> 0)")["fresh"]
            if frontier_size and hops_left:
                hops_left -= 1
            else:
                (hops_left,) = (
                    seeds.filter(f"hops < {hops_left}").selectExpr("max(hops)").first()
                )
    return _report_reach(requests, searches, state.rows)


def _report_reach(
    requests: DataFrame, searches: DataFrame, visited: DataFrame
) -> DataFrame:
    set_bits = (
        visited.groupBy("word", "seen")
        .count()
        .selectExpr("*", f"explode(sequence(0, {_WORD_BITS - 1})) AS bit")
        .filter("bit_get(seen, bit) = 1")
    )
    results = (
        searches.join(
            aggregate(set_bits, ["word", "bit"], reached="sum(count)"), ["word", "bit"]
        )
        .join(visited.selectExpr("word", "id AS dst", "seen"), ["word", "dst"], "left")
        .selectExpr("request", "reached", "bit_get(seen, bit) = 1 AS hit")
    )
    return requests.join(results, "request", "left").selectExpr(
        "request",
        "coalesce(reached, 0) AS reached_count",
        "hit IS TRUE AS target_reached",
    )
