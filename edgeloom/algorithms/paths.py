"""Batched shortest paths between vertex pairs. All requests advance one hop per iteration.

The search is bidirectional. A vertex's ``ahead`` label is its cost from the source, and its
``behind`` label is its cost to the target. A label is propagated only while it is less than half
the best total cost found so far, so most of the graph is never visited.

Each request is a row of ``request``, ``src`` and ``dst``. Paths are ranked by total ``weight``, then
by hop count. Without a weight column, every edge costs 1; edges with a null or negative weight are
ignored. Results are null when no path exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from edgeloom.functions.names import quoted
from edgeloom.graph import Graph, symmetrise_with_direction
from edgeloom.operators.adjacency import weight_sql
from edgeloom.plans.combine import aggregate, prepare_for_skew_join, union_all
from edgeloom.plans.routing import MessageRouter
from edgeloom.plans.scratch import (
    STEPS_PER_WRITE,
    LoopState,
    materialize,
    materialize_with_metrics,
)

# Maps each search direction to the SQL predicate that selects its rows.
_DIRECTION_FILTERS = {"ahead": "forward", "behind": "NOT forward"}


def find_shortest_path_costs(
    graph: Graph, requests: DataFrame, weight: str | None = None
) -> DataFrame:
    """Return the ``cost`` and ``hops`` of a shortest path for each ``request``."""
    meeting_vertices = _find_best_meeting_vertices(
        _run_bidirectional_search(graph, requests, weight)
    )
    return requests.select("request").join(
        meeting_vertices.drop("id", "longer_half"), "request", "left"
    )


def find_shortest_paths(
    graph: Graph, requests: DataFrame, weight: str | None = None
) -> DataFrame:
    """Return the ``cost``, ``hops`` and vertices of a shortest ``path`` for each ``request``."""
    labels = _run_bidirectional_search(graph, requests, weight)
    meeting_vertices, metrics = materialize_with_metrics(
        _find_best_meeting_vertices(labels), steps="coalesce(max(longer_half), 0)"
    )
    predecessors = labels.select("request", "id", "ahead_via", "behind_via")
    half_paths = meeting_vertices.selectExpr(
        "request",
        "id",
        "array_repeat(id, 0) AS trail",
        "explode(array(true, false)) AS forward",
    )
    for step in range(1, metrics["steps"] + 1):
        via_expr = "IF(forward, ahead_via, behind_via)"
        trail_expr = (
            f"IF({via_expr} = id, trail, array_append(trail, {via_expr})) AS trail"
        )
        half_paths = half_paths.join(predecessors, ["request", "id"])
        half_paths = half_paths.selectExpr(
            "request", "forward", trail_expr, f"{via_expr} AS id"
        )
        if step % STEPS_PER_WRITE == 0:
            half_paths = materialize(half_paths)
    agg_exprs = {
        direction: f"max(IF({predicate}, trail, NULL))"
        for direction, predicate in _DIRECTION_FILTERS.items()
    }
    paths = meeting_vertices.join(
        aggregate(half_paths, "request", **agg_exprs), "request"
    ).selectExpr(
        "request", "cost", "hops", "concat(reverse(ahead), array(id), behind) AS path"
    )
    return requests.select("request").join(paths, "request", "left")


def _run_bidirectional_search(
    graph: Graph, requests: DataFrame, weight: str | None
) -> DataFrame:
    """Return the final labels: cost, ``hops`` and predecessor (``via``) for each direction."""
    if weight is None:
        edge_costs = graph.arcs().selectExpr("*", "1L AS cost")
    else:
        valid_edges = graph.edges.filter(
            f"src <> dst AND nanvl({quoted(weight)}, -1) >= 0"
        )
        edge_costs = aggregate(
            valid_edges, ["src", "dst"], cost=f"min({weight_sql(valid_edges, weight)})"
        )
    cost_type = edge_costs.schema["cost"].dataType.simpleString()
    labels = _initialise_labels(graph, requests, cost_type)
    state = LoopState(labels)
    updated_count_expr = "count_if(ahead_fresh) + count_if(behind_fresh)"
    with MessageRouter(
        symmetrise_with_direction(edge_costs), match=["forward"]
    ) as router:
        (min_edge_cost,) = (
            router.edges.selectExpr("coalesce(min(cost), 0)").first()
            if weight
            else (1,)
        )
        while num_updated := state.advance(labels, fresh=updated_count_expr)["fresh"]:
            labels = _relax(
                router, state.rows, num_updated, f"{cost_type}('{min_edge_cost}')"
            )
    return state.rows


def _initialise_labels(graph: Graph, requests: DataFrame, cost_type: str) -> DataFrame:
    endpoints = requests.selectExpr(
        "request", "stack(2, src, true, dst, false) AS (id, forward)"
    )
    agg_exprs = {}
    for direction, predicate in _DIRECTION_FILTERS.items():
        agg_exprs |= {
            direction: f"min(IF({predicate}, {cost_type}(0), NULL))",
            f"{direction}_hops": "0",
            f"{direction}_via": "min(id)",
            f"{direction}_fresh": f"bool_or({predicate})",
        }
    return aggregate(
        endpoints.join(graph.ids(), "id", "semi"), ["request", "id"], **agg_exprs
    )


def _relax(
    router: MessageRouter, labels: DataFrame, num_updated: int, min_edge_cost: str
) -> DataFrame:
    """Propagate updated labels by one hop and prune labels that can no longer affect the result."""
    progress = aggregate(
        labels,
        "request",
        best="min(ahead + behind)",
        sides="int(bool_or(ahead_fresh)) + int(bool_or(behind_fresh))",
    )
    # If either frontier is exhausted before the two searches meet, no path exists.
    retained_labels = labels.join(prepare_for_skew_join(progress), "request").filter(
        f"IF(best IS NULL, sides = 2, 2 * least(ahead, behind) - {min_edge_cost} <= best)"
    )
    frontier = retained_labels.selectExpr(
        "request",
        "id",
        "best",
        "stack(2, true, ahead, ahead_hops, ahead_fresh, false, behind, behind_hops, behind_fresh)"
        " AS (forward, so_far, hops, fresh)",
    ).filter(f"fresh AND (best IS NULL OR 2 * so_far + {min_edge_cost} <= best)")
    candidates = (
        router.send(frontier, num_updated)
        .filter("best IS NULL OR so_far + cost <= best")
        .selectExpr(
            "request", "dst AS id", "forward", "so_far + cost AS offer", "hops", "src"
        )
    )
    return _keep_min_cost_labels(union_all([retained_labels, candidates]))


def _keep_min_cost_labels(labels_and_candidates: DataFrame) -> DataFrame:
    """Keep the lowest-cost label for each request, vertex and direction.

    All candidates in an iteration have the same hop count, so keeping the existing label on a tie
    minimises hops.
    """
    agg_exprs = {"hops": "max(hops) + 1"}
    select_exprs = []
    for direction, predicate in _DIRECTION_FILTERS.items():
        candidate_cost = f"IF({predicate}, offer, NULL)"
        agg_exprs |= {
            name: f"min({name})"
            for name in (direction, f"{direction}_hops", f"{direction}_via")
        }
        agg_exprs |= {
            f"{direction}_offer": f"min({candidate_cost})",
            f"{direction}_from": f"min_by(src, {candidate_cost})",
        }
        is_improved = (
            f"coalesce({direction}_offer < {direction}, {direction}_offer IS NOT NULL)"
        )
        select_exprs += [
            f"least({direction}_offer, {direction}) AS {direction}",
            f"IF({is_improved}, hops, {direction}_hops) AS {direction}_hops",
            f"IF({is_improved}, {direction}_from, {direction}_via) AS {direction}_via",
            f"{is_improved} AS {direction}_fresh",
        ]
    merged = aggregate(labels_and_candidates, ["request", "id"], **agg_exprs)
    return merged.selectExpr("request", "id", *select_exprs)


def _find_best_meeting_vertices(labels: DataFrame) -> DataFrame:
    """For each request with a path, find the ``id`` where both searches meet on a shortest one."""
    meeting_vertices = labels.filter("ahead + behind IS NOT NULL").selectExpr(
        "request",
        "id",
        "ahead + behind AS cost",
        "ahead_hops + behind_hops AS hops",
        "greatest(ahead_hops, behind_hops) AS longer_half",
    )
    best = aggregate(
        meeting_vertices, "request", best="min(struct(cost, hops, longer_half, id))"
    )
    return best.select("request", "best.*")
