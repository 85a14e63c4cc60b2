"""Community detection and community-aware balanced partitioning.

In each iteration, all vertices synchronously move to the neighbouring community with the highest
modularity gain (Barber and Clark, "Detecting network communities by propagating labels under
constraints", 2009). On convergence, the communities become the vertices of a coarser graph, as in
Blondel et al. (2008). This repeats until a whole level yields too little gain. Labels propagate
only along edges, so a community never spans two connected components.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame

from edgeloom.functions.values import hashed_fraction
from edgeloom.graph import Graph
from edgeloom.plans.combine import aggregate, prepare_for_skew_join
from edgeloom.plans.numbering import number_rows
from edgeloom.plans.routing import MessageRouter
from edgeloom.plans.scratch import LoopState, materialize

DEFAULT_MIN_GAIN = 0.01

# Break near-ties the same way for every vertex, otherwise neighbours would keep swapping labels.
_TIE_BREAKER = f"0.9 * {hashed_fraction('label')}"

# Filters for the allowed moves, cycled across iterations. Two halves of a community each strongly
# prefer the other's label, so they merge only if one half at a time is allowed to move.
_UNRESTRICTED_MOVE_FILTERS = ("true",)
_ONE_WAY_MOVE_FILTERS = ("label <= current", "label >= current")


def find_communities(graph: Graph, min_gain: float = DEFAULT_MIN_GAIN) -> DataFrame:
    """Return each vertex's ``id``, ``degree`` and ``community`` (the smallest member id).

    A level ends when two consecutive iterations together improve modularity by less than
    ``min_gain``. The algorithm stops when a whole level gains less than that.
    """
    with MessageRouter(_build_weighted_edges(graph)) as router:
        assignments = _cluster(router, min_gain)
    community_ids = prepare_for_skew_join(
        aggregate(assignments, "label", community="min(id)")
    )
    return assignments.join(community_ids, "label").selectExpr(
        "id", "volume AS degree", "community"
    )


def partition_evenly(
    graph: Graph, num_shards: int, min_gain: float = DEFAULT_MIN_GAIN
) -> DataFrame:
    """Return each vertex's ``id``, ``degree``, ``shard`` and ``remote`` (cross-shard degree).

    Vertices are sorted by community and split into equal ranges, so shard sizes differ by at most
    one and each shard boundary splits at most one community.
    """
    with MessageRouter(_build_weighted_edges(graph)) as router:
        numbered = number_rows(
            _cluster(router, min_gain), ["label", "first_label", "id"], "place"
        )
        shard_expr = f"int({num_shards} * place DIV {max(1, numbered.size)}) AS shard"
        vertex_shards = numbered.rows.selectExpr("id", shard_expr)
        messages = router.send(vertex_shards.toDF("id", "origin"), numbered.size)
        vertex_stats = aggregate(
            router.tally(messages, "origin", vertex_shards, links="sum(weight)"),
            "id",
            degree="sum(links)",
            shard="max(shard)",
            remote="sum(IF(origin = shard, 0, links))",
        )
        return materialize(vertex_stats)


def _build_weighted_edges(graph: Graph) -> DataFrame:
    return graph.with_loops(graph.neighbours()).selectExpr(
        "*", "bigint(src <> dst) AS weight"
    )


def _cluster(
    router: MessageRouter,
    min_gain: float,
    move_filters: Sequence[str] = _UNRESTRICTED_MOVE_FILTERS,
) -> DataFrame:
    """Cluster recursively; return ``id``, ``volume``, ``first_label`` and the final ``label``."""
    assignments, gain = _optimise_modularity(router, move_filters, min_gain)
    assignments = assignments.toDF("id", "first_label", "volume")
    # Unrestricted moves can cancel each other out, so only one-way moves can confirm convergence.
    if gain < min_gain and move_filters == _ONE_WAY_MOVE_FILTERS:
        return assignments.selectExpr("*", "first_label AS label")
    with MessageRouter(
        _aggregate_community_edges(router, assignments)
    ) as coarse_router:
        coarse_labels = _cluster(coarse_router, min_gain, _ONE_WAY_MOVE_FILTERS)
    return materialize(
        assignments.join(
            coarse_labels.selectExpr("id AS first_label", "label"), "first_label"
        )
    )


def _aggregate_community_edges(
    router: MessageRouter, assignments: DataFrame
) -> DataFrame:
    """Sum the edge ``weight`` for each pair of communities, including intra-community edges."""
    messages = router.send(assignments.selectExpr("id", "first_label AS origin"))
    weights = router.tally(
        messages,
        "origin",
        assignments.select("id", "first_label"),
        weight="sum(weight)",
    )
    community_edges = weights.selectExpr(
        "origin AS src", "first_label AS dst", "weight"
    )
    return aggregate(community_edges, ["src", "dst"], weight="sum(weight)")


def _optimise_modularity(
    router: MessageRouter, move_filters: Sequence[str], min_gain: float
) -> tuple[DataFrame, float]:
    """Return the best assignment found (id, label and weighted degree) and its modularity gain.

    Each iteration computes the modularity of its input assignment while choosing the next one.
    """
    volumes = aggregate(router.edges, "src", volume="sum(weight)")
    state = LoopState(
        volumes.selectExpr("src AS id", "src AS label", "volume", "src AS best")
    )
    graph_stats = state.advance(
        state.rows, size="count(*)", volume="greatest(sum(volume), 1)"
    )
    volume_share = f"volume / {graph_stats['volume']}"
    assignments = state.rows
    history = []
    for move_filter in cycle(move_filters):
        label_volumes = prepare_for_skew_join(
            aggregate(assignments, "label", total="sum(volume)")
        )
        candidates = router.tally(
            router.send(
                assignments.select("id", "label").join(label_volumes, "label"),
                graph_stats["size"],
            ),
            "label",
            assignments.withColumnRenamed("label", "current"),
            # The self-loop adds one vote for the current label, damping moves with negligible gain.
            votes="sum(IF(is_own, 1, weight))",
            links="sum(weight)",
            total="max(total)",
        ).selectExpr(
            "*",
            "total - IF(label = current, volume, 0) AS rest",
            f"IF(label = current, links - {volume_share} * total, NULL) AS surplus",
        )
        next_assignments = aggregate(
            candidates.filter(move_filter),
            ["id", "volume", "current", "best"],
            label=f"max_by(label, votes - {volume_share} * rest + {_TIE_BREAKER})",
            surplus="max(surplus)",
        )
        metrics = state.advance(
            next_assignments,
            modularity=f"coalesce(sum(surplus), 0) / {graph_stats['volume']}",
        )
        history.append(round(metrics["modularity"], 9))
        best_col = "current" if history[-1] == max(history) else "best"
        assignments = state.rows.selectExpr(
            "id", "label", "volume", f"{best_col} AS best"
        )
        if len(history) > 2 and max(history) - max(history[:-2]) < min_gain:
            return assignments.select("id", "best", "volume"), max(history) - history[0]
