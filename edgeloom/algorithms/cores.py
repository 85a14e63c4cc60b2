"""K-core decomposition: compute the core number of each vertex.

A vertex's estimate is the largest k for which k of its neighbours have an estimate of at least k.
Estimates start at the degree and decrease to the core number (Montresor et al., "Distributed k-core
decomposition", 2013). Each vertex tracks its ``support``: for every k up to its estimate, the number
of neighbours with an estimate of at least k. Only estimates that decreased then need to be resent.
No estimate exceeds ``sqrt(2m)`` for ``m`` neighbour pairs, which bounds every array, even for hubs.

Each iteration writes only the vertices whose support changed. A decrease can only affect estimates
between its old and new values, so vertices outside all such ranges have converged. In long runs,
these vertices and their incoming edges are pruned. The remaining edges store their destination's
estimate as a ``bound``, which is used to filter out updates for higher levels.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from edgeloom.graph import Graph
from edgeloom.plans.combine import aggregate, fits_broadcast, union_all
from edgeloom.plans.routing import MessageRouter
from edgeloom.plans.scratch import (
    DeltaLog,
    LoopState,
    materialize,
    materialize_with_metrics,
)

# Subtract the neighbours now below k from its support, then drop any k with insufficient support.
_RECOUNTED = """
    filter(
        transform(support, (held, i) ->
            aggregate(news, held, (rest, entry) -> rest - IF(entry.level <= i, entry.votes, 0))),
        (held, i) -> held > i)"""

# Compact the delta log once appended rows reach both this multiple of its size and the minimum.
_MAX_GROWTH = 1.5
_MIN_ADDED_ROWS = 10_000


class _CoreUpdates(NamedTuple):
    """Estimates that decreased from ``before`` to ``core``, all between ``bottom`` and ``top``.

    ``stored`` is the number of rows the iteration appended to the delta log.
    """

    rows: DataFrame
    size: int
    top: int | None
    bottom: int | None
    stored: int


def core_numbers(graph: Graph) -> DataFrame:
    """Return each ``id`` with its ``core`` number: the largest k whose k-core contains it."""
    delta_log = DeltaLog(graph.spark)
    settled = [graph.ids()]
    with MessageRouter(
        graph.neighbours().selectExpr("*", "int(NULL) AS bound")
    ) as router:
        updates = _propagate_updates(
            router, delta_log, _compute_initial_updates(router, delta_log)
        )
        edges = _prune_settled_vertices(router, delta_log, updates, settled)
    while updates.size:
        with MessageRouter(edges) as router:
            updates = _propagate_updates(router, delta_log, updates)
            edges = _prune_settled_vertices(router, delta_log, updates, settled)
    estimates = union_all([*settled, delta_log.rows.select("id", "core")])
    return aggregate(estimates, "id", core="coalesce(min(core), 0)")


def _compute_initial_updates(
    router: MessageRouter, delta_log: DeltaLog
) -> _CoreUpdates:
    degrees, metrics = materialize_with_metrics(
        aggregate(router.edges, "src", degree="count(*)").toDF("id", "degree"),
        size="count(*)",
    )
    estimates = degrees.selectExpr(
        "*", f"int(least(degree, {_compute_core_upper_bound(degrees)})) AS core"
    )
    messages = router.send(estimates, metrics["size"])
    votes = messages.selectExpr("dst AS id", "core AS level", "1L AS votes")
    state = estimates.selectExpr(
        "id", "0 AS version", "array_repeat(degree, core) AS support"
    )
    return _store(delta_log, _recount(state, _sum_votes_by_level(votes)))


def _propagate_updates(
    router: MessageRouter, delta_log: DeltaLog, updates: _CoreUpdates
) -> _CoreUpdates:
    """Send decreased estimates to neighbours until convergence or the log needs compaction."""
    row_budget = max(_MAX_GROWTH * delta_log.rows.count(), _MIN_ADDED_ROWS)
    while updates.size and row_budget > 0 and not delta_log.is_fragmented:
        votes = router.send(updates.rows, updates.size).selectExpr(
            "dst AS id", "bound", "stack(2, before, -1L, core, 1L) AS (level, votes)"
        )
        vote_deltas = LoopState(
            _sum_votes_by_level(votes.filter("bound IS NULL OR level < bound"))
        )
        num_deltas = vote_deltas.advance(vote_deltas.rows, size="count(*)")["size"]
        state = delta_log.rows.filter(f"core <= {updates.top}")
        affected_ids = vote_deltas.rows.select("id")
        affected_ids = (
            affected_ids.hint("broadcast")
            if fits_broadcast(affected_ids, num_deltas)
            else affected_ids.distinct()
        )
        updates = _store(
            delta_log,
            _recount(state.join(affected_ids, "id", "semi"), vote_deltas.rows),
        )
        row_budget -= updates.stored
        vote_deltas.discard()
    return updates._replace(rows=materialize(updates.rows)) if updates.size else updates


def _prune_settled_vertices(
    router: MessageRouter,
    delta_log: DeltaLog,
    updates: _CoreUpdates,
    settled: list[DataFrame],
) -> DataFrame | None:
    """Move converged vertices to ``settled`` and return the edges into the active vertices."""
    if not updates.size:
        return None
    latest = aggregate(delta_log.rows, "id", row="max_by(struct(*), version)").select(
        "row.*"
    )
    active_filter = f"core > {updates.bottom} AND core <= {updates.top}"
    settled.append(
        materialize(latest.filter(f"NOT ({active_filter})").select("id", "core"))
    )
    delta_log.replace(latest.filter(active_filter))
    bounds = delta_log.rows.selectExpr("id AS dst", "core AS bound").hint(
        "shuffle_hash"
    )
    return materialize(router.edges.drop("bound").join(bounds, "dst"))


def _store(delta_log: DeltaLog, changed_rows: DataFrame) -> _CoreUpdates:
    rows, metrics = delta_log.append(
        changed_rows,
        size="count_if(core < before)",
        top="max(IF(core < before, before, NULL))",
        bottom="min(IF(core < before, core, NULL))",
        stored="count(*)",
    )
    return _CoreUpdates(
        rows.filter("core < before").select("id", "before", "core"), **metrics
    )


def _compute_core_upper_bound(degrees: DataFrame) -> int:
    """Return the largest k such that k vertices have degree >= k, which bounds all core numbers.

    This collects one row per distinct degree, of which there are at most ``2 * sqrt(m)``.
    """
    histogram = aggregate(degrees, "degree", vertices="count(*)").collect()
    upper_bound = cumulative_count = 0
    for degree, num_vertices in sorted(histogram, reverse=True):
        cumulative_count += num_vertices
        upper_bound = max(upper_bound, min(degree, cumulative_count))
    return upper_bound


def _sum_votes_by_level(votes: DataFrame) -> DataFrame:
    return aggregate(votes, ["id", "level"], votes="sum(votes)").filter("votes <> 0")


def _recount(state: DataFrame, per_level: DataFrame) -> DataFrame:
    """Apply per-level vote deltas and return new versions of the vertices whose support changed."""
    merged = aggregate(
        union_all([per_level, state]).repartition("id"),
        "id",
        version="max(version) + 1",
        support="max_by(support, version)",
        news="collect_list(IF(votes <> 0, struct(level, votes), NULL))",
    )
    return (
        merged.filter("version = 1 OR array_min(news.level) < array_size(support)")
        .selectExpr(
            "id", "version", "size(support) AS before", f"{_RECOUNTED} AS support"
        )
        .selectExpr("*", "size(support) AS core")
    )
