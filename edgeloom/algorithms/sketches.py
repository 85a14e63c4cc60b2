"""Neighbourhood size estimation with HyperLogLog sketches.

A vertex's sketch approximates its reachable set, and merging its neighbours' sketches extends that
set by one hop (Boldi et al., "HyperANF", 2011). A sketch uses at most ``2 ** precision`` bytes
regardless of cardinality, and has a standard error of ``1.04 / sqrt(2 ** precision)``.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame

from edgeloom.graph import Graph
from edgeloom.plans.combine import aggregate
from edgeloom.plans.regions import Regions, cut_into_regions
from edgeloom.plans.routing import MessageRouter
from edgeloom.plans.scratch import materialize
from edgeloom.session import defaults_within
from edgeloom.sources.frames import create_small_df

# Total sketch bytes sent over a region's edges per hop. Its task holds only part of this at a time.
_SKETCH_BYTES_PER_REGION = 448 * 2**20

# By default, a task with more than 128 grouping keys falls back to sorting its incoming sketches.
_HASH_AGGREGATE_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "131072"
}


def estimate_two_hop_reach(graph: Graph, precision: int = 11) -> DataFrame:
    """Return each ``id``, its exact ``degree`` and estimated ``reach`` within two undirected hops."""
    with MessageRouter(graph.with_loops(graph.neighbours())) as router:
        merged = router.gather(
            _build_in_neighbour_sketches(router.edges, precision),
            degree="count(*) - 1",
            reach="greatest(hll_sketch_estimate(hll_union_agg(sketch)), count(*)) - 1",
        )
        return materialize(merged)


def estimate_hop_plot(graph: Graph, max_hops: int, precision: int = 9) -> DataFrame:
    """Estimate ``pair_count``, the number of ordered pairs reachable within each number of ``hops``.

    A sketch is shuffled once per region that reads it, and only changed sketches are resent.
    """
    reversed_edges = graph.with_loops(
        graph.arcs().selectExpr("dst AS src", "src AS dst")
    ).dropna()
    merge_exprs = {"sketch": "hll_union_agg(sketch)", "before": "max(before)"}
    with (
        cut_into_regions(
            reversed_edges, _SKETCH_BYTES_PER_REGION >> precision
        ) as regions,
        defaults_within(graph.spark, _HASH_AGGREGATE_SETTINGS),
    ):
        one_hop_sketches = regions.receive(
            regions.edges, sketch=_src_sketch_expr(precision)
        )
        received, state = one_hop_sketches.selectExpr("*", "1L AS before"), None
        pair_count, pair_counts = graph.ids().distinct().count(), []
        for hops in range(1, max_hops + 1):
            sketches = regions.complete(received, **merge_exprs).selectExpr(
                "* EXCEPT (before)", "hll_sketch_estimate(sketch) - before AS gain"
            )
            if hops < max_hops:
                previous_state, state = state, regions.publish(sketches, "gain <> 0")
                if previous_state:
                    previous_state.discard()
                received = regions.receive(
                    _propagate_changed_sketches(regions, state.rows), **merge_exprs
                )
                sketches = state.rows.filter("region = home")
            pair_count += sketches.selectExpr("coalesce(sum(gain), 0)").first()[0]
            pair_counts.append(pair_count)
    monotonic_counts = enumerate(accumulate(pair_counts, max), start=1)
    return create_small_df(graph.spark, monotonic_counts, "hops int, pair_count bigint")


def _propagate_changed_sketches(regions: Regions, sketches: DataFrame) -> DataFrame:
    """Send changed sketches. Self-loops always carry the sketch and its estimate as ``before``."""
    messages = regions.send(sketches).filter("src = dst OR gain <> 0")
    return messages.selectExpr(
        "*", "IF(src = dst, hll_sketch_estimate(sketch), NULL) AS before"
    )


def _build_in_neighbour_sketches(edges: DataFrame, precision: int) -> DataFrame:
    """Build a ``sketch`` of the in-neighbours of each ``id``."""
    return aggregate(edges, "dst", sketch=_src_sketch_expr(precision)).toDF(
        "id", "sketch"
    )


def _src_sketch_expr(precision: int) -> str:
    return f"hll_sketch_agg(xxhash64(src), {precision})"
