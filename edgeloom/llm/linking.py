"""Cluster sets into connected components by Jaccard similarity, using only DataFrame operations.

Prefix filtering sorts items globally by ascending frequency. Two similar sets must then share an
item in their prefixes, so only sets in the same posting list can be linked (Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008).

Posting lists can be very large, so candidate pairs are generated incrementally. In each round, a
few pivots per list are compared with the members of other components and then removed from the
list. A list is dropped once its remaining members all belong to one component. A cluster of
near-duplicates therefore costs a few comparisons per member. The components are exact, because a
pair is skipped only if it is already connected.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.algorithms.components import find_min_id_components
from edgeloom.llm.columns import uniform_draw
from edgeloom.plans.combine import aggregate, prepare_for_skew_join
from edgeloom.plans.parallel import get_shuffle_partitions
from edgeloom.plans.scratch import LoopState, materialize, materialize_with_metrics

# The budget of candidate pairs per posting list member grows by this factor each round.
_ROUND_GROWTH_FACTOR = 32
_MEMBERS_PER_TILE = 128


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity, stored as a fraction for exact integer comparisons."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> JaccardThreshold:
        """Create a threshold from a decimal such as 0.8."""
        if not 0 < similarity <= 1:
            raise ValueError(
                f"a similarity lies above 0 and at most at 1, unlike {similarity}"
            )
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def reached(self, part: str, total: str) -> str:
        """Return a SQL predicate testing whether ``part / total`` is at least the threshold."""
        return f"{self.denominator}L * ({part}) >= {self.numerator}L * ({total})"

    def links(self, overlap: str) -> str:
        """Return a SQL predicate testing whether sets ``a`` and ``b`` match, given their overlap."""
        return self.reached(overlap, f"a.size + b.size - ({overlap})")


def group_equal_sets(sets: DataFrame) -> DataFrame:
    """Add a ``component`` column holding the smallest id among identical sets.

    Expects ``id``, ``size`` and ``digest`` columns. Each empty set forms its own component.
    """
    non_empty = sets.filter("size > 0")
    components = prepare_for_skew_join(
        aggregate(non_empty, "digest", component="min(id)")
    )
    singletons = sets.filter("size = 0").withColumn("component", F.col("id"))
    return non_empty.join(components, "digest").unionByName(singletons)


def sort_items_by_frequency(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return each set's ``size`` and its ``shared`` items, sorted by ascending frequency.

    Expects ``id`` and ``items`` columns. Each shared item is a struct of ``frequency`` and ``item``.
    Items unique to one set would sort first and are omitted. Sets with too many unique items to
    reach the threshold are dropped.
    """
    postings = sets.selectExpr("id", "size(items) AS size", "explode(items) AS item")
    counts = aggregate(postings, "item", frequency="count(*)").filter("frequency > 1")
    with_frequency = postings.join(prepare_for_skew_join(counts), "item")
    shared_expr = "sort_array(collect_list(struct(frequency, item)))"
    sorted_sets = aggregate(with_frequency, ["id", "size"], shared=shared_expr)
    return sorted_sets.filter(threshold.reached("size(shared)", "size"))


def build_prefix_postings(
    sorted_sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return one posting for each item (``key``) in a set's prefix.

    The prefix holds every item that could be the first one shared with a similar set. ``rest``
    counts the set's items from that position onward, which is an upper bound on the overlap.
    """
    exploded = sorted_sets.selectExpr(
        "id",
        "size",
        "size(shared) AS count",
        "posexplode(shared.item) AS (position, key)",
    )
    postings = exploded.selectExpr("key", "id", "size", "count - position AS rest")
    return postings.filter(threshold.reached("rest", "size"))


def merge_similar_components(
    members: DataFrame,
    postings: DataFrame,
    compute_overlaps: Callable[[DataFrame], DataFrame],
    threshold: JaccardThreshold,
) -> DataFrame:
    """Relabel each member's ``component`` (a set id) with the smallest id connected to that set.

    ``compute_overlaps`` takes candidate pairs of structs ``a`` and ``b``, each with an ``id``, and
    adds their exact intersection size as ``overlap``.
    """
    remaining = postings.withColumn("component", F.col("id"))
    state, pair_budget = LoopState(remaining), 1
    while True:
        round_metrics = state.advance(
            _choose_pivots(remaining, pair_budget),
            open="count(*)",
            waiting="count_if(NOT is_pivot)",
        )
        if not round_metrics["open"]:
            return members
        matches = compute_overlaps(
            _generate_candidate_pairs(state.rows, threshold)
        ).filter(threshold.links("overlap"))
        component_pairs = matches.selectExpr("a.component AS src", "b.component AS dst")
        edges, edge_metrics = materialize_with_metrics(
            component_pairs, links="count(*)"
        )
        remaining = state.rows.filter("NOT is_pivot").select(remaining.columns)
        if edge_metrics["links"]:
            mapping = materialize(find_min_id_components(edges)).toDF(
                "component", "merged"
            )
            members = _relabel_components(members, mapping)
            remaining = _relabel_components(remaining, mapping)
        if not round_metrics["waiting"]:
            return members
        pair_budget *= _ROUND_GROWTH_FACTOR


def _choose_pivots(postings: DataFrame, pair_budget: int) -> DataFrame:
    """Keep the posting lists that span multiple components and flag their pivots.

    Pivots are sampled to yield about ``pair_budget`` pairs per member. The member with the key
    earliest in its sorted items is the most central, so it is always a pivot.
    """
    best_expr = "max(struct(rest / size, id))"
    component_stats = aggregate(
        postings, ["key", "component"], count="count(*)", best=best_expr
    )
    list_stats = aggregate(
        component_stats,
        "key",
        largest="max(struct(count, component)).component",
        inside="max(count)",
        outside="sum(count) - max(count)",
        central="max(best).id",
    )
    is_sampled = (
        uniform_draw(F.lit(pair_budget), F.col("id")) * F.col("outside") < pair_budget
    )
    active_postings = postings.join(
        prepare_for_skew_join(list_stats.filter("outside > 0")), "key"
    )
    return active_postings.withColumn("is_pivot", F.expr("id = central") | is_sampled)


def _generate_candidate_pairs(
    postings: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Pair pivots with members of other components, pruning by the upper bound on their overlap.

    Each posting list is salted into tiles to spread it across tasks. Its largest component uses
    non-negative tiles and the others use negative ones, so the largest is never joined to itself.
    """
    tiled = postings.selectExpr(
        "key",
        "struct(id, size, component) AS member",
        "xxhash64(id) AS lot",
        "rest",
        "is_pivot",
        "component = largest AS is_inside",
        f"ceil(inside / {_MEMBERS_PER_TILE}) AS upper",
        f"ceil(outside / {_MEMBERS_PER_TILE}) AS lower",
    )
    pivot_tiles_expr = "explode(sequence(-lower, IF(is_inside, 0, upper) - 1)) AS tile"
    pivots = tiled.filter("is_pivot").selectExpr(
        "key", pivot_tiles_expr, "member AS a", "rest AS a_rest"
    )
    member_tile_expr = "IF(is_inside, pmod(lot, upper), -1 - pmod(lot, lower)) AS tile"
    members = tiled.selectExpr(
        "key", member_tile_expr, "member AS b", "rest AS b_rest", "is_pivot"
    )
    num_partitions = get_shuffle_partitions(postings.sparkSession)
    pivots, members = (
        side.repartition(num_partitions, "key", "tile") for side in (pivots, members)
    )
    return (
        pivots.join(members, ["key", "tile"])
        .filter("a.component <> b.component AND (a.id < b.id OR NOT is_pivot)")
        .filter(threshold.links("least(a_rest, b_rest)"))
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel_components(df: DataFrame, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping, "component", "left")
    return joined.withColumn("component", F.coalesce("merged", "component")).select(
        df.columns
    )
