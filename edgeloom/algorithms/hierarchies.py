"""Traverse parent-child hierarchies of any depth using pointer jumping (path doubling)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from edgeloom.operators.derived import coarsen
from edgeloom.plans.combine import (
    aggregate,
    left_join_spreading_nulls,
    prepare_for_skew_join,
    union_all,
)
from edgeloom.plans.scratch import LoopState


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return ``status``, ``root``, ``depth`` and ``tree_size`` for each ``(id, parent)`` row.

    The status is ``rooted`` if the root has no parent, ``orphaned`` if its parent is unknown, and
    ``cycle`` if no root is reachable, in which case the other three columns are null.
    """
    known_parents = nodes.selectExpr("id AS parent", "true AS known")
    pointers = left_join_spreading_nulls(nodes, known_parents, "parent").selectExpr(
        "id",
        "IF(known, parent, id) AS root",
        "IF(known, 1L, 0L) AS depth",
        "CASE WHEN parent IS NULL THEN 'rooted' WHEN known IS NULL THEN 'orphaned' END AS status",
    )
    state, num_unresolved = LoopState(pointers), None
    while True:
        prev_unresolved = num_unresolved
        num_unresolved = state.advance(pointers, open="count_if(status IS NULL)")[
            "open"
        ]
        # If an iteration resolves no nodes, all remaining nodes are on a cycle or lead into one.
        if num_unresolved in (0, prev_unresolved):
            break
        next_pointers = state.rows.toDF("root", "further", "extra", "outcome")
        jumped = state.rows.filter("status IS NULL").join(next_pointers, "root")
        pointers = state.rows.filter("status IS NOT NULL").union(
            jumped.selectExpr("id", "further", "depth + extra", "outcome")
        )
    resolved = state.rows.filter("status IS NOT NULL")
    with_tree_size = resolved.join(
        prepare_for_skew_join(aggregate(resolved, "root", tree_size="count(*)")), "root"
    )
    return union_all(
        [
            with_tree_size.selectExpr(
                "id", "status", "root", "int(depth) AS depth", "tree_size"
            ),
            state.rows.filter("status IS NULL").selectExpr("id", "'cycle' AS status"),
        ]
    )


def find_ancestors(nodes: DataFrame) -> DataFrame:
    """Return distinct ``(id, ancestor)`` pairs, including self-pairs. Stop at unknown parents."""
    parents = nodes.join(nodes.selectExpr("id AS parent"), "parent", "semi")
    closure = union_all(
        [
            nodes.selectExpr("id", "id AS ancestor", "0L AS steps"),
            parents.selectExpr("id", "parent AS ancestor", "1L AS steps"),
        ]
    )
    state, stride = LoopState(closure), 1
    while True:
        min_distances = aggregate(closure, ["id", "ancestor"], steps="min(steps)")
        if not state.advance(min_distances, farthest=f"count_if(steps = {stride})")[
            "farthest"
        ]:
            return state.rows.select("id", "ancestor")
        frontier = state.rows.filter(f"steps = {stride}").selectExpr(
            "id", "ancestor AS landing"
        )
        extended = frontier.join(
            state.rows.toDF("landing", "ancestor", "steps"), "landing"
        )
        closure = state.rows.union(
            extended.selectExpr("id", "ancestor", f"steps + {stride}")
        )
        stride *= 2


def roll_up(nodes: DataFrame, members: DataFrame, edges: DataFrame) -> DataFrame:
    """Aggregate counts for each hierarchy node ``id`` over itself and all its descendants.

    ``members`` maps each graph vertex ``id`` to a hierarchy node, ``group``. The result counts the
    nodes ``covered``, their ``members``, the ``inner_edges`` between those members and the
    ``leaving_edges``, including edges to vertices with a null or unknown group. Edges are
    pre-aggregated by group pair before being joined to ancestors.
    """
    ancestors = find_ancestors(nodes)
    member_counts = aggregate(members, "group", members="count(*)").toDF(
        "id", "members"
    )
    edge_counts = (
        coarsen(edges, members, {"edges": "count(*)"})
        .join(ancestors.toDF("src_group", "ancestor"), "src_group")
        .join(
            ancestors.selectExpr("id AS dst_group", "ancestor", "true AS inside"),
            ["dst_group", "ancestor"],
            "left",
        )
        .select("ancestor", "edges", "inside")
    )
    return aggregate(
        union_all([ancestors.join(member_counts, "id", "left"), edge_counts]),
        "ancestor",
        covered="count(id)",
        members="coalesce(sum(members), 0)",
        inner_edges="coalesce(sum(IF(inside, edges, 0)), 0)",
        leaving_edges="coalesce(sum(IF(inside, 0, edges)), 0)",
    ).withColumnRenamed("ancestor", "id")
