"""Exact top-k link suggestions among unlinked vertices two hops away, regardless of hub size.

Paths through non-hub vertices are enumerated. A hub is the intermediate vertex of more two-hop
paths than the graph has edges, so there are at most ``sqrt(m)`` hubs. Paths through hubs are never
enumerated. Instead, vertices with edges to the same hubs form a source group (``audience``),
vertices with edges from the same hubs form a target group (``roster``), and the hub score is
computed once per pair of groups. A vertex with out-degree ``d`` needs only the top ``k + d + 1`` by
hub score: at least ``k`` of them are valid candidates, and they outrank any lower-ranked vertex
that no non-hub path reaches.

Paths that share a first edge are shuffled as one array of endpoints and exploded only in the task
that aggregates them. They carry their source and target group IDs, so they are shuffled once and
no per-vertex table has to be broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import symmetrise_with_direction
from edgeloom.plans.combine import (
    aggregate,
    fits_broadcast,
    prepare_for_skew_join,
    top_per_group,
    union_all,
)
from edgeloom.plans.numbering import expand_ranges, rank_within_groups
from edgeloom.plans.parallel import choose_task_count, run_concurrently
from edgeloom.plans.scratch import materialize, materialize_with_metrics
from edgeloom.plans.tiles import salted_join

# Above this out-degree, a vertex's adjacency list and ranking are split into salt buckets (lanes).
_CONTACTS_PER_LANE = 1024
# A task holds two copies of its paths: one for aggregation and one for sorting.
_COPIES_HELD = 2


def rank_two_hop_candidates(
    arcs: DataFrame,
    k: int,
    votes: DataFrame | None = None,
    hub_paths: int | None = None,
) -> DataFrame:
    """Return each vertex's top ``k`` candidates as ``id``, ``position``, ``candidate``, ``score``.

    ``arcs`` must be distinct ``(src, dst)`` pairs without self-loops. Each path adds 1 to the score
    or, if ``votes`` is given, the weight of its intermediate vertex. ``votes`` must have one
    positive integer ``vote`` per ``id``. Ties are broken by ascending candidate ID.
    """
    arcs, arc_metrics = materialize_with_metrics(arcs, size="count(*)")
    hub_threshold = arc_metrics["size"] if hub_paths is None else hub_paths
    degrees = aggregate(
        symmetrise_with_direction(arcs),
        "src",
        leaving="count_if(forward)",
        entering="count_if(NOT forward)",
    ).withColumnRenamed("src", "via")
    if votes is None:
        degrees = degrees.selectExpr("*", "1L AS vote")
    else:
        degrees = degrees.join(votes.selectExpr("id AS via", "vote"), "via", "left")
    vertex_stats, path_metrics = materialize_with_metrics(
        degrees.selectExpr(
            "*",
            "IF(vote > 0, double(leaving) * entering, NULL) AS paths",
            f"ceil(leaving / {_CONTACTS_PER_LANE}) AS lanes",
        ),
        hubs=f"count_if(paths > {hub_threshold})",
        paths=f"coalesce(sum(IF(paths <= {hub_threshold}, paths, 0)), 0)",
    )
    quotas = vertex_stats.selectExpr(
        "via AS id", f"leaving + {k + 1} AS needed", "lanes"
    )
    skewed_vertices = materialize(quotas.filter("lanes > 1").drop("needed"))
    first_hops = arcs.toDF("id", "via")
    second_hops = arcs.toDF("via", "candidate")
    key_sizes = vertex_stats.selectExpr(
        "*",
        f"IF(paths <= {hub_threshold}, paths, 0) AS matches",
        "leaving + entering AS rows",
    )
    if path_metrics["hubs"]:
        hubs = materialize(
            vertex_stats.filter(f"paths > {hub_threshold}").select("via", "vote")
        )
        members, targets = run_concurrently(
            arcs.sparkSession,
            lambda: materialize(
                _group_by_hub_set(first_hops, hubs, "id", "audience").join(quotas, "id")
            ),
            lambda: materialize(
                _group_by_hub_set(second_hops, hubs, "candidate", "roster")
            ),
        )
        intermediates = key_sizes.join(
            members.selectExpr("id AS via", "audience").hint("merge"), "via", "left"
        )
        ends = second_hops.join(
            targets.select("candidate", "roster").hint("merge"), "candidate", "left"
        )
        contributions = [_select_top_hub_candidates(members, targets)]
    else:
        intermediates = key_sizes.selectExpr("*", "bigint(NULL) AS audience")
        ends = second_hops.selectExpr("*", "bigint(NULL) AS roster")
        contributions = []
    adjacency = materialize(
        _build_candidate_lists(intermediates, ends, skewed_vertices)
    )
    contributions.append(
        adjacency.selectExpr("via AS id", "lanes", "candidates", "true AS linked")
    )
    contributions.append(
        _expand_non_hub_paths(adjacency, key_sizes, path_metrics["paths"])
    )
    scores = _score_candidates(
        union_all(contributions), int(path_metrics["paths"]) + arc_metrics["size"]
    )
    if path_metrics["hubs"]:
        scores = _add_hub_votes(scores, members, targets)
    top_candidates = top_per_group(
        scores.select("id", "candidate", "score"),
        "id",
        [F.desc("score"), "candidate"],
        k,
    )
    return top_candidates.select("id", "position", "candidate", "score")


def _build_candidate_lists(
    intermediates: DataFrame, ends: DataFrame, skewed_vertices: DataFrame
) -> DataFrame:
    """Collect each ``via``'s out-neighbours and their target groups into one row per salt bucket."""
    salted = ends.join(skewed_vertices.toDF("via", "lanes"), "via", "left").selectExpr(
        "*", _salt_expr("candidate")
    )
    collect_expr = "sort_array(collect_list(struct(candidate, roster)))"
    buckets = intermediates.filter("lanes > 0").selectExpr(
        "*", "explode(sequence(0, lanes - 1)) AS lane"
    )
    return (
        aggregate(salted.repartition("via", "lane"), ["via", "lane"], ends=collect_expr)
        .join(buckets, ["via", "lane"])
        .selectExpr("*", "ends.candidate AS candidates", "ends.roster AS rosters")
        .select("via", "lanes", "audience", "vote", "matches", "candidates", "rosters")
    )


def _expand_non_hub_paths(
    adjacency: DataFrame, key_sizes: DataFrame, path_count: float
) -> DataFrame:
    """Join each ``id`` to the candidate lists and ``vote`` of its non-hub out-neighbours."""
    first_hops = adjacency.selectExpr(
        "via AS id", "lanes", "audience", "explode(candidates) AS via"
    )
    second_hops = adjacency.filter("matches > 0").select(
        "via", "vote", "candidates", "rosters"
    )
    # Salted sources get one candidate per row, since their candidates hash to different buckets.
    slice_starts = "IF(lanes > 1, sequence(1, size(candidates)), array(1))"
    slice_args = "first, IF(lanes > 1, 1, size(candidates))"
    return (
        salted_join(
            first_hops, second_hops, "via", key_sizes, path_count, all_keys=True
        )
        .selectExpr("*", f"explode({slice_starts}) AS first")
        .selectExpr(
            "id",
            "lanes",
            "audience",
            "vote",
            f"slice(candidates, {slice_args}) AS candidates",
            f"IF(audience IS NULL, NULL, slice(rosters, {slice_args})) AS rosters",
        )
    )


def _salt_expr(candidate_expr: str) -> str:
    return f"pmod(xxhash64({candidate_expr}), coalesce(lanes, 1)) AS lane"


def _score_candidates(contributions: DataFrame, size: int) -> DataFrame:
    """Sum the path weights of each unlinked pair, partitioning by vertex and salt bucket.

    All ``candidates`` in an input row must belong to the same salt bucket.
    """
    exploded = (
        contributions.selectExpr("*", _salt_expr("candidates[0]"))
        .drop("lanes")
        .repartition(
            choose_task_count(contributions.sparkSession, _COPIES_HELD * size),
            "id",
            "lane",
        )
        .selectExpr("*", "posexplode(candidates) AS (place, candidate)")
        .filter("id <> candidate")
    )
    scores = aggregate(
        exploded,
        ["id", "lane", "candidate"],
        score="coalesce(sum(vote), 0)",
        linked="count(linked) > 0",
        audience="max(audience)",
        roster="max(rosters[place])",
    )
    return scores.filter("NOT linked").drop("lane", "linked")


def _group_by_hub_set(
    links: DataFrame, hubs: DataFrame, vertex_col: str, group_col: str
) -> DataFrame:
    """Return each vertex's ``hubs`` and group ID, the smallest vertex ID with the same hub set."""
    collect_expr = "sort_array(collect_list(struct(via, vote)))"
    hub_sets = aggregate(links.join(hubs, "via"), vertex_col, hubs=collect_expr)
    return hub_sets.join(
        prepare_for_skew_join(
            aggregate(hub_sets, "hubs", **{group_col: f"min({vertex_col})"})
        ),
        "hubs",
    )


def _select_top_hub_candidates(members: DataFrame, targets: DataFrame) -> DataFrame:
    """Select the top ``needed`` candidates by hub score for each member ``id``."""
    source_groups = aggregate(members, ["audience", "hubs"], most="max(needed)")
    target_groups = aggregate(targets, ["roster", "hubs"], size="count(*)")
    source_groups, target_groups = (
        groups.selectExpr("*", "inline(hubs)").drop("hubs")
        for groups in (source_groups, target_groups)
    )
    matches_expr = "double(count(audience)) * count(roster)"
    key_sizes, metrics = materialize_with_metrics(
        aggregate(
            union_all([source_groups, target_groups]), "via", matches=matches_expr
        ),
        total="sum(matches)",
    )
    group_pairs = salted_join(
        source_groups, target_groups.drop("vote"), "via", key_sizes, metrics["total"]
    )
    window = """PARTITION BY audience ORDER BY votes DESC
                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    quotas = aggregate(
        group_pairs, ["audience", "most", "roster", "size"], votes="sum(vote)"
    ).selectExpr(
        "*", f"least(size, most - coalesce(sum(size) OVER ({window}), 0)) AS quota"
    )
    ranked_targets = rank_within_groups(
        targets.drop("hubs"), "roster", ["candidate"], "place"
    )
    top_candidates = materialize(
        expand_ranges(quotas, "quota", "place")
        .join(ranked_targets, ["roster", "place"])
        .select("audience", "votes", "candidate", "roster")
    )
    ranking = rank_within_groups(
        top_candidates, "audience", [F.desc("votes"), "candidate"], "rank"
    )
    required_ranks = expand_ranges(members.drop("hubs"), "needed", "rank")
    return required_ranks.join(ranking, ["audience", "rank"]).selectExpr(
        "id",
        "lanes",
        "audience",
        "array(candidate) AS candidates",
        "array(roster) AS rosters",
    )


def _add_hub_votes(
    scores: DataFrame, members: DataFrame, targets: DataFrame
) -> DataFrame:
    is_shared_hub = "array_contains(listed.via, h.via)"
    hub_score = (
        f"aggregate(followed, 0L, (sum, h) -> sum + IF({is_shared_hub}, h.vote, 0))"
    )
    return (
        scores.join(_get_group_hubs(targets, "roster", "listed"), "roster", "left")
        .join(_get_group_hubs(members, "audience", "followed"), "audience", "left")
        .selectExpr(
            "id",
            "candidate",
            f"score + IF(roster IS NULL, 0, coalesce({hub_score}, 0)) AS score",
        )
    )


def _get_group_hubs(vertices: DataFrame, group_col: str, name: str) -> DataFrame:
    """Return each group's hubs as ``name``, with a broadcast hint only if the total size is small."""
    hub_lists, metrics = materialize_with_metrics(
        vertices.selectExpr(group_col, f"hubs AS {name}").distinct(),
        entries=f"coalesce(sum(size({name}) + 1), 0)",
    )
    can_broadcast = fits_broadcast(
        hub_lists.selectExpr(f"inline({name})").drop("via"), metrics["entries"]
    )
    return hub_lists.hint("broadcast" if can_broadcast else "merge")
