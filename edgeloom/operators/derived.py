"""Derive new relations from sequences, logs and other relations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.names import quoted
from edgeloom.functions.values import finite_or_null, micros_between
from edgeloom.plans.combine import aggregate, prepare_for_skew_join, top_per_group
from edgeloom.plans.numbering import NumberedRows, number_rows, add_running_totals
from edgeloom.plans.scratch import materialize, materialize_with_metrics
from edgeloom.plans.tiles import salted_join


def compute_sequence_degrees(steps: DataFrame, ids: DataFrame) -> DataFrame:
    """Return ``id`` and ``out_degree`` for the graph that links each sequence step to the next.

    ``steps`` has ``sequence``, ``step`` and ``id``; only vertices in ``ids`` are included. Several
    rows may share a step, and each links to every row of the next step. Degrees are computed from
    per-step row counts, without materializing those pairs.
    """
    valid_steps = (
        steps.filter("sequence IS NOT NULL AND step IS NOT NULL")
        .join(ids, "id", "semi")
        .selectExpr("sequence", "CAST(step AS BIGINT) AS step", "id")
    )
    successor_counts = valid_steps.groupBy(
        "sequence", F.expr("step - 1 AS step")
    ).count()
    edge_counts = valid_steps.join(
        prepare_for_skew_join(successor_counts), ["sequence", "step"]
    ).select("id", "count")
    return (
        edge_counts.unionByName(ids.selectExpr("id", "0L AS count"))
        .groupBy("id")
        .agg(F.expr("sum(count) AS out_degree"))
    )


def build_event_chains(events: DataFrame) -> DataFrame:
    """Link each event to the next event with the same owner.

    ``events`` has ``id``, ``owner`` and ``time``; the result has ``vid``, ``id``, ``row_start``,
    ``dst`` and ``gap_micros``. Rows with a null owner or time are dropped, and the rest are
    deduplicated by id, keeping the earliest. The next event is found by a self-join on consecutive
    global row numbers, which avoids partition skew when one owner has most of the events.
    """
    deduplicated = (
        events.filter("owner IS NOT NULL AND time IS NOT NULL")
        .groupBy("id")
        .agg(F.expr("min(struct(time, owner)) AS first"))
        .select("id", "first.*")
    )
    vertices = number_rows(deduplicated, ["id"], "vid")
    timeline = number_rows(vertices.rows, ["owner", "time", "id"], "place").rows
    next_events = timeline.selectExpr(
        "place - 1 AS place", "owner", "vid AS dst", "time AS later"
    )
    linked = materialize(
        timeline.join(next_events, ["place", "owner"], "left").selectExpr(
            "vid", "id", "dst", f"{micros_between('time', 'later')} AS gap_micros"
        )
    )
    degree_sql = "CAST(dst IS NOT NULL AS BIGINT)"
    return add_running_totals(
        NumberedRows(linked, vertices.size), "vid", {"row_end": degree_sql}
    ).selectExpr(
        "vid", "id", f"row_end - {degree_sql} AS row_start", "dst", "gap_micros"
    )


def collapse_path(
    first_hop: DataFrame, second_hop: DataFrame, measures: Mapping[str, str]
) -> DataFrame:
    """Collapse two-hop paths into direct edges, aggregated by source and destination.

    ``second_hop`` must be many-to-one, such as post to author, so the join doesn't fan out.
    ``measures`` maps output columns to SQL aggregates over the paths, which have the first hop's
    properties and the intermediate vertex as ``via``.
    """
    dst_lookup = second_hop.selectExpr("src AS via", "dst")
    paths = first_hop.withColumnRenamed("dst", "via").join(dst_lookup, "via")
    return aggregate(paths, ["src", "dst"], **measures)


def coarsen(
    edges: DataFrame, groups: DataFrame, measures: Mapping[str, str]
) -> DataFrame:
    """Merge vertices into groups and aggregate the edges between each pair of groups.

    ``groups`` has ``id`` and ``group``; edges with an unmatched endpoint are dropped. The result
    has ``src_group``, ``dst_group`` and the SQL aggregates in ``measures``.
    """
    group_lookup = groups.select("id", "group")
    edges_with_groups = edges.join(group_lookup.toDF("src", "src_group"), "src").join(
        group_lookup.toDF("dst", "dst_group"), "dst"
    )
    return aggregate(edges_with_groups, ["src_group", "dst_group"], **measures)


def project_onto_targets(edges: DataFrame) -> DataFrame:
    """Return destination pairs ``a < b`` with their ``shared`` source count and ``jaccard`` index.

    This bipartite projection is the sparse product of the incidence matrix with its transpose. Each
    pair from a given source maps to a distinct output row, so the cost per source is bounded by the
    output size. A salted join spreads high-degree sources over many tasks.
    """
    distinct_edges = materialize(edges.select("src", "dst").distinct())
    pair_counts, metrics = materialize_with_metrics(
        aggregate(distinct_edges, "src", matches="pow(count(*), 2)").filter(
            "matches > 1"
        ),
        matches="coalesce(sum(matches), 0)",
    )
    pairs = salted_join(
        distinct_edges.toDF("src", "a"),
        distinct_edges.toDF("src", "b"),
        "src",
        pair_counts,
        metrics["matches"],
    )
    shared_counts = aggregate(pairs.filter("a < b"), ["a", "b"], shared="count(*)")
    in_degrees = prepare_for_skew_join(distinct_edges.groupBy("dst").count())
    return (
        shared_counts.join(in_degrees.toDF("a", "size_a"), "a")
        .join(in_degrees.toDF("b", "size_b"), "b")
        .selectExpr(
            "a", "b", "shared", "shared / (size_a + size_b - shared) AS jaccard"
        )
    )


def top_k_edges(edges: DataFrame, weight_col: str, id_col: str, k: int) -> DataFrame:
    """Return each source's top ``k`` destinations by weight, with a 1-based rank in ``position``.

    Self-loops and edges without a finite weight are dropped. Parallel edges are deduplicated by
    highest weight, then smallest id. Ties between destinations are broken by ascending key.
    """
    deduplicated = (
        edges.selectExpr(
            "src",
            "dst",
            quoted(id_col),
            f"-{finite_or_null(quoted(weight_col))} AS weakness",
        )
        .filter("src <> dst AND weakness IS NOT NULL")
        .groupBy("src", "dst")
        .agg(F.expr(f"min(struct(weakness, {quoted(id_col)})) AS best"))
        .select("src", "dst", "best.*")
    )
    return top_per_group(deduplicated, "src", ["weakness", "dst"], k).selectExpr(
        "src", "position", "dst", quoted(id_col), f"-weakness AS {quoted(weight_col)}"
    )
