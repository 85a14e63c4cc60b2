"""Jobs that run SQL queries and batched lookups over the social graph."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from edgeloom.algorithms.neighbourhoods import compute_pair_connections
from edgeloom.jobs.network import KNOWS, SOCIAL_SQL, JobContext
from edgeloom.operators.adjacency import resolve_graph
from edgeloom.operators.statements import expose, run_sql, run_sql_for_each
from edgeloom.plans.scratch import materialize

# Sum the out-degree of each edge's destination to count two-hop walks without enumerating them.
TWO_HOP_WALKS = """
SELECT v.vid AS src, v.vkey AS person_id, walks.two_hop_walks
FROM (SELECT e.src, sum(o.out_degree) AS two_hop_walks
      FROM social_edges e JOIN social_offsets o ON o.vid = e.dst
      GROUP BY e.src) walks
JOIN social_vertices v ON v.vid = walks.src
WHERE walks.two_hop_walks > 0
"""

CHANNEL_ACTIVITY = """
SELECT src AS person_id, count(*) AS edge_count, count(DISTINCT dst) AS target_count,
       coalesce(sum(messages), 0) AS total_messages
FROM ties_edges
WHERE channel = :channel AND created_at >= :since
GROUP BY src
HAVING count(*) >= :minimum
"""

# Explode each edge by the parameter values that match it, so both predicates are equalities.
MAIN_CHANNELS = """
SELECT channel, count(*) AS edge_count, count(DISTINCT dst) AS target_count
FROM (SELECT e.*, explode(array_distinct(array(v.verified, NULL))) AS selected_by
      FROM circles_edges e JOIN circles_vertices v ON v.id = e.dst)
WHERE src = parameters.person_id AND selected_by <=> parameters.verified AND channel IS NOT NULL
GROUP BY channel
ORDER BY edge_count DESC, channel
LIMIT 3
"""


def graph_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the graph as views and count the two-hop walks from each person in SQL."""
    _, relations = resolve_graph(JobContext(spark, data_dir).graph([KNOWS]))
    expose(
        "social", replace(relations[KNOWS], edges=materialize(relations[KNOWS].edges))
    )
    return run_sql(spark, TWO_HOP_WALKS)


GRAPH_SQL_SQL = f"""{SOCIAL_SQL}
SELECT a.src, a.from_id AS person_id, count(*) AS two_hop_walks
FROM ties a JOIN ties b ON b.src = a.dst GROUP BY a.src, a.from_id
"""


def graph_sql_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find who formed two or more ties through a friend's pick since 2024, with bound values."""
    expose(
        "ties",
        JobContext(spark, data_dir).keyed(ties=["channel", "created_at", "messages"]),
    )
    parameters = {
        "channel": "friend's pick",
        "since": datetime(2024, 1, 1),
        "minimum": 2,
    }
    return run_sql(spark, CHANNEL_ACTIVITY, parameters)


GRAPH_SQL_PARAMS_SQL = f"""{SOCIAL_SQL}
SELECT from_id AS person_id, count(*) AS edge_count, count(DISTINCT to_id) AS target_count,
       CAST(coalesce(sum(messages), 0) AS BIGINT) AS total_messages
FROM ties WHERE channel = 'friend''s pick' AND created_at >= TIMESTAMP '2024-01-01'
GROUP BY from_id HAVING count(*) >= 2
"""


def graph_sql_for_each(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterised query for each update to find the updated person's top three channels."""
    ctx = JobContext(spark, data_dir)
    expose("circles", ctx.keyed(["verified"], ["channel"]))
    param_sets = (
        ctx.table("person_updates")
        .select("update_id", "person_id", "verified")
        .distinct()
    )
    return run_sql_for_each(spark, MAIN_CHANNELS, param_sets).drop(
        "person_id", "verified"
    )


GRAPH_SQL_FOR_EACH_SQL = f"""{SOCIAL_SQL}
SELECT update_id, channel, count(*) AS edge_count, count(DISTINCT to_id) AS target_count
FROM (SELECT DISTINCT update_id, person_id, verified FROM person_updates) u
JOIN ties ON from_id = u.person_id
JOIN persons p ON p.person_id = to_id
WHERE channel IS NOT NULL AND (u.verified IS NULL OR p.verified = u.verified)
GROUP BY update_id, channel
QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY edge_count DESC, channel) <= 3
"""


def graph_sql_param_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count existing direct and two-hop connections for all newly added pairs in one pass."""
    ctx = JobContext(spark, data_dir)
    added_edges = ctx.table("knows_changes").filter("op = 'add'")
    requests = added_edges.selectExpr(
        "change_id", "from_id AS src", "to_id AS dst"
    ).distinct()
    return compute_pair_connections(ctx.keyed(), requests).drop("src", "dst")


GRAPH_SQL_PARAM_SETS_SQL = f"""{SOCIAL_SQL}
SELECT change_id,
       (SELECT count(*) FROM ties WHERE from_id = a AND to_id = b) AS forward_edges,
       (SELECT count(*) FROM ties WHERE from_id = b AND to_id = a) AS backward_edges,
       (SELECT count(*) FROM arcs x JOIN arcs y ON y.from_id = x.to_id
        WHERE x.from_id = a AND y.to_id = b) AS middle_count
FROM (SELECT DISTINCT change_id, from_id AS a, to_id AS b FROM knows_changes WHERE op = 'add')
"""
