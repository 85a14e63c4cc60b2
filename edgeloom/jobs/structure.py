"""Jobs that analyse graph structure: components, centrality, communities and hierarchies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.algorithms import centrality, components, cores
from edgeloom.algorithms.communities import find_communities, partition_evenly
from edgeloom.algorithms.hierarchies import find_roots, roll_up
from edgeloom.jobs.network import SOCIAL_SQL, JobContext

PAGERANK_ITERATIONS = 20
TRUST_ITERATIONS = 10
SHARD_COUNT = 8


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each person with their weakly connected component and its size."""
    assignments = components.weak_components(JobContext(spark, data_dir).keyed())
    return assignments.toDF("person_id", "component_id", "component_size")


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each person with their strongly connected component and its size."""
    assignments = components.strong_components(JobContext(spark, data_dir).keyed())
    return assignments.toDF("person_id", "component_id", "component_size")


def pagerank(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each person's PageRank and save the score as a node feature."""
    ctx = JobContext(spark, data_dir, out_dir)
    scores = centrality.pagerank(ctx.keyed(), PAGERANK_ITERATIONS)
    return ctx.save("node_features", scores.withColumnRenamed("id", "person_id"))


def personalized_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank seeded from verified persons and weighted by edge strength."""
    graph = JobContext(spark, data_dir).keyed(["verified"], ["strength"])
    weighted_graph = graph.where_edges("strength > 0 AND strength <= 1")
    scores = centrality.pagerank(
        weighted_graph, TRUST_ITERATIONS, weight="strength", restart="verified"
    )
    return scores.withColumnRenamed("id", "person_id")


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's core number, the largest k for which they belong to a k-core."""
    return cores.core_numbers(JobContext(spark, data_dir).keyed()).toDF(
        "person_id", "core_number"
    )


def communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected communities of persons."""
    assignments = find_communities(JobContext(spark, data_dir).keyed())
    return assignments.toDF("person_id", "neighbour_count", "community_id")


def balanced_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition persons into eight balanced shards with a small edge cut, for parallel training."""
    assignments = partition_evenly(JobContext(spark, data_dir).keyed(), SHARD_COUNT)
    return assignments.toDF(
        "person_id", "neighbour_count", "shard", "remote_neighbours"
    )


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's thread root, depth and thread size, and flag reply cycles."""
    posts = JobContext(spark, data_dir).table("posts")
    threads = find_roots(posts.selectExpr("post_id AS id", "reply_to AS parent"))
    return threads.toDF("post_id", "status", "root_id", "depth", "thread_size")


REPLY_THREADS_SQL = """
WITH RECURSIVE threads(post_id, status, root_id, depth) AS (
    SELECT post_id, CASE WHEN reply_to IS NULL THEN 'rooted' ELSE 'orphaned' END, post_id, 0
    FROM posts p WHERE NOT EXISTS (SELECT 1 FROM posts WHERE post_id = p.reply_to)
    UNION ALL
    SELECT p.post_id, status, root_id, depth + 1
    FROM threads t JOIN posts p ON p.reply_to = t.post_id)
SELECT post_id, coalesce(status, 'cycle') AS status, root_id, depth,
       nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS thread_size
FROM posts LEFT JOIN threads USING (post_id)
"""


def place_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up resident and edge counts for each place, including all of its descendants."""
    places, persons, knows = JobContext(spark, data_dir).tables(
        "places", "persons", "knows"
    )
    totals = roll_up(
        places.selectExpr("place_id AS id", "parent_id AS parent"),
        persons.selectExpr("person_id AS id", "place_id AS group"),
        knows.selectExpr("from_id AS src", "to_id AS dst"),
    )
    return totals.toDF(
        "place_id", "covered_places", "residents", "inner_edges", "leaving_edges"
    )


PLACE_ROLLUP_SQL = f"""{SOCIAL_SQL},
covers(top, place_id) AS (
    SELECT place_id, place_id FROM places
    UNION
    SELECT top, p.place_id FROM covers c JOIN places p ON p.parent_id = c.place_id),
living AS (SELECT top, person_id FROM covers JOIN persons USING (place_id)),
sent AS (
    SELECT s.top, d.top IS NOT NULL AS inside
    FROM ties JOIN living s ON s.person_id = from_id
    LEFT JOIN living d ON d.person_id = to_id AND d.top = s.top)
SELECT place_id,
       (SELECT count(*) FROM covers WHERE top = p.place_id) AS covered_places,
       (SELECT count(*) FROM living WHERE top = p.place_id) AS residents,
       (SELECT count(*) FROM sent WHERE top = p.place_id AND inside) AS inner_edges,
       (SELECT count(*) FROM sent WHERE top = p.place_id AND NOT inside) AS leaving_edges
FROM places p
"""
