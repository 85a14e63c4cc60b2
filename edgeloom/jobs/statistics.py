"""Jobs that compute size statistics and profile the network before the graph is built."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.jobs.network import (
    KNOWS,
    LIKES,
    NETWORK_SQL,
    POST_TOPICS,
    SOCIAL_SQL,
    JobContext,
)
from edgeloom.operators import statistics
from edgeloom.plans.combine import union_labelled
from edgeloom.plans.numbering import number_rows


def vertex_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the persons, which equals the number of rows in the adjacency matrix."""
    return (
        JobContext(spark, data_dir)
        .vertices("persons")
        .keys("id")
        .selectExpr("count(id) AS n")
    )


VERTEX_COUNT_SQL = "SELECT count(person_id) AS n FROM persons"


def edge_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edges between known persons, which equals the sum of all out-degrees."""
    return JobContext(spark, data_dir).keyed().edges.selectExpr("count(*) AS m")


EDGE_COUNT_SQL = (
    f"{SOCIAL_SQL} SELECT coalesce(sum(out_degree), 0)::BIGINT AS m FROM ranges"
)


def out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's out-degree and in-degree, including isolated vertices."""
    degrees = statistics.degrees(JobContext(spark, data_dir).keyed())
    return number_rows(degrees, ["id"], "vid").rows.withColumnRenamed("id", "person_id")


OUT_DEGREE_SQL = f"""{SOCIAL_SQL}
SELECT vid, person_id, out_degree, (SELECT count(*) FROM ties WHERE dst = vid) AS in_degree
FROM people JOIN ranges USING (vid)
"""


def graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the social graph: vertices, edges, dropped rows, self-loops and max out-degree."""
    return statistics.graph_counts(JobContext(spark, data_dir).social())


GRAPH_COUNTS_SQL = f"""{SOCIAL_SQL}
SELECT (SELECT count(*) FROM people) AS vertex_count,
       count(*) AS edge_count,
       (SELECT count(*) FROM knows) - count(*) AS dropped_rows,
       count(DISTINCT (src, dst)) AS distinct_pairs,
       count(*) FILTER (src = dst) AS self_loops,
       (SELECT count(*) FROM people
        WHERE vid NOT IN (SELECT src FROM ties UNION SELECT dst FROM ties)) AS isolated_vertices,
       (SELECT coalesce(max(out_degree), 0) FROM ranges) AS max_out_degree
FROM ties
"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute in- and out-degree distributions per relation to find hubs and isolated vertices."""
    graph = JobContext(spark, data_dir).graph([KNOWS, LIKES, POST_TOPICS])
    return union_labelled(
        "relation",
        {
            edges.name: statistics.degree_distribution(graph, edges)
            for edges in graph.edge_tables
        },
    )


DEGREE_DISTRIBUTION_SQL = NETWORK_SQL + " UNION ALL ".join(
    f"""SELECT '{relation}' AS relation, '{direction}' AS direction, degree,
               count(*) AS vertex_count
        FROM (SELECT count(e.{endpoint}) AS degree
              FROM {vertices} v LEFT JOIN {edges} e ON e.{endpoint} = v.vid GROUP BY v.vid)
        GROUP BY degree"""
    for relation, edges, direction, endpoint, vertices in (
        ("knows", "ties", "out", "src", "people"),
        ("knows", "ties", "in", "dst", "people"),
        ("likes", "liked", "out", "src", "people"),
        ("likes", "liked", "in", "dst", "post_ids"),
        ("post_topics", "tagged", "out", "src", "post_ids"),
        ("post_topics", "tagged", "in", "dst", "topic_ids"),
    )
)


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile person and edge features: missing counts, exact ranges and approximate quantiles."""
    person_cols = ["age", "logins", "activity", "reputation"]
    edge_cols = ["strength", "messages", "latency"]
    graph = JobContext(spark, data_dir).keyed(person_cols, edge_cols)
    return statistics.profile_features(
        graph.vertices, person_cols, "persons"
    ).unionByName(statistics.profile_features(graph.edges, edge_cols, "knows"))


def approx_relation_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct sources, destinations and pairs of each raw edge table in one scan."""
    ctx = JobContext(spark, data_dir)
    relations = (KNOWS, LIKES, POST_TOPICS)
    return union_labelled(
        "relation",
        {
            r.edge_type: statistics.estimate_relation_size(ctx.edges(r))
            for r in relations
        },
    )
