"""Jobs that export graph datasets for training. Each reads back and returns its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.functions.names import quoted
from edgeloom.jobs.network import (
    KNOWS,
    LIKES,
    NETWORK_SQL,
    POST_TOPICS,
    SOCIAL_SQL,
    JobContext,
)
from edgeloom.operators.datasets import build_dataset
from edgeloom.operators.features import FeaturePolicy
from edgeloom.plans.combine import union_labelled
from edgeloom.sinks.exports import export_coo, export_csr, export_hetero
from edgeloom.sinks.sharded import ShardedExport

SHARD_COUNT = 8
SHARDS_IN_FIRST_SLOT = 3


def dataset_coo(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the social graph as node features, a COO edge index and aligned edge features."""
    ctx = JobContext(spark, data_dir, out_dir)
    persons, knows = ctx.tables("persons", "knows")
    graph = ctx.social(persons.columns, knows.columns)
    stored = export_coo(graph, f"{ctx.out_dir}/dataset", FeaturePolicy(by_name=True))
    edges = stored.table("edge_index").join(stored.table("edge_attr"), "pos")
    return union_labelled(
        "component",
        {
            "edge": edges.selectExpr(
                "pos AS idx", "src", "dst", "edge_attr AS features"
            ),
            "node": stored.table("x").selectExpr("vid AS idx", "x AS features"),
        },
    )


DATASET_COO_SQL = f"""{SOCIAL_SQL}
SELECT 'edge' AS component, pos AS idx, src, dst,
       [edge_id::DOUBLE, from_id::DOUBLE, latency::DOUBLE, messages::DOUBLE, muted::DOUBLE,
        strength, to_id::DOUBLE] AS features
FROM slots
UNION ALL
SELECT 'node', vid, NULL, NULL,
       [activity::DOUBLE, age::DOUBLE, fingerprint::DOUBLE, logins::DOUBLE, person_id::DOUBLE,
        place_id::DOUBLE, reputation, segment::DOUBLE, tier::DOUBLE, verified::DOUBLE]
FROM people
"""


def dataset_csr(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the social graph in CSR format, preserving the data type of each numeric property."""
    ctx = JobContext(spark, data_dir, out_dir)
    graph = ctx.social(
        ["handle", "age", "tier", "fingerprint", "activity", "verified", "balance"],
        ["strength", "messages", "muted", "channel"],
    )
    stored = export_csr(graph, f"{ctx.out_dir}/dataset", FeaturePolicy(by_name=True))
    nodes = stored.table("nodes").selectExpr(
        "vid AS idx", "row_start", "row_end", *stored.facts["node_features"]
    )
    edges = stored.table("edges").withColumnRenamed("pos", "idx")
    return union_labelled("component", {"node": nodes, "edge": edges})


DATASET_CSR_SQL = f"""{SOCIAL_SQL}
SELECT 'node' AS component, vid AS idx, row_start, row_end, activity, age, fingerprint, tier,
       verified
FROM people JOIN ranges USING (vid)
UNION ALL BY NAME
SELECT 'edge' AS component, pos AS idx, dst, messages, muted, strength FROM slots
"""


def dataset_hetero(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export persons, posts and topics with one adjacency per relation and shared vertex ids."""
    ctx = JobContext(spark, data_dir, out_dir)
    relations = [KNOWS, LIKES, POST_TOPICS]
    properties = {
        "persons": ["age", "reputation"],
        "posts": ["view_count"],
        "topics": ["moderated"],
        "knows": ["messages"],
        "likes": ["stars"],
    }
    graph = ctx.graph(relations, properties)
    stored = export_hetero(graph, f"{ctx.out_dir}/dataset", relations)
    dfs = {}
    for name in (relation.edge_type for relation in relations):
        dfs[name] = _select_feature_arrays(
            stored.table(f"edges_{name}"), "pos AS idx", "src", "dst"
        )
    for name in stored.facts["node_counts"]:
        dfs[name] = _select_feature_arrays(stored.table(f"nodes_{name}"), "vid AS idx")
    return union_labelled("type_name", dfs)


def _select_feature_arrays(df: DataFrame, *id_exprs: str) -> DataFrame:
    """Select the ids and pack ``<table>.<column>`` features into parallel name and value arrays."""
    names = [name for name in df.columns if "." in name]
    values = [F.expr(f"CAST({quoted(name)} AS DOUBLE)") for name in names]
    return df.select(
        *map(F.expr, id_exprs),
        F.lit(names).cast("array<string>").alias("feature_names"),
        F.array(*values).cast("array<double>").alias("features"),
    )


DATASET_HETERO_SQL = f"""{NETWORK_SQL}
SELECT 'knows' AS type_name, row_number() OVER (ORDER BY src, dst, messages) - 1 AS idx, src, dst,
       ['knows.messages'] AS feature_names, [messages::DOUBLE] AS features
FROM ties
UNION ALL
SELECT 'likes', row_number() OVER (ORDER BY src, dst, stars) - 1, src, dst,
       ['likes.stars'], [stars::DOUBLE]
FROM liked
UNION ALL
SELECT 'post_topics', row_number() OVER (ORDER BY src, dst) - 1, src, dst, [], [] FROM tagged
UNION ALL
SELECT 'persons', vid, NULL, NULL, ['persons.age', 'persons.reputation'], [age::DOUBLE, reputation]
FROM people
UNION ALL
SELECT 'posts', vid, NULL, NULL, ['posts.view_count'], [view_count::DOUBLE] FROM post_ids
UNION ALL
SELECT 'topics', vid, NULL, NULL, ['topics.moderated'], [moderated::DOUBLE] FROM topic_ids
"""


def dataset_export_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the social graph in shards over two resumable passes, and summarise each shard.

    Each pass starts from the input tables and the existing output, as a new process would.
    Rerunning the job on the same directory completes any unfinished export.
    """
    root = f"{JobContext(spark, data_dir, out_dir).out_dir}/dataset"
    for stop_after in (SHARDS_IN_FIRST_SLOT, None):
        graph = JobContext(spark, data_dir).social(["reputation"], ["strength"])
        _, adjacency = build_dataset(graph).single()
        ShardedExport(spark, root, SHARD_COUNT).write(adjacency, stop_after=stop_after)
    return ShardedExport(spark, root, SHARD_COUNT).summary()


DATASET_EXPORT_RESUME_SQL = f"""{SOCIAL_SQL},
shards AS (SELECT vid, CAST({SHARD_COUNT} * vid // count(*) OVER () AS INT) AS shard FROM people)
SELECT s.shard, count(DISTINCT s.vid) AS node_count, min(s.vid) AS first_vid,
       count(pos) AS edge_count, min(pos) AS first_pos,
       CAST(coalesce(sum(dst), 0) AS BIGINT) AS dst_sum,
       count(DISTINCT dst) FILTER (d.shard <> s.shard) AS remote_nodes
FROM shards s LEFT JOIN slots ON src = s.vid LEFT JOIN shards d ON d.vid = dst
GROUP BY s.shard
"""
