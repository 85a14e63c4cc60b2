"""Jobs that validate keys and map them to dense ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.jobs.network import (
    KNOWS,
    LIKES,
    NETWORK_SQL,
    POST_TOPICS,
    VERTEX_KEYS,
    JobContext,
)
from edgeloom.operators.adjacency import resolve_graph
from edgeloom.operators.ids import index_vertices, number_edges
from edgeloom.operators.quality import (
    dangling_report,
    find_dangling_edges,
    key_problems,
)
from edgeloom.plans.combine import union_labelled
from edgeloom.plans.parallel import map_concurrently

CANDIDATE_KEYS = (
    ("persons", "person_id"),
    ("persons", "handle"),
    ("posts", "post_id"),
    ("topics", "topic"),
    ("places", "place_name"),
    ("person_updates", "person_id"),
)


def vertex_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the keys of persons, posts, topics and places to dense ids, one id space per type."""
    ctx = JobContext(spark, data_dir)

    def build_id_map(vertex_type: str) -> DataFrame:
        index = index_vertices(ctx.vertices(vertex_type))
        return index.rows.selectExpr("CAST(vkey AS STRING) AS vertex_key", "vid")

    id_maps = map_concurrently(spark, build_id_map, VERTEX_KEYS)
    return union_labelled("vertex_type", dict(zip(VERTEX_KEYS, id_maps)))


VERTEX_IDS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS vertex_type, CAST({key} AS VARCHAR) AS vertex_key,
               row_number() OVER (ORDER BY {key}) - 1 AS vid FROM {table}"""
    for table, key in VERTEX_KEYS.items()
)


def edge_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign time-ordered ids to the keyless likes table, keeping its ``rowid`` as ``rowid_0``."""
    likes = JobContext(spark, data_dir).table("likes")
    return number_edges(
        likes, ["liked_at", "person_id", "post_id", "stars", "dwell", "rowid"]
    )


EDGE_IDS_SQL = """
SELECT row_number() OVER (ORDER BY liked_at, person_id, post_id, stars, dwell, l.rowid) - 1
           AS rowid,
       person_id, post_id, liked_at, stars, dwell, l.rowid AS rowid_0
FROM likes l
"""


def resolve_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the endpoints of each post-topic edge to dense ids; dropped rows leave gaps in eid."""
    _, relations = resolve_graph(
        JobContext(spark, data_dir).graph([POST_TOPICS]), edge_ids=True
    )
    return relations[POST_TOPICS].edges.select("eid", "src", "dst")


RESOLVE_ENDPOINTS_SQL = f"""{NETWORK_SQL}
SELECT eid, s.vid AS src, d.vid AS dst
FROM (SELECT row_number() OVER (ORDER BY post_id, topic) - 1 AS eid, * FROM post_topics)
JOIN post_ids s USING (post_id) JOIN topic_ids d USING (topic)
"""


def vertex_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate values in each candidate vertex key column."""
    ctx = JobContext(spark, data_dir)
    ctx.tables(*{table for table, _ in CANDIDATE_KEYS})
    return union_labelled(
        "checked_column",
        {
            f"{name}.{key}": key_problems(ctx.table(name), key)
            for name, key in CANDIDATE_KEYS
        },
    )


VERTEX_KEY_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{table}.{key}' AS checked_column,
               CASE WHEN {key} IS NULL THEN 'null' ELSE 'repeated' END AS problem,
               coalesce(CAST({key} AS VARCHAR), '') AS key_text, count(*) AS row_count
        FROM {table} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"""
    for table, key in CANDIDATE_KEYS
)


def dangling_edges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the dangling edges that a build would drop, and count them by invalid key."""
    ctx = JobContext(spark, data_dir, out_dir)
    graph = ctx.graph([KNOWS, LIKES, POST_TOPICS])
    table_names = {
        edges.name: f"quarantine_{edges.name}" for edges in graph.edge_tables
    }
    ctx.outputs.create(
        {
            table_names[edges.name]: find_dangling_edges(graph, edges)
            for edges in graph.edge_tables
        }
    )
    quarantine_dfs = map_concurrently(spark, ctx.outputs.read, table_names.values())
    return union_labelled(
        "relation", dict(zip(table_names, map(dangling_report, quarantine_dfs)))
    )


DANGLING_EDGES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS relation, '{side}' AS side,
               CASE WHEN {key} IS NULL THEN 'null' ELSE 'unknown' END AS problem,
               coalesce(CAST({key} AS VARCHAR), '') AS key_text, count(*) AS row_count
        FROM {table} e
        WHERE NOT EXISTS (SELECT 1 FROM {vertices} v WHERE v.{VERTEX_KEYS[vertices]} = e.{key})
        GROUP BY {key}"""
    for table, side, key, vertices in (
        ("knows", "src", "from_id", "persons"),
        ("knows", "dst", "to_id", "persons"),
        ("likes", "src", "person_id", "persons"),
        ("likes", "dst", "post_id", "posts"),
        ("post_topics", "src", "post_id", "posts"),
        ("post_topics", "dst", "topic", "topics"),
    )
)
