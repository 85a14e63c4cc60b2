"""Jobs that derive new graphs from logs, foreign keys and existing relations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom import files
from edgeloom.graph import EdgeTable, PropertyGraph, Relation, VertexTable
from edgeloom.jobs.network import NETWORK_SQL, POST_TOPICS, SOCIAL_SQL, JobContext
from edgeloom.operators import derived
from edgeloom.operators.transforms import merge_types

MAX_TIES_PER_PERSON = 5


def event_chain_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each event to the same user's next event and compute the time between them."""
    events = JobContext(spark, data_dir).table("events")
    event_log = events.selectExpr("event_id AS id", "user_id AS owner", "ts AS time")
    return derived.build_event_chains(event_log).withColumnRenamed("id", "event_id")


EVENT_CHAIN_GRAPH_SQL = """
WITH kept AS (
    SELECT event_id, ts, user_id FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ts, user_id) = 1),
linked AS (
    SELECT vid, event_id, lead(vid) OVER timeline AS dst,
           epoch_us(lead(ts) OVER timeline) - epoch_us(ts) AS gap_micros
    FROM (SELECT row_number() OVER (ORDER BY event_id) - 1 AS vid, * FROM kept)
    WINDOW timeline AS (PARTITION BY user_id ORDER BY ts, event_id))
SELECT vid, event_id,
       count(dst) OVER (ORDER BY vid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS row_start,
       dst, gap_micros
FROM linked
"""


def foreign_key_graph(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a heterogeneous graph with a single id space from the sales tables' foreign keys.

    The half-open id range of each vertex type is written to ``id_ranges.json``.
    """
    ctx = JobContext(spark, data_dir, out_dir)
    customer, orders, part, supplier, lines = ctx.tables(
        "customer", "orders", "part", "supplier", "lineitem"
    )
    supplies = lines.select("l_suppkey", "l_partkey").distinct()
    sales_graph = PropertyGraph(
        "sales",
        [
            VertexTable("customer", customer, "c_custkey"),
            VertexTable("orders", orders, "o_orderkey"),
            VertexTable("part", part, "p_partkey"),
            VertexTable("supplier", supplier, "s_suppkey"),
        ],
        [
            EdgeTable(
                Relation("customer", "placed", "orders"),
                orders,
                "o_custkey",
                "o_orderkey",
            ),
            EdgeTable(
                Relation("orders", "contains", "part"), lines, "l_orderkey", "l_partkey"
            ),
            EdgeTable(
                Relation("supplier", "supplies", "part"),
                supplies,
                "l_suppkey",
                "l_partkey",
            ),
        ],
    )
    adjacency, id_ranges = merge_types(sales_graph)
    bounds = {name: [ids.start, ids.stop] for name, ids in id_ranges.items()}
    files.write_json(spark, f"{ctx.out_dir}/id_ranges.json", bounds)
    return adjacency.edges.select("pos", "src", "dst", "relation")


FOREIGN_KEY_GRAPH_SQL = """
WITH ids AS (
    SELECT kind, key, row_number() OVER (ORDER BY kind, key) - 1 AS vid
    FROM (SELECT 1 AS kind, c_custkey AS key FROM customer
          UNION ALL SELECT 2, o_orderkey FROM orders
          UNION ALL SELECT 3, p_partkey FROM part
          UNION ALL SELECT 4, s_suppkey FROM supplier)),
links(relation, src_kind, src_key, dst_kind, dst_key) AS (
    SELECT 'placed', 1, o_custkey, 2, o_orderkey FROM orders
    UNION ALL SELECT 'contains', 2, l_orderkey, 3, l_partkey FROM lineitem
    UNION ALL SELECT DISTINCT 'supplies', 4, l_suppkey, 3, l_partkey FROM lineitem)
SELECT row_number() OVER (ORDER BY s.vid, d.vid) - 1 AS pos, s.vid AS src, d.vid AS dst, relation
FROM links
JOIN ids s ON s.kind = src_kind AND s.key = src_key
JOIN ids d ON d.kind = dst_kind AND d.key = dst_key
"""


def metapath_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each person to the authors of the posts they liked, weighted by those likes."""
    ctx = JobContext(spark, data_dir)
    aggregations = {
        "path_count": "count(*)",
        "post_count": "count(DISTINCT via)",
        "mean_stars": "avg(stars)",
    }
    paths = derived.collapse_path(
        ctx.likes_by_persons(), ctx.authorship(), aggregations
    )
    return paths.withColumnsRenamed({"src": "person_id", "dst": "author_id"})


METAPATH_GRAPH_SQL = f"""{NETWORK_SQL}
SELECT person_id, author_id, count(*) AS path_count, count(DISTINCT post_id) AS post_count,
       avg(stars) AS mean_stars
FROM liked JOIN posts USING (post_id)
WHERE author_id IN (SELECT person_id FROM persons)
GROUP BY person_id, author_id
"""


def topic_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the bipartite post-topic graph onto topics, linking those that share posts."""
    graph = JobContext(spark, data_dir).graph([POST_TOPICS])
    pairs = derived.project_onto_targets(
        graph.valid_edges(graph.edge_table(POST_TOPICS))
    )
    return pairs.toDF("topic_a", "topic_b", "shared_posts", "jaccard")


TOPIC_PROJECTION_SQL = f"""{NETWORK_SQL},
tags AS (
    SELECT *, count(*) OVER (PARTITION BY topic) AS uses
    FROM (SELECT DISTINCT post_id, topic FROM tagged))
SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS shared_posts,
       count(*) / (a.uses + b.uses - count(*)) AS jaccard
FROM tags a JOIN tags b ON a.post_id = b.post_id AND a.topic < b.topic
GROUP BY a.topic, b.topic, a.uses, b.uses
"""


def place_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coarsen the social graph into weighted edges between places of residence."""
    ctx = JobContext(spark, data_dir)
    edges = ctx.table("knows").selectExpr("from_id AS src", "to_id AS dst", "messages")
    aggregations = {
        "edge_count": "count(*)",
        "source_count": "count(DISTINCT src)",
        "total_messages": "coalesce(sum(messages), 0)",
    }
    place_edges = derived.coarsen(edges, ctx.homes(), aggregations)
    return place_edges.withColumnsRenamed(
        {"src_group": "from_place", "dst_group": "to_place"}
    )


PLACE_GRAPH_SQL = f"""{SOCIAL_SQL},
homes AS (SELECT person_id, place_id FROM persons SEMI JOIN places USING (place_id))
SELECT s.place_id AS from_place, d.place_id AS to_place, count(*) AS edge_count,
       count(DISTINCT from_id) AS source_count,
       CAST(coalesce(sum(messages), 0) AS BIGINT) AS total_messages
FROM ties JOIN homes s ON s.person_id = from_id JOIN homes d ON d.person_id = to_id
GROUP BY s.place_id, d.place_id
"""


def strongest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparsify the social graph to each person's top five outgoing edges by strength."""
    edges = JobContext(spark, data_dir).keyed(ties=["strength", "edge_id"]).edges
    top_edges = derived.top_k_edges(edges, "strength", "edge_id", MAX_TIES_PER_PERSON)
    return top_edges.withColumnsRenamed({"src": "from_id", "dst": "to_id"})


STRONGEST_NEIGHBOURS_SQL = f"""{SOCIAL_SQL},
best AS (
    SELECT * FROM ties WHERE from_id <> to_id AND isfinite(strength)
    QUALIFY row_number() OVER (PARTITION BY from_id, to_id ORDER BY strength DESC, edge_id) = 1)
SELECT from_id,
       CAST(row_number() OVER (PARTITION BY from_id ORDER BY strength DESC, to_id) AS INT)
           AS position,
       to_id, edge_id, strength
FROM best QUALIFY position <= {MAX_TIES_PER_PERSON}
"""
