"""Jobs that build, store and expand compressed sparse row (CSR) adjacency."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from edgeloom.jobs.network import KNOWS, LIKES, NETWORK_SQL, SOCIAL_SQL, JobContext
from edgeloom.operators.adjacency import (
    build_adjacency,
    build_csr,
    offsets_from_degrees,
    resolve_graph,
)
from edgeloom.operators.derived import compute_sequence_degrees
from edgeloom.plans.combine import union_labelled
from edgeloom.sinks.adjacency_store import AdjacencyStore


def source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the persons and knows tables as a graph and return one ``(src, dst)`` row per edge."""
    _, relations = resolve_graph(JobContext(spark, data_dir).social())
    return relations[KNOWS].edges.select("src", "dst")


SOURCE_TABLE_SQL = f"{SOCIAL_SQL} SELECT src, dst FROM ties"


def csr_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save the ``knows`` CSR, then read back its offsets ``v`` and destinations ``e``."""
    ctx = JobContext(spark, data_dir, out_dir)
    store = AdjacencyStore(spark, ctx.out_dir)
    adjacency = build_csr(
        spark,
        edges="knows",
        src_key="from_id",
        dst_key="to_id",
        src_table="persons",
        src_column="person_id",
        order=["edge_id"],
        edge_ids=True,
        tables=ctx.inputs,
    )
    store.save(adjacency)
    stored = store.load()
    return union_labelled(
        "component",
        {
            "v": stored.row_pointers().toDF("idx", "value", "source_key"),
            "e": stored.destinations().selectExpr(
                "pos AS idx", "dst AS value", "edge_id AS source_key", "eid"
            ),
        },
    )


CSR_BUILD_SQL = f"""{SOCIAL_SQL}
SELECT 'v' AS component, vid AS idx, row_start AS value, person_id AS source_key,
       CAST(NULL AS BIGINT) AS eid
FROM people JOIN ranges USING (vid)
UNION ALL
SELECT 'v', (SELECT count(*) FROM people), (SELECT count(*) FROM ties), NULL, NULL
UNION ALL
SELECT 'e', pos, dst, edge_id, eid
FROM slots
JOIN (SELECT edge_id, row_number() OVER (ORDER BY edge_id) - 1 AS eid FROM knows) USING (edge_id)
"""


def csr_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge's CSR position and input row number."""
    adjacency = build_adjacency(JobContext(spark, data_dir).social(), edge_ids=True)
    return adjacency.edges.select("pos", "src", "dst", "eid")


CSR_SLOTS_SQL = f"""{SOCIAL_SQL}
SELECT pos, src, dst, eid
FROM slots
JOIN (SELECT edge_id, row_number() OVER (ORDER BY edge_id) - 1 AS eid FROM knows) USING (edge_id)
"""


def csr_bipartite(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save the bipartite adjacency from persons to the posts they liked."""
    ctx = JobContext(spark, data_dir, out_dir)
    adjacency = build_adjacency(ctx.graph([LIKES], {"likes": ["liked_at"]}))
    stored = AdjacencyStore(spark, ctx.out_dir).save(adjacency)
    n_src, n_dst = stored.shape
    return (
        adjacency.edges.join(stored.offsets().withColumnRenamed("vid", "src"), "src")
        .select("pos", "src", "dst", "liked_at", "row_start", "row_end")
        .selectExpr("*", f"{n_src}L AS n_src", f"{n_dst}L AS n_dst")
    )


CSR_BIPARTITE_SQL = f"""{NETWORK_SQL}
SELECT row_number() OVER (ORDER BY src, dst, liked_at) - 1 AS pos, src, dst, liked_at,
       rank() OVER (ORDER BY src) - 1 AS row_start, count(*) OVER (ORDER BY src) AS row_end,
       (SELECT count(*) FROM persons) AS n_src, (SELECT count(*) FROM posts) AS n_dst
FROM liked
"""


def csr_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CSR offsets for the graph linking parts on consecutive lines of an order.

    Only parts of size 10 or less are vertices, but all line items are read.
    """
    parts, line_items = JobContext(spark, data_dir).tables("part", "lineitem")
    degrees = compute_sequence_degrees(
        line_items.selectExpr(
            "l_orderkey AS sequence", "l_linenumber AS step", "l_partkey AS id"
        ),
        parts.filter("p_size <= 10").selectExpr("p_partkey AS id"),
    )
    return offsets_from_degrees(degrees.withColumnRenamed("id", "vkey"))


CSR_OFFSETS_SQL = """
WITH small AS (
    SELECT row_number() OVER (ORDER BY p_partkey) - 1 AS vid, p_partkey AS vkey
    FROM part WHERE p_size <= 10),
followed AS (
    SELECT a.l_partkey AS src
    FROM lineitem a
    JOIN lineitem b ON b.l_orderkey = a.l_orderkey AND b.l_linenumber = a.l_linenumber + 1
    WHERE b.l_partkey IN (SELECT vkey FROM small))
SELECT vid, vkey, out_degree,
       CAST(sum(out_degree) OVER (ORDER BY vid) - out_degree AS BIGINT) AS row_start,
       CAST(sum(out_degree) OVER (ORDER BY vid) AS BIGINT) AS row_end
FROM (SELECT vid, vkey, count(src) AS out_degree
      FROM small LEFT JOIN followed ON src = vkey GROUP BY vid, vkey)
"""


def csr_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message-count, strength and unit edge weights in the same CSR order.

    Each weight column records its kind (integer, double or none) in its metadata.
    """
    weightings = {
        "integer_weight": "messages",
        "double_weight": "strength",
        "unit_weight": None,
    }
    adjacency = build_adjacency(
        JobContext(spark, data_dir).social(ties=["messages", "strength"])
    )
    for name, column in weightings.items():
        weighted = adjacency.weighted_by(column)
        weight_col = weighted.weights().alias(
            name, metadata={"weight_kind": weighted.weight_kind}
        )
        adjacency = replace(weighted, edges=weighted.edges.select("*", weight_col))
    return adjacency.edges.select("pos", "src", "dst", *weightings)


CSR_WEIGHTS_SQL = f"""{SOCIAL_SQL}
SELECT pos, src, dst, CAST(messages AS BIGINT) AS integer_weight, strength AS double_weight,
       CAST(1 AS DOUBLE) AS unit_weight
FROM slots
"""


def unit_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a weight of 1 to every edge of an unweighted adjacency."""
    return (
        build_adjacency(JobContext(spark, data_dir).social())
        .coo()
        .select("pos", "weight")
    )


UNIT_WEIGHTS_SQL = f"{SOCIAL_SQL} SELECT pos, CAST(1 AS DOUBLE) AS weight FROM slots"


def coo_edge_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the edges as CSR, then rebuild the COO edge index and keys from the saved data alone."""
    ctx = JobContext(spark, data_dir, out_dir)
    stored = AdjacencyStore(spark, ctx.out_dir).save(
        build_adjacency(ctx.graph([KNOWS]))
    )
    return stored.expand().withColumnsRenamed(
        {"src_vkey": "from_id", "dst_vkey": "to_id"}
    )


COO_EDGE_INDEX_SQL = f"{SOCIAL_SQL} SELECT pos, src, dst, from_id, to_id FROM slots"
