"""Jobs that transform the social graph."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from edgeloom.jobs.network import KNOWS, SOCIAL_SQL, JobContext
from edgeloom.operators import transforms
from edgeloom.operators.adjacency import build_adjacency, resolve_graph
from edgeloom.plans.combine import union_labelled

SNAPSHOT_CUTOFFS = (date(2023, 1, 1), date(2024, 1, 1), date(2025, 1, 1))


def csr_reverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose the CSR adjacency, keeping forward positions so edge features can be shared."""
    transposed = transforms.transpose(
        build_adjacency(JobContext(spark, data_dir).graph([KNOWS]))
    )
    return (
        transposed.edges_with_ranges()
        .select("pos", "src", "dst", "forward_pos", "row_start", "row_end")
        .toDF("reverse_pos", "dst", "src", "pos", "col_start", "col_end")
    )


CSR_REVERSE_SQL = f"""{SOCIAL_SQL}
SELECT row_number() OVER (ORDER BY dst, src, edge_id) - 1 AS reverse_pos, dst, src, pos,
       rank() OVER (ORDER BY dst) - 1 AS col_start, count(*) OVER (ORDER BY dst) AS col_end
FROM slots
"""


def csr_undirected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all edges between two persons into a symmetric pair, weighted by message count."""
    _, relations = resolve_graph(JobContext(spark, data_dir).social(weight="messages"))
    edges = transforms.symmetrise(relations[KNOWS]).edges_with_ranges()
    return edges.select(
        "pos", "src", "dst", "row_start", "merged_edges", "weight", "mutual"
    )


CSR_UNDIRECTED_SQL = f"""{SOCIAL_SQL},
merged AS (
    SELECT src, dst, count(*) AS merged_edges,
           CAST(coalesce(sum(messages), 0) AS BIGINT) AS weight, count(DISTINCT way) = 2 AS mutual
    FROM (SELECT src, dst, messages, 1 AS way FROM ties
          UNION ALL SELECT dst, src, messages, 2 FROM ties)
    WHERE src <> dst GROUP BY src, dst)
SELECT row_number() OVER (ORDER BY src, dst) - 1 AS pos, src, dst,
       rank() OVER (ORDER BY src) - 1 AS row_start, merged_edges, weight, mutual
FROM merged
"""


def induced_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract persons aged 18 to 39 and their unmuted edges, with their parent graph indices."""
    adjacency = build_adjacency(JobContext(spark, data_dir).social(["age"], ["muted"]))
    subgraph = transforms.induced_subgraph(
        adjacency, "age >= 18 AND age <= 39", "muted IS NOT TRUE"
    )
    return union_labelled(
        "component",
        {
            "node": subgraph.sources.rows.selectExpr(
                "vid AS idx", "parent_vid AS parent_idx"
            ),
            "edge": subgraph.edges.selectExpr(
                "pos AS idx", "parent_pos AS parent_idx", "src", "dst"
            ),
        },
    )


INDUCED_SUBGRAPH_SQL = f"""{SOCIAL_SQL},
kept AS (
    SELECT row_number() OVER (ORDER BY vid) - 1 AS idx, vid FROM people WHERE age BETWEEN 18 AND 39)
SELECT 'edge' AS component, row_number() OVER (ORDER BY pos) - 1 AS idx, pos AS parent_idx,
       s.idx AS src, d.idx AS dst
FROM slots JOIN kept s ON s.vid = slots.src JOIN kept d ON d.vid = slots.dst
WHERE muted IS NOT TRUE
UNION ALL SELECT 'node', idx, vid, NULL, NULL FROM kept
"""


def snapshot_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's vertex id and CSR offsets as of each yearly snapshot cutoff."""
    persons, knows = JobContext(spark, data_dir).tables("persons", "knows")
    snapshots = transforms.snapshot_offsets(
        persons.selectExpr("person_id AS id", "joined_at AS since"),
        knows.selectExpr("from_id AS src", "to_id AS dst", "created_at AS since"),
        SNAPSHOT_CUTOFFS,
    )
    return snapshots.withColumnRenamed("id", "person_id")


SNAPSHOT_OFFSETS_SQL = " UNION ALL ".join(
    f"""(WITH present AS (SELECT person_id FROM persons WHERE joined_at < DATE '{cutoff}'),
         formed AS (SELECT from_id FROM knows WHERE created_at < DATE '{cutoff}'
                    AND to_id IN (SELECT person_id FROM present))
         SELECT DATE '{cutoff}' AS cutoff, person_id,
                row_number() OVER (ORDER BY person_id) - 1 AS vid, out_degree,
                CAST(sum(out_degree) OVER (ORDER BY person_id) - out_degree AS BIGINT) AS row_start
         FROM (SELECT person_id, count(from_id) AS out_degree
               FROM present LEFT JOIN formed ON from_id = person_id GROUP BY person_id))"""
    for cutoff in SNAPSHOT_CUTOFFS
)
