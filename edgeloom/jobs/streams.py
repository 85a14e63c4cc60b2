"""Jobs that replay a table as a stream of micro-batches, restarting after each batch.

Each job returns the table maintained by its consumer. To process a live source instead, pass that
source to the same consumer's ``start``.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from edgeloom.jobs.network import SOCIAL_SQL, TIE_CHANGES, JobContext
from edgeloom.jobs.upkeep import CURRENT_TIES_SQL
from edgeloom.plans.combine import union_all
from edgeloom.streaming.activity import HourlyCounts, HeavyHitterTracker, MutualEdges
from edgeloom.streaming.ingest import EdgeIngest, VertexRegistry
from edgeloom.streaming.replay import replay
from edgeloom.streaming.structure import IncrementalComponents, IncrementalDegrees

RECIPROCATION_WINDOW = timedelta(hours=24)
HUB_SHARE = 0.002
HUB_COUNT_ERROR = 0.0005


def stream_edge_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve streamed edges to dense ids and store or quarantine each edge exactly once."""
    ctx = JobContext(spark, data_dir, out_dir)
    consumer = replay(
        ctx.table("knows").select("edge_id", "from_id", "to_id", "strength"),
        partial(EdgeIngest, ctx.out_dir, ctx.vertices("persons"), "from_id", "to_id"),
    )
    stored_edges = consumer.table("edges").selectExpr("*", "'stored' AS status")
    all_edges = union_all([stored_edges, consumer.table("quarantine")])
    return all_edges.select("edge_id", "status", "src", "dst", "strength")


STREAM_EDGE_INGEST_SQL = f"""{SOCIAL_SQL}
SELECT edge_id,
       CASE WHEN k.from_id IS NULL OR k.to_id IS NULL THEN 'null_end'
            WHEN src IS NULL THEN 'unknown_end' ELSE 'stored' END AS status,
       src, dst, k.strength
FROM knows k LEFT JOIN ties USING (edge_id)
"""


def stream_vertex_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign the next available ids to new persons in the update feed, preserving existing ids."""
    ctx = JobContext(spark, data_dir, out_dir)
    registry = replay(
        ctx.table("person_updates").select("person_id"),
        partial(VertexRegistry, ctx.out_dir, ctx.vertices("persons"), "person_id"),
    )
    is_new_expr = f"vid >= {registry.initial_table('ids').count()}"
    return registry.table("ids").selectExpr(
        "vkey AS person_id",
        f"{is_new_expr} AS is_new",
        f"IF({is_new_expr}, NULL, vid) AS base_vid",
        "vid",
    )


def stream_live_degrees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally maintain each person's degrees as edges are inserted, updated and deleted."""
    ctx = JobContext(spark, data_dir, out_dir)
    consumer = replay(
        ctx.table("knows_changes").drop("strength"),
        partial(IncrementalDegrees, ctx.out_dir, ctx.social(), TIE_CHANGES),
    )
    return consumer.table("degrees").withColumnRenamed("id", "person_id")


STREAM_LIVE_DEGREES_SQL = f"""
WITH {CURRENT_TIES_SQL},
valid AS (
    FROM current_ties
    WHERE from_id IN (SELECT person_id FROM persons) AND to_id IN (SELECT person_id FROM persons))
SELECT person_id, (SELECT count(*) FROM valid WHERE from_id = person_id) AS out_degree,
       (SELECT count(*) FROM valid WHERE to_id = person_id) AS in_degree
FROM persons
"""


def stream_components(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally maintain each person's connected component as new edges arrive."""
    ctx = JobContext(spark, data_dir, out_dir)
    consumer = replay(
        _read_added_ties(ctx).select("src", "dst"),
        partial(IncrementalComponents, ctx.out_dir, ctx.keyed()),
    )
    initial_components = consumer.initial_table("components").toDF(
        "person_id", "initial_component_id"
    )
    return initial_components.join(
        consumer.table("components").toDF("person_id", "component_id"), "person_id"
    )


def stream_hourly_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count distinct changes, edges and sources per hour and operation, including all late data."""
    ctx = JobContext(spark, data_dir, out_dir)
    distinct_cols = {
        "change_count": "change_id",
        "edge_count": "edge_id",
        "source_count": "from_id",
    }
    changes = ctx.table("knows_changes")
    consumer = replay(
        changes.selectExpr(
            "changed_at AS time", "op AS group", *distinct_cols.values()
        ),
        partial(HourlyCounts, spark, ctx.out_dir, distinct_cols),
    )
    return consumer.table("hours").withColumnRenamed("group", "op")


STREAM_HOURLY_CHANGES_SQL = """
SELECT date_trunc('hour', changed_at) AS hour_start, op, count(DISTINCT change_id) AS change_count,
       count(DISTINCT edge_id) AS edge_count, count(DISTINCT from_id) AS source_count
FROM knows_changes GROUP BY ALL
"""


def stream_mutual_edges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find new edges that are reciprocated within 24 hours."""
    ctx = JobContext(spark, data_dir, out_dir)
    consumer = replay(
        _read_added_ties(ctx),
        partial(MutualEdges, spark, ctx.out_dir, RECIPROCATION_WINDOW),
    )
    return consumer.table("pairs").toDF(
        "first_change_id", "reply_change_id", "from_id", "to_id", "delay_micros"
    )


STREAM_MUTUAL_EDGES_SQL = f"""
WITH added AS (SELECT DISTINCT * FROM knows_changes WHERE op = 'add' AND from_id <> to_id)
SELECT a.change_id AS first_change_id, b.change_id AS reply_change_id, a.from_id, a.to_id,
       epoch_us(b.changed_at) - epoch_us(a.changed_at) AS delay_micros
FROM added a JOIN added b ON b.from_id = a.to_id AND b.to_id = a.from_id
WHERE (a.changed_at, a.change_id) < (b.changed_at, b.change_id)
  AND delay_micros <= {RECIPROCATION_WINDOW // timedelta(microseconds=1)}
"""


def stream_hub_watch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect heavy hitters: ids that are the source or destination of at least 0.2% of edges."""
    ctx = JobContext(spark, data_dir, out_dir)
    tracker = replay(
        ctx.table("knows").selectExpr("from_id AS src", "to_id AS dst"),
        partial(HeavyHitterTracker, spark, ctx.out_dir, HUB_COUNT_ERROR),
    )
    return tracker.hubs(HUB_SHARE).toDF("side", "person_id", "estimated_edges")


def _read_added_ties(ctx: JobContext) -> DataFrame:
    added_edges = ctx.table("knows_changes").filter("op = 'add'")
    return added_edges.select("change_id", "from_id", "to_id", "changed_at").toDF(
        "id", "src", "dst", "time"
    )
