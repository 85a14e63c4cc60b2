"""Pathfinding and reachability jobs on the social graph."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from edgeloom.algorithms import spreading
from edgeloom.algorithms.paths import find_shortest_path_costs, find_shortest_paths
from edgeloom.algorithms.reach import compute_bounded_reach
from edgeloom.jobs.network import SOCIAL_SQL, JobContext

SPREAD_START = datetime(2024, 1, 1)


def shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find an unweighted shortest path for each requested pair of persons."""
    ctx = JobContext(spark, data_dir)
    paths = find_shortest_paths(ctx.keyed(), _read_path_requests(ctx))
    return paths.selectExpr("request AS request_id", "hops", "path")


def cheapest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum total reply latency between each requested pair of persons."""
    ctx = JobContext(spark, data_dir)
    paths = find_shortest_path_costs(
        ctx.keyed(ties=["latency"]), _read_path_requests(ctx), weight="latency"
    )
    return paths.selectExpr("request AS request_id", "cost AS total_latency", "hops")


def bounded_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count persons reachable from each request's source over unmuted edges within ``max_hops``."""
    ctx = JobContext(spark, data_dir)
    unmuted_graph = ctx.keyed(ties=["muted"]).where_edges("muted IS NOT TRUE")
    return compute_bounded_reach(
        unmuted_graph, _read_path_requests(ctx)
    ).withColumnRenamed("request", "request_id")


BOUNDED_REACH_SQL = f"""{SOCIAL_SQL},
walk(request_id, person_id, hops_left) AS (
    SELECT request_id, from_id, coalesce(max_hops, 0) FROM path_requests
    WHERE from_id IN (SELECT person_id FROM persons)
    UNION
    SELECT request_id, to_id, hops_left - 1 FROM walk JOIN ties ON from_id = person_id
    WHERE hops_left > 0 AND muted IS NOT TRUE)
SELECT request_id, count(DISTINCT person_id) AS reached_count,
       count(*) FILTER (person_id = to_id) > 0 AS target_reached
FROM path_requests LEFT JOIN walk USING (request_id) GROUP BY request_id
"""


def nearest_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest verified person and the hop distance from them for each person."""
    graph = JobContext(spark, data_dir).keyed(["verified"])
    nearest_sources = spreading.find_nearest_source(graph, "verified")
    return nearest_sources.toDF("person_id", "hops", "source_id")


def earliest_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest arrival time at each person over time-respecting paths.

    Paths start from the verified persons at ``SPREAD_START``.
    """
    graph = JobContext(spark, data_dir).keyed(["verified"], ["created_at"])
    graph = replace(graph, edges=graph.edges.withColumnRenamed("created_at", "time"))
    arrivals = spreading.earliest_arrival(graph, "verified", SPREAD_START)
    return arrivals.withColumnRenamed("id", "person_id")


EARLIEST_ARRIVAL_SQL = f"""{SOCIAL_SQL},
visits(person_id, visited_at) AS (
    SELECT person_id, TIMESTAMP '{SPREAD_START}' FROM persons WHERE verified
    UNION
    SELECT to_id, created_at FROM visits JOIN ties ON from_id = person_id
    WHERE created_at >= visited_at)
SELECT person_id, min(visited_at) AS reached_at
FROM persons LEFT JOIN visits USING (person_id) GROUP BY person_id
"""


def _read_path_requests(ctx: JobContext) -> DataFrame:
    return ctx.table("path_requests").selectExpr(
        "request_id AS request", "from_id AS src", "to_id AS dst", "max_hops"
    )
