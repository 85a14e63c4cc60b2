"""Check that jobs without reference SQL scale and return the same rows with broadcasts disabled."""

from __future__ import annotations

import pytest

from edgeloom.jobs import get_all_jobs, get_reference_sql
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_matches_sql,
    assert_plans_scale,
    assert_same_rows,
    recorded_writes,
    rows_of,
    running,
    settings,
)

JOBS = {name: job for name, job in get_all_jobs().items() if not get_reference_sql(job)}
LOOPS_WITH_SQL = [
    "bounded_reach",
    "earliest_arrival",
    "feature_propagation",
    "graph_network_inference",
]

# Compare keys only: fitted weights, merged sketches and replay batches depend on partitioning.
KEY_COMPARISON_JOBS = {
    "anomalous_vertices",
    "edge_strength_regression",
    "hetero_node_classification",
    "node_classification",
    "node_embeddings",
}


@pytest.fixture(scope="module")
def usual(spark, awkward) -> dict[str, list[tuple]]:
    with running(spark, JOBS.values(), awkward) as futures:
        return {name: rows_of(future.result()) for name, future in futures.items()}


@pytest.fixture(scope="module")
def runs(spark, awkward, usual):
    jobs = [*JOBS.values(), *map(get_all_jobs().get, LOOPS_WITH_SQL)]
    with settings(spark, CLUSTER_LIKE_SETTINGS), recorded_writes() as writes:
        with running(spark, jobs, awkward) as futures:
            yield futures, writes


@pytest.mark.parametrize("name", JOBS)
def test_rows_match_baseline(usual, runs, name):
    rows = rows_of(runs[0][name].result())
    num_columns = 1 if name in KEY_COMPARISON_JOBS else None
    assert_same_rows(
        [row[:num_columns] for row in rows], [row[:num_columns] for row in usual[name]]
    )


@pytest.mark.parametrize("name", LOOPS_WITH_SQL)
def test_iterative_job_matches_reference_sql(runs, awkward, name):
    assert_matches_sql(
        runs[0][name].result(), awkward, get_reference_sql(get_all_jobs()[name])
    )


def test_all_query_plans_scale(runs):
    futures, writes = runs
    result_dfs = [future.result() for future in futures.values()]
    assert_plans_scale([*result_dfs, *(df for df, _ in writes)])
