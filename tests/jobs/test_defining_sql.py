"""Check that every job with reference SQL matches its result and uses scalable query plans."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from edgeloom.jobs import get_all_jobs, get_reference_sql
from tests.support import (
    assert_matches_sql,
    assert_plans_scale,
    recorded_writes,
    running,
)

JOBS = {name: job for name, job in get_all_jobs().items() if get_reference_sql(job)}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def runs(request, spark):
    """Run all jobs on one dataset and record the tables they write."""
    folder = request.getfixturevalue(request.param)
    with recorded_writes() as writes, running(spark, JOBS.values(), folder) as futures:
        yield SimpleNamespace(folder=folder, results=futures, writes=writes)


@pytest.mark.parametrize("name", JOBS)
def test_result_matches_reference_sql(runs, name):
    assert_matches_sql(
        runs.results[name].result(), runs.folder, get_reference_sql(JOBS[name])
    )


def test_all_query_plans_are_scalable(runs):
    result_dfs = [future.result() for future in runs.results.values()]
    assert_plans_scale([*result_dfs, *(df for df, _ in runs.writes)])
