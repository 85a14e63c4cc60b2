"""Jobs return the same result when shuffle output and cached partitions are lost mid-run."""

from __future__ import annotations

from contextlib import contextmanager
from threading import Event, Thread

import pytest

from edgeloom.jobs import adjacency, get_reference_sql, ids, paths
from tests.support import assert_matches_sql


@contextmanager
def losing_executors(spark):
    """Simulate executor loss once per Spark job by dropping shuffle output and cached RDDs."""
    sc = spark.sparkContext
    stop_event = Event()
    affected_job_ids = []
    spark_env = sc._jsc.sc().env()

    def simulate_executor_loss() -> None:
        while not stop_event.wait(0.01):
            job_id = max(sc.statusTracker().getActiveJobsIds(), default=None)
            if job_id is None or job_id in affected_job_ids:
                continue
            affected_job_ids.append(job_id)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in sc._jsc.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    fault_injector = Thread(target=simulate_executor_loss)
    fault_injector.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "job", [adjacency.csr_build, ids.edge_ids, paths.earliest_arrival]
)
def test_executor_loss_does_not_change_result(spark, awkward, job):
    with losing_executors(spark) as affected_job_ids:
        assert_matches_sql(job(spark, awkward), awkward, get_reference_sql(job))
    assert affected_job_ids
