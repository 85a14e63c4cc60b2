"""Helpers for generating synthetic social graphs and measuring a job's shuffle and write volume."""

from __future__ import annotations

import random
from collections.abc import Callable
from typing import Any


def circles(num_vertices: int) -> list[tuple[int, int]]:
    """Generate random edges: per vertex, six within its community of 20 and two to any vertex."""
    rng = random.Random(0)
    vertex_ids = list(range(num_vertices))
    rng.shuffle(vertex_ids)
    return [
        (src, dst)
        for i, src in enumerate(vertex_ids)
        for dst in (
            *rng.sample(vertex_ids[i - i % 20 :][:20], 6),
            *rng.sample(vertex_ids, 2),
        )
    ]


def measure_bytes_written(spark, job: Callable[[], Any]) -> tuple[Any, int]:
    """Run the job and return its result and total shuffle write, disk spill and output bytes."""
    return _measure_stage_metrics(
        spark, job, "shuffleWriteBytes", "diskBytesSpilled", "outputBytes"
    )


def measure_rows_shuffled(spark, job: Callable[[], Any]) -> tuple[Any, int]:
    """Run the job and return its result and the number of shuffle records written."""
    return _measure_stage_metrics(spark, job, "shuffleWriteRecords")


def _measure_stage_metrics(
    spark, job: Callable[[], Any], *metrics: str
) -> tuple[Any, int]:
    scala_sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm

    def list_stages():
        scala_sc.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
        stages_newest_first = scala_sc.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        return jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages_newest_first)

    spark.range(1).collect()
    baseline_stage_id = list_stages()[0].stageId()
    result = job()
    total = 0
    for stage in list_stages():
        if stage.stageId() <= baseline_stage_id:
            return result, total
        total += sum(getattr(stage, name)() for name in metrics)
    raise AssertionError("the job had more stages than Spark remembers")
