"""Utilities for running this package's Python code on executors over size-bounded Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from threading import Lock
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from edgeloom import files
from edgeloom.plans.scratch import new_scratch_path

Item = TypeVar("Item")

# Approximate bytes of text a task processes at a time, regardless of the input batch size.
BYTES_PER_SLICE = 2**19

_ARCHIVE_NAME = "edgeloom-code.zip"
_ship_package_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on every executor, once per application."""
    with _ship_package_lock:
        if any(path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles):
            return
        package = Path(__file__).parents[1]
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        path = f"{new_scratch_path(spark, 'code', outlives_scope=True)}/{_ARCHIVE_NAME}"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))


def trigger_executor_gc(spark: SparkSession) -> None:
    """Request JVM garbage collection on the executors to release unused heap to the OS.

    Otherwise the JVM retains the heap allocated for earlier shuffles, leaving less memory for
    Python workers. This is best effort: correctness does not depend on reaching every executor.
    """
    slots = spark.sparkContext.defaultParallelism
    gc_df = spark.range(slots, numPartitions=slots).selectExpr(
        "reflect('java.lang.System', 'gc')"
    )
    gc_df.write.format("noop").mode("append").save()


def slice_by_bytes(
    values: pa.Array, target_bytes: int = BYTES_PER_SLICE
) -> Iterator[slice]:
    """Return slices of about ``target_bytes`` over a string or binary array, keeping values whole."""
    sizes = pc.binary_length(values).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(values)]))


def batch_by_size(
    items: Iterable[Item], get_size: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += get_size(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def map_values(
    spark: SparkSession,
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``func`` to slices of a non-null string or binary column using an Arrow UDF."""
    ship_package(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                func(batch[batch_slice]) for batch_slice in slice_by_bytes(batch)
            )
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark doesn't inline it into every expression that uses it.
    return F.arrow_udf(apply, return_type).asNondeterministic()(column)
