"""Materialization of intermediate results in the cluster's shared folder.

Writing a result as Parquet truncates its lineage, protects it from executor loss and gives Spark
accurate size statistics, so it is broadcast only when it is actually small.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edgeloom import files
from edgeloom.session import defaults_within

# Checkpoint interval for loops whose steps can be chained. Bounds plan size and lineage depth.
STEPS_PER_WRITE = 5

_MAX_PARTS = 24
_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Scratch tables are mostly ids, for which dictionary encoding is slow and hides the in-memory size.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

# Bucketed tables replace a shuffle of wide rows, so optimise them for size.
_BUCKET_OPTIONS = {
    **_WRITE_OPTIONS,
    "parquet.enable.dictionary": "true",
    "parquet.writer.version": "v2",
}

# Without this, a completed step's shuffle files stay on disk until a later garbage collection.
_PROMPT_SHUFFLE_CLEANUP = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions fall back to a temp folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {_SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="edgeloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(
    spark: SparkSession, label: str, outlives_scope: bool = False
) -> str:
    """Return a unique, unused path in the shared folder."""
    scope = None if outlives_scope else _scope_folder.get()
    parent = (
        scope
        or f"{get_shared_folder(spark)}/edgeloom-{spark.sparkContext.applicationId}"
    )
    return f"{parent}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store scratch tables created in this context in a new folder that is deleted on exit.

    Save results before exiting, since DataFrames created in the context may read those tables.
    """
    folder = new_scratch_path(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        _delete_scratch_folder(spark, folder)


@contextmanager
def draft_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new staging folder. Any files not moved out of it are deleted on exit."""
    folder = f"{parent}/{uuid4().hex}"
    try:
        yield folder
    finally:
        _delete_scratch_folder(spark, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and return a scan of the result."""
    return materialize_with_metrics(rows)[0]


def materialize_ordered(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but each scan task reads consecutive rows from a single partition."""
    path = new_scratch_path(rows.sparkSession, "runs")
    scan, _ = _write(rows, path, {})
    per_file_scan = (
        _session_without_file_packing(rows.sparkSession)
        .read.schema(scan.schema)
        .parquet(path)
    )
    # A union inherits the session of its left side; the empty left side is then optimised away.
    return scan.limit(0).union(per_file_scan)


def materialize_with_metrics(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate SQL aggregates over them in the same pass."""
    return _write(rows, new_scratch_path(rows.sparkSession, "scratch"), metrics)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize a multi-step computation and delete its scratch tables and shuffle files."""
    path = new_scratch_path(spark, "result")
    with scratch_scope(spark), defaults_within(spark, _PROMPT_SHUFFLE_CLEANUP):
        return _write(compute(), path, {})[0]


class LoopState:
    """A state table rewritten on every iteration. Only the latest version is kept on disk."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self._path: str | None = None

    def advance(self, rows: DataFrame, **metrics: str) -> dict[str, Any]:
        """Replace the state with ``rows`` and return the SQL ``metrics`` computed over them."""
        spark = rows.sparkSession
        previous_path = self._path
        self._path = new_scratch_path(spark, "step")
        self.rows, metric_values = _write(rows, self._path, metrics)
        if previous_path:
            _delete_scratch_folder(spark, previous_path)
        return metric_values

    def discard(self) -> None:
        """Delete the stored state. Call only after its last read."""
        if self._path:
            _delete_scratch_folder(self.rows.sparkSession, self._path)


class DeltaLog:
    """A table to which each iteration appends only the rows it changed."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: list[str] = []
        self._schema: StructType | None = None

    @property
    def rows(self) -> DataFrame:
        """A single scan of all appended rows."""
        return self._spark.read.schema(self._schema).parquet(*self._paths)

    @property
    def is_fragmented(self) -> bool:
        """Whether the table has too many parts and should be compacted with ``replace``."""
        return len(self._paths) > _MAX_PARTS

    def append(
        self, rows: DataFrame, **metrics: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Append ``rows`` and return a scan of only those rows, with their SQL ``metrics``."""
        path = new_scratch_path(self._spark, "part")
        result = _write(rows, path, metrics)
        self._paths.append(path)
        self._schema = rows.schema
        return result

    def replace(self, rows: DataFrame) -> None:
        """Write ``rows`` as the only part and delete all earlier parts."""
        self.append(rows)
        *previous_paths, latest_path = self._paths
        self._paths = [latest_path]
        for path in previous_paths:
            _delete_scratch_folder(self._spark, path)


class BucketedTable:
    """Stored ``rows`` that Spark can group and join by ``key`` without a shuffle."""

    def __init__(self, rows: DataFrame, key: str, bucket_count: int, order: str):
        spark = rows.sparkSession
        table_name = f"edgeloom_{uuid4().hex}"
        self._path = new_scratch_path(spark, "buckets")
        fs, hadoop_path = files.resolve_hadoop_path(spark, self._path)
        # Zstandard has a high per-column startup cost, and Parquet already encodes numbers well.
        codec = "zstd" if "binary" in dict(rows.dtypes).values() else "snappy"
        writer = rows.write.format("parquet").options(
            compression=codec, **_BUCKET_OPTIONS
        )
        # Bucketing requires a catalog table, but the scan stays valid after the table is dropped.
        try:
            writer.bucketBy(bucket_count, key).sortBy(order).saveAsTable(
                table_name, path=fs.makeQualified(hadoop_path).toString()
            )
            self.rows = spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def discard(self) -> None:
        """Delete the stored rows. Call only after their last read."""
        _delete_scratch_folder(self.rows.sparkSession, self._path)


def _write(
    rows: DataFrame, path: str, metrics: dict[str, str]
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(F.expr(f"{sql} AS {name}") for name, sql in metrics.items())
        )
    rows.write.options(**_WRITE_OPTIONS).parquet(path)
    scan = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return scan, observation.get if metrics else {}


@lru_cache(maxsize=4)
def _session_without_file_packing(spark: SparkSession) -> SparkSession:
    """Return a cloned session whose scans never pack multiple files into one task."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set("spark.sql.files.openCostInBytes", "1t")
    return session


def _delete_scratch_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder that this module created, e.g. via ``new_scratch_path``."""
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
