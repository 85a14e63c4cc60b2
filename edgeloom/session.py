"""Spark session defaults for graph workloads."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_QUERY_SETTINGS = {
    # Without this, AQE does not split a hub's skewed join partition when the next step groups by
    # the same key, which is typical of graph queries.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A hub's rows compress well, so the default thresholds can miss its skewed partition.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Use a shuffled hash join, which avoids sorting edges, if all vertex partitions fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The default state store keeps all streaming state on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column slows down loops that build many plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs repeatedly reuse the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply graph workload defaults without overriding explicitly configured settings."""
    for key, value in _QUERY_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def defaults_within(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping any that are already configured."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` under ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("edgeloom")
    if master:
        builder = builder.master(master)
    builder = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})})
    return apply_defaults(builder.getOrCreate())
