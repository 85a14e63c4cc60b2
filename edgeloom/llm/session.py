"""Spark session defaults for processing text corpora."""

from __future__ import annotations

from pyspark.sql import SparkSession

from edgeloom.session import apply_defaults

_TEXT_SETTINGS = {
    # With ICU case mappings, the first ``lower`` call on each executor builds a table of all code
    # points, which can block its tasks for more than a minute.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Several copies of a batch are held off-heap, and 10,000 documents can be very large.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20),
}


def apply_corpus_defaults(spark: SparkSession) -> SparkSession:
    """Apply defaults for skewed joins and text processing without overriding user settings."""
    for name, value in _TEXT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return apply_defaults(spark)
