"""Tests that a salted join with all_keys=True shuffles each side once."""

from __future__ import annotations

from pyspark.sql import functions as F

from edgeloom.plans import tiles
from edgeloom.sources.frames import create_small_df
from tests.support import rows_of
from tests.test_plans import largest_partition_fraction
from tests.traffic.meter import measure_rows_shuffled


def test_hot_key_is_salted_and_unmatched_key_is_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(tiles, "MATCHES_PER_TILE", 50)
    keys = [None, *range(3, 100), *[1] * 1000, *[2] * 1000]
    left_df = create_small_df(spark, enumerate(keys), "a bigint, key bigint")
    right_df = spark.range(1, 100).selectExpr("nullif(id, 2) AS key")
    key_counts = [
        (1, 1000, 1001),
        (2, 0, 1000),
        *((key, 1, 2) for key in range(3, 100)),
    ]
    key_counts_df = create_small_df(
        spark, key_counts, "key bigint, matches bigint, rows bigint"
    )
    joined_df = tiles.salted_join(
        left_df, right_df, "key", key_counts_df, 1097, all_keys=True
    )
    actual, rows_shuffled = measure_rows_shuffled(spark, lambda: rows_of(joined_df))
    assert actual == sorted(
        (key, i) for i, key in enumerate(keys) if key not in (None, 2)
    )
    assert rows_shuffled < 1300
    assert largest_partition_fraction(joined_df, F.spark_partition_id()) < 0.6
