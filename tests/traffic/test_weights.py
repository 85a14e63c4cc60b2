"""Tests that the weight model shuffles edge properties once per join and never shuffles features."""

from __future__ import annotations

import pytest

from edgeloom.jobs.learning import edge_strength_regression
from tests.support import plan_of, recorded_writes


@pytest.mark.usefixtures("as_on_a_cluster")
def test_validates_endpoints_by_lookup_and_computes_features_after_last_shuffle(
    spark, awkward
):
    with recorded_writes() as writes:
        edge_strength_regression(spark, awkward)
    (plan,) = (plan_of(df) for df, _ in writes if "value0" in df.columns)
    assert "LeftSemi" not in plan
    assert "LOG1P" not in plan.partition("Exchange")[2].upper()
