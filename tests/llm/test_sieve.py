"""Tests that the Bloom filter has no false negatives, even when saturated."""

from __future__ import annotations

import pytest

from edgeloom.llm import sieve
from tests.support import rows_of


@pytest.mark.parametrize(("words", "most_suspects"), [(2**19, 410), (2, 4000)])
def test_prefilter_splits_rows_without_false_negatives(
    spark, monkeypatch, words, most_suspects
):
    monkeypatch.setattr(sieve, "_WORDS", words)
    df = spark.range(4001).selectExpr("nullif(id, 4000) AS id")
    candidates, unmatched = map(
        rows_of,
        sieve.prefilter_by_key(df, df.filter("id % 10 = 0 OR id IS NULL"), "id"),
    )
    assert {(n,) for n in range(0, 4000, 10)} <= set(candidates) and len(
        candidates
    ) <= most_suspects
    assert (None,) in unmatched and len(candidates + unmatched) == len(
        set(candidates + unmatched)
    ) == 4001
