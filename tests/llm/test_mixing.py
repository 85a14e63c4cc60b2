"""Tests that raked sampling rates meet the marginal targets and that samples follow those rates."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from edgeloom.llm.mixing import (
    MarginalTarget,
    MixtureSampler,
    topic_by_keywords,
    word_count,
)
from edgeloom.sources.frames import create_small_df
from tests.llm.corpora import create_texts_df, with_clashing_columns
from tests.support import rows_of

SCHEMA = "doc_id bigint, source string, lang string, topic int, n_tokens bigint"
MARGINS = [
    MarginalTarget("source", exponent=0),
    MarginalTarget("lang", {"en": 0.5, "de": 0.3}),
    MarginalTarget("topic", {1: 0.4, 2: 0.6}),
]


@pytest.fixture(scope="module")
def corpus(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(40_000):
        source = rng.choices(["web", "books", "news"], [6, 2, 2])[0]
        lang = rng.choices(
            ["en", "de", None], [8, 1, 1] if source == "web" else [2, 2, 1]
        )[0]
        rows.append(
            (doc_id, source, lang, rng.choice([1, 1, 2]), rng.randrange(1, 200))
        )
    return create_small_df(spark, rows, SCHEMA)


def sum_tokens_by(rows, group_column: str, weight_column: str) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row[group_column]] += row[weight_column] * row.n_tokens
    return totals


@pytest.mark.parametrize(("budget", "max_epochs"), [(0.2, 1), (0.45, 1), (1.5, 8)])
def test_expected_and_sampled_tokens_meet_marginal_targets(corpus, budget, max_epochs):
    rows = MixtureSampler(MARGINS, budget, max_epochs).decide(corpus).collect()
    token_budget = budget * sum(row.n_tokens for row in rows)
    targets = {
        "source": dict.fromkeys(["web", "books", "news"], 1 / 3),
        "lang": {"en": 0.5, "de": 0.3, None: 0.2},
        "topic": {1: 0.4, 2: 0.6},
    }
    for column, shares in targets.items():
        expected = {value: share * token_budget for value, share in shares.items()}
        assert sum_tokens_by(rows, column, "rate") == pytest.approx(expected, rel=1e-3)
        assert sum_tokens_by(rows, column, "copies") == pytest.approx(
            expected, rel=0.07
        )
    assert all(
        abs(row.copies - row.rate) < 1 and row.copies <= max_epochs for row in rows
    )


def test_rates_are_products_of_one_factor_per_margin(corpus):
    decisions_df = MixtureSampler(MARGINS, 0.1).decide(corpus).filter("topic = 1")
    rates = {
        (s, lang): r
        for s, lang, r in decisions_df.select("source", "lang", "rate")
        .distinct()
        .collect()
    }
    assert rates["web", "en"] / rates["web", "de"] == pytest.approx(
        rates["news", "en"] / rates["news", "de"]
    )


def test_sample_depends_on_seed_but_not_partitioning(corpus):
    sampled_rows = rows_of(MixtureSampler(MARGINS, 0.2).draw(corpus))
    assert sampled_rows == rows_of(
        MixtureSampler(MARGINS, 0.2).draw(corpus.repartition(3))
    )
    assert sampled_rows != rows_of(MixtureSampler(MARGINS, 0.2, seed=1).draw(corpus))


def test_fully_samples_scarce_source_and_excludes_zero_share_source(spark):
    rows = [
        (1, "big", None, 0, 890),
        (2, "small", None, 0, 10),
        (3, "spam", None, 0, 100),
    ]
    margin = MarginalTarget("source", {"spam": 0, "absent": 0.2}, exponent=0)
    decisions_df = MixtureSampler([margin], 0.455, tolerance=1e-9).decide(
        create_small_df(spark, rows, SCHEMA)
    )
    assert dict(rows_of(decisions_df, "doc_id", "rate")) == pytest.approx(
        {1: 0.5, 2: 1.0, 3: 0.0}
    )


def test_warns_on_conflicting_margins_and_rejects_too_many_cells(spark):
    correlated_df = create_small_df(
        spark, [(1, "a", "en", 0, 50), (2, "b", "de", 0, 50)], SCHEMA
    )
    margins = [
        MarginalTarget("source", {"a": 0.9}),
        MarginalTarget("lang", {"en": 0.1}),
    ]
    with pytest.warns(UserWarning, match="missed"):
        MixtureSampler(margins).decide(correlated_df)
    with pytest.raises(ValueError, match="combinations"):
        MixtureSampler(margins, max_cells=1).decide(correlated_df)


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    rows = [
        (None, None, None, None, 5),
        *[(1, "a", "en", 1, 5)] * 2,
        (2, "b", "en", 1, None),
    ]
    docs_df = with_clashing_columns(
        create_small_df(spark, [*rows, (3, "b", "en", 1, -4)], SCHEMA)
    )
    sampler = MixtureSampler(
        [MarginalTarget("source"), MarginalTarget("lang")], budget=2, max_epochs=2
    )
    decisions = rows_of(sampler.decide(docs_df), "doc_id", "copies", "copies_0")
    assert decisions == [
        (key, n, "copies") for key, n in [(1, 2), (1, 2), (2, 0), (3, 0), (None, 2)]
    ]
    assert sampler.draw(docs_df).columns == docs_df.columns
    assert sampler.draw(docs_df).count() == 6


def test_topics_and_word_counts(spark):
    keywords = {"sport": ["goal", "match"], "food": ["soup", "salt"]}
    texts_df = create_texts_df(
        spark, enumerate([None, "SOUP\n goal", "salt soup goal", " other "])
    )
    result_df = texts_df.select(
        "doc_id", topic_by_keywords("text", keywords), word_count("text")
    )
    assert rows_of(result_df) == [
        (0, "general", 0),
        (1, "sport", 2),
        (2, "food", 3),
        (3, "general", 1),
    ]
