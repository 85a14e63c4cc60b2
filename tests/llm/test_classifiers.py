"""Test both solvers against their definitions, and the classifiers on edge-case and unseen text."""

from __future__ import annotations

import math
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from edgeloom.llm.classifier import Example, TrainingSet
from edgeloom.llm.quality import NaiveBayesSvm, fit_quality
from edgeloom.llm.toxicity import (
    WORDS_AND_SKIP_GRAMS,
    FeatureSelector,
    FtrlProximal,
    drop_toxic,
    fit_toxicity,
)
from edgeloom.sources.frames import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_words,
    create_texts_df,
    with_clashing_columns,
)
from tests.support import rows_of


def create_training_set(
    spark, labelled_texts: list[tuple[str | None, int | None]]
) -> TrainingSet:
    documents = create_texts_df(
        spark, [(n, text) for n, (text, _) in enumerate(labelled_texts)]
    )
    labels = [(n, label) for n, (_, label) in enumerate(labelled_texts)]
    dfs = documents, create_small_df(spark, labels, "doc_id bigint, mark int")
    return TrainingSet(*map(with_clashing_columns, dfs), "mark")


def random_examples(count: int, num_features: int) -> list[Example]:
    rng = random.Random(0)
    feature_sets = [[0, *rng.sample(range(1, num_features), 4)] for _ in range(count)]
    return [
        Example(np.array(slots), int((1 in slots) != (rng.random() < 0.05)))
        for slots in feature_sets
    ]


def test_ftrl_matches_per_coordinate_update_rule():
    solver = FtrlProximal(alpha=0.5, l1=1.5, l2=0.1, epochs=1)
    examples = random_examples(300, 40)
    z, grad_sq_sums = [0.0] * 40, [0.0] * 40

    def compute_weight(slot: int) -> float:
        thresholded = math.copysign(max(abs(z[slot]) - solver.l1, 0), -z[slot])
        return thresholded / (
            (solver.beta + math.sqrt(grad_sq_sums[slot])) / solver.alpha + solver.l2
        )

    for index in np.random.default_rng(0).permutation(len(examples)):
        slots, label = examples[index]
        gradient = 1 / (1 + math.exp(-sum(map(compute_weight, slots)))) - label
        for slot in slots:
            norm_delta = math.sqrt(grad_sq_sums[slot] + gradient**2) - math.sqrt(
                grad_sq_sums[slot]
            )
            z[slot] += gradient - norm_delta / solver.alpha * compute_weight(slot)
            grad_sq_sums[slot] += gradient**2
    fitted_weights = solver.fit(examples, 40)
    assert fitted_weights == pytest.approx(
        [compute_weight(slot) for slot in range(40)], abs=1e-4
    )
    assert 0 < np.count_nonzero(fitted_weights) < 40


def test_selects_only_predictive_or_frequent_features():
    intercept, predictive, frequent, noise, singleton = range(5)
    rows_by_slot = {
        intercept: range(400),
        predictive: range(4),
        frequent: range(0, 400, 2),
        noise: range(0, 400, 20),
        singleton: [5],
    }
    feature_sets = [
        [slot for slot, rows in rows_by_slot.items() if n in rows] for n in range(400)
    ]
    examples = [
        Example(np.array(slots), int(n < 10)) for n, slots in enumerate(feature_sets)
    ]
    filtered = FeatureSelector().narrow(examples, len(rows_by_slot))
    assert {slot for slots, _ in filtered for slot in slots} == {
        intercept,
        predictive,
        frequent,
    }
    assert [label for _, label in filtered] == [label for _, label in examples]
    assert FeatureSelector().narrow([], len(rows_by_slot)) == []
    assert list(FeatureSelector().narrow(examples[:1], len(rows_by_slot))[0].slots) == [
        intercept
    ]


def test_dual_coordinate_descent_minimizes_hinge_loss():
    solver = NaiveBayesSvm(0.1, tolerance=1e-6, max_epochs=5000)
    examples = random_examples(80, 12)
    scales = solver.log_count_ratios(examples, 12)

    def loss(weights: np.ndarray) -> float:
        margins = [
            (2 * label - 1) * (weights * scales)[slots].sum()
            for slots, label in examples
        ]
        return weights @ weights / 2 + solver.cost * sum(
            max(0, 1 - margin) for margin in margins
        )

    optimum = solver.descend(examples, scales)
    assert scales.argmax() == 1
    assert all(
        loss(optimum) <= loss(optimum + d)
        for d in np.random.default_rng(0).normal(0, 0.01, (200, 12))
    )


def test_skip_grams_distinguish_word_order(spark):
    def generate_text(seed: int, is_toxic: int) -> str:
        # A placeholder insult that is toxic only when "you" precedes "gorp".
        first, last = ("you", "gorp") if is_toxic else ("gorp", "you")
        return " ".join(
            [
                *generate_words(seed, 20),
                first,
                f"w{seed}",
                last,
                *generate_words(-seed, 20),
            ]
        )

    model = fit_toxicity(
        create_training_set(
            spark, [(generate_text(n, n % 2), n % 2) for n in range(1, 300)]
        )
    )
    unseen_df = create_texts_df(
        spark, [(n, generate_text(n, n % 2).upper()) for n in range(1000, 1040)]
    )
    assert rows_of(drop_toxic(unseen_df, model), "doc_id") == [
        (n,) for n in range(1000, 1040, 2)
    ]
    assert len(model.slots) < 50


def test_word_shapes_detect_low_quality_text_with_unseen_vocabulary(spark):
    def generate_text(seed: int) -> str:
        words = generate_words(seed, 40)
        low_quality = "!! ".join(words).upper(), " ".join(
            w for w in words[:8] for _ in range(5)
        )
        return low_quality[seed % 4] if seed % 4 < 2 else " ".join(words)

    model = fit_quality(
        create_training_set(
            spark, [(generate_text(n), int(n % 4 > 1)) for n in range(120)]
        )
    )
    scores = model.predict(
        pa.array([generate_text(n) for n in range(1000, 1040)])
    ).to_pylist()
    assert [score >= 0.3 for score in scores] == [n % 4 > 1 for n in range(1000, 1040)]


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
@pytest.mark.parametrize("labels", [[0, 1, None, 7], [1], [None]])
def test_scores_every_row_with_edge_case_texts_and_labels(spark, fit, labels):
    model = fit(
        create_training_set(
            spark, [(t, labels[n % len(labels)]) for n, t in enumerate(EDGE_CASE_TEXTS)]
        )
    )
    documents = create_texts_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, "one")]
    )
    scores = [
        score
        for _, score in rows_of(documents.select("doc_id", model.score(spark, "text")))
    ]
    assert len(scores) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1] == scores[2]
    if labels == [None]:
        assert set(scores) == {0.5} and drop_toxic(documents, model).count() == len(
            scores
        )


def test_sample_respects_limits_regardless_of_partitioning(spark):
    training = create_training_set(
        spark, [(f"text {n % 400:05d}", n % 2) for n in range(500)]
    )

    def sample(**overrides) -> list[tuple]:
        examples = replace(training, **overrides).examples(WORDS_AND_SKIP_GRAMS)
        return [(*slots, label) for slots, label in examples]

    assert len(sample()) == 400
    assert 40 < len(sample(max_rows=50)) <= 50
    assert (
        sample(max_bytes=305)
        == sample(documents=training.documents.repartition(5))[:30]
    )
