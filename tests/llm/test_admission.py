"""Check that toxicity training collects only the selected features to the driver."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np

from edgeloom.llm.toxicity import (
    WORDS_AND_SKIP_GRAMS,
    FeatureSelector,
    FtrlProximal,
    fit_toxicity,
)
from tests.llm.test_classifiers import create_training_set


def test_rare_features_are_not_collected_and_model_is_unchanged(spark):
    # Synthetic texts of globally unique words, with a placeholder toxic word in every fifth text.
    texts = [
        " ".join(f"w{n}x{i}" for i in range(200)) + " gorp" * (n % 5 == 0)
        for n in range(200)
    ]
    training = create_training_set(
        spark, [(text, int("gorp" in text)) for text in texts]
    )
    df_class = type(training.documents)
    collected_bytes = []
    original_to_arrow = df_class.toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        collected_bytes.append(table.nbytes)
        return table

    with patch.object(df_class, "toArrow", to_arrow_spy):
        model = fit_toxicity(training)
    feature_space = WORDS_AND_SKIP_GRAMS
    examples = training.examples(feature_space)
    assert sum(collected_bytes) < sum(slots.nbytes for slots, _ in examples) / 10
    weights = FtrlProximal().fit(
        FeatureSelector().narrow(examples, feature_space.size), feature_space.size
    )
    assert len(model.slots) and list(model.slots) == list(np.flatnonzero(weights))
    assert list(model.weights) == list(weights[model.slots])
