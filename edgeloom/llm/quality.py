"""Quality scoring with a support vector machine over naive Bayes features (NBSVM).

N-gram indicators are scaled by their class log-count ratio (Wang and Manning, "Baselines and
Bigrams", 2012), and a linear hinge-loss model is fitted to them by dual coordinate descent (Hsieh
et al., 2008). Features are n-grams of words and of word shapes. Shapes capture all-caps text,
repeated words and runs of symbols in any vocabulary. Platt scaling maps margins to probabilities.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from edgeloom.llm.classifier import (
    Example,
    FeatureSpace,
    LinearModel,
    TrainingSet,
    sigmoid,
)
from edgeloom.llm.ngrams import (
    SYMBOL_PATTERN,
    TextHashes,
    EncodedWords,
    build_feature_indices,
    is_run_start,
)

_HASH_BITS = 20
# Regex rules that map a word to its shape: "Paris" to "Aa", "NOW" to "AA" and "42nd" to "0a".
_WORD_SHAPE_RULES = (
    (r"[\p{Ll}\p{Lo}\pM]+", "a"),
    (r"\p{Lu}{2,}", "AA"),
    (r"\p{Lu}", "A"),
    (r"\pN+", "0"),
)
# Prior slope and intercept for Platt scaling, which dominate when the sample is uninformative.
_DEFAULT_PLATT_PARAMS = (2.0, 0.0)


def _slots(texts: pa.Array) -> pa.ListArray:
    tokens = EncodedWords.of(pc.replace_substring_regex(texts, SYMBOL_PATTERN, r" \0 "))
    words = tokens.hashed(pc.utf8_lower(tokens.distinct))
    vocab_shapes = tokens.distinct
    for pattern, replacement in _WORD_SHAPE_RULES:
        vocab_shapes = pc.replace_substring_regex(vocab_shapes, pattern, replacement)
    shape_hashes = tokens.hashed(vocab_shapes).values
    is_repeat = ~(is_run_start(tokens.codes) | is_run_start(tokens.owners))
    shapes = TextHashes(
        np.where(is_repeat, shape_hashes.byteswap(), shape_hashes), tokens.owners
    )
    feature_groups = [words, words.grams((0, 1))], [
        shapes,
        shapes.grams((0, 1)),
        shapes.grams((0, 1, 2)),
    ]
    return build_feature_indices(feature_groups, _HASH_BITS, len(texts))


WORDS_AND_SHAPES = FeatureSpace(_slots, 2 * 2**_HASH_BITS + 1)


@dataclass(frozen=True)
class NaiveBayesSvm:
    """Linear SVM solver over features scaled by their naive Bayes log-count ratios.

    ``cost`` weights the hinge loss. Features in fewer than ``min_texts`` documents are ignored.
    """

    cost: float = 0.01
    smoothing: float = 2.0
    min_texts: int = 3
    tolerance: float = 0.1
    max_epochs: int = 200

    def fit(self, examples: Sequence[Example], num_features: int) -> np.ndarray:
        """Fit weights for unscaled indicators; a document's feature weights sum to its margin."""
        ratios = self.log_count_ratios(examples, num_features)
        return ratios * self.descend(examples, ratios)

    def log_count_ratios(
        self, examples: Sequence[Example], num_features: int
    ) -> np.ndarray:
        """Compute each feature's log-count ratio of label 1 to label 0, smoothed towards zero."""
        counts = np.zeros((2, num_features), np.float32)
        for features, label in examples:
            counts[label, features] += 1
        class_counts = counts[:, :1] + 1
        rates = counts / class_counts + self.smoothing / class_counts.sum()
        ratios = np.where(
            counts.sum(axis=0) >= self.min_texts, np.log(rates[1] / rates[0]), 0
        )
        ratios[0] = 1
        return ratios

    def descend(self, examples: Sequence[Example], scales: np.ndarray) -> np.ndarray:
        """Run dual coordinate descent until the largest KKT violation is within the tolerance."""
        weights = np.zeros(len(scales))
        duals = np.zeros(len(examples))
        rng = np.random.default_rng(0)
        for _ in range(self.max_epochs):
            max_violation = 0.0
            for index in rng.permutation(len(examples)):
                features, label = examples[index]
                signed = scales[features] * (2 * label - 1)
                gradient = weights[features] @ signed - 1
                dual = min(
                    max(duals[index] - gradient / (signed @ signed), 0.0), self.cost
                )
                if dual != duals[index]:
                    weights[features] += (dual - duals[index]) * signed
                    duals[index], max_violation = dual, max(
                        max_violation, abs(gradient)
                    )
            if max_violation <= self.tolerance:
                return weights
        warnings.warn(
            f"dual coordinate descent is still off by {max_violation:.3g}", stacklevel=2
        )
        return weights


def fit_quality(
    training: TrainingSet, solver: NaiveBayesSvm = NaiveBayesSvm()
) -> LinearModel:
    """Train a quality classifier that predicts label 1. With no labeled data, every score is 0.5.

    Margins on the training data are overconfident, so Platt scaling is fitted to out-of-fold
    margins from two-fold cross-validation.
    """
    space = WORDS_AND_SHAPES
    examples = training.examples(space)
    out_of_fold = []
    for fold in (0, 1):
        weights = solver.fit(examples[fold::2], space.size)
        out_of_fold += [
            (weights[features].sum(), label)
            for features, label in examples[1 - fold :: 2]
        ]
    slope, intercept = _fit_platt_scaling(*np.array(out_of_fold).reshape(-1, 2).T)
    weights = slope * solver.fit(examples, space.size)
    weights[0] += intercept
    return LinearModel.from_dense(space, weights)


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling by damped Newton steps, with a unit normal prior around the defaults."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    params = np.array(_DEFAULT_PLATT_PARAMS)

    def loss(candidate: np.ndarray) -> float:
        log_loss = np.logaddexp(0, (1 - 2 * labels) * (inputs @ candidate)).sum()
        return log_loss + np.square(candidate - _DEFAULT_PLATT_PARAMS).sum() / 2

    while True:
        probs = sigmoid(inputs @ params)
        gradient = inputs.T @ (probs - labels) + params - _DEFAULT_PLATT_PARAMS
        step = np.linalg.solve(
            (inputs.T * probs * (1 - probs)) @ inputs + np.eye(2), gradient
        )
        while loss(params - step) > loss(params):
            step /= 2
        params -= step
        if np.abs(step).max() < 1e-6:
            return params
