"""Gradient-boosted trees that are fitted on a small table and applied as a column expression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from edgeloom.llm.classifier import sigmoid
from edgeloom.llm.columns import typed_literal

_TREES_TYPE = (
    "array<struct<feature: array<int>, cut: array<int>, value: array<double>>>"
)


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees over small integer features.

    Leaf values sum to the log-odds. Node ``n`` branches to ``2n + 1`` if its ``feature`` is at most
    the split threshold ``cut``, and to ``2n + 2`` otherwise.
    """

    trees: list[dict[str, list]]
    depth: int

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        rounds: int = 60,
        depth: int = 4,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Fit by Newton boosting on the logistic loss. Features must be non-negative integers."""
        trees = []
        log_odds = np.zeros(len(labels))
        row_indices = np.arange(len(labels))
        for _ in range(rounds):
            probabilities = sigmoid(log_odds)
            residuals, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            splits, nodes = [], np.zeros(len(labels), int)
            for level in range(depth):
                for node in range(2**level - 1, 2 ** (level + 1) - 1):
                    mask = nodes == node
                    splits.append(
                        _find_best_split(
                            features[mask], residuals[mask], hessians[mask]
                        )
                    )
                feature, threshold = np.array(splits).T
                nodes = (
                    2 * nodes
                    + 1
                    + (features[row_indices, feature[nodes]] > threshold[nodes])
                )
            sums = [
                np.bincount(nodes, stat, 2 ** (depth + 1) - 1)
                for stat in (residuals, hessians)
            ]
            leaf_values = learning_rate * sums[0] / (sums[1] + 1)
            log_odds += leaf_values[nodes]
            trees.append(
                {
                    "feature": feature.tolist(),
                    "cut": threshold.tolist(),
                    "value": leaf_values.tolist(),
                }
            )
        return cls(trees, depth)

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 for a feature array column."""

        def evaluate_tree(tree: Column) -> Column:
            def select_child(node: Column, _: Column) -> Column:
                goes_right = features[tree["feature"][node]] > tree["cut"][node]
                return 2 * node + 1 + goes_right.cast("int")

            return tree["value"][
                F.aggregate(F.lit([0] * self.depth), F.lit(0), select_child)
            ]

        trees = typed_literal(self.trees, _TREES_TYPE)
        return 1 / (
            1
            + F.exp(
                -F.aggregate(
                    trees, F.lit(0.0), lambda acc, tree: acc + evaluate_tree(tree)
                )
            )
        )


def _find_best_split(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[int, int]:
    """Return the feature index and threshold that minimise the second-order loss approximation."""
    num_features = features.shape[1]
    num_bins = features.max(initial=0) + 1
    bin_indices = (features + np.arange(num_features) * num_bins).ravel()
    left_residual, left_hessian = (
        np.bincount(bin_indices, stat.repeat(num_features), num_features * num_bins)
        .reshape(num_features, num_bins)
        .cumsum(axis=1)
        for stat in (residuals, hessians)
    )
    right_gain = (left_residual[:, -1:] - left_residual) ** 2 / (
        left_hessian[:, -1:] - left_hessian + 1
    )
    return divmod(
        int(np.argmax(left_residual**2 / (left_hessian + 1) + right_gain)),
        int(num_bins),
    )
