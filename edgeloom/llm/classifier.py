"""Shared utilities for linear text classifiers: bounded training samples and distributed scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.columns import column, sanitise_text
from edgeloom.llm.ngrams import to_numpy_views
from edgeloom.llm.workers import map_values
from edgeloom.plans.scratch import materialize, scratch_scope


class FeatureSpace(NamedTuple):
    """Maps texts to feature indices below ``size``. Every text includes index 0, the intercept."""

    slots_of: Callable[[pa.Array], pa.ListArray]
    size: int


class Example(NamedTuple):
    """A training example: the feature indices of one text and its binary label."""

    slots: np.ndarray
    label: int


@dataclass(frozen=True)
class TrainingSet:
    """Documents and a label table that assigns a binary ``label_column`` to a subset of their ids.

    The solvers are sequential, so they train on a uniform sample capped at ``max_rows`` documents
    and ``max_bytes`` of text. The sample and its order depend only on the row contents. Null ids
    and labels other than 0 or 1 are ignored, conflicting labels for an id resolve to 1, and
    (text, label) pairs are deduplicated.
    """

    documents: DataFrame
    labels: DataFrame
    label_column: str
    id_column: str = "doc_id"
    text_column: str = "text"
    max_rows: int = 20_000
    max_bytes: int = 40 * 2**20

    def examples(self, feature_space: FeatureSpace) -> list[Example]:
        """Sample rows and extract features on the executors, then collect the examples."""
        with self.sample() as sample_df:
            return collect_examples(sample_df, feature_space)

    @contextmanager
    def sample(self) -> Iterator[DataFrame]:
        """Yield the sampled ``text``, ``label`` and sampling hash ``draw``, valid in this context."""
        with scratch_scope(self.documents.sparkSession):
            df = materialize(self._labelled_texts())
            sizes = (
                df.select("draw", "size").orderBy("draw").limit(self.max_rows).toArrow()
            )
            sample_keys = sizes["draw"].to_numpy()[
                np.cumsum(sizes["size"].to_numpy()) <= self.max_bytes
            ]
            yield (
                df.filter(F.col("draw") <= int(sample_keys[-1]))
                if len(sample_keys)
                else df.limit(0)
            )

    def _labelled_texts(self) -> DataFrame:
        join_key = column(self.id_column).alias("id")
        labels_df = (
            self.labels.select(
                join_key, column(self.label_column).try_cast("double").alias("label")
            )
            .filter("id IS NOT NULL AND label IN (0, 1)")
            .groupBy("id")
            .agg(F.max("label").cast("int").alias("label"))
            .orderBy(F.xxhash64("id"), "id")
            .limit(self.max_rows)
        )
        return (
            self.documents.select(
                join_key, sanitise_text(self.text_column).alias("text")
            )
            .join(F.broadcast(labels_df), "id")
            .select("text", "label")
            .distinct()
            .selectExpr(
                "*", "octet_length(text) AS size", "xxhash64(text, label) AS draw"
            )
            .filter(F.col("size") <= self.max_bytes)
        )


def collect_examples(
    sample_df: DataFrame, feature_space: FeatureSpace
) -> list[Example]:
    """Extract features from a ``TrainingSet.sample`` and collect the examples in ``draw`` order."""
    indices = map_values(
        sample_df.sparkSession, F.col("text"), feature_space.slots_of, "array<int>"
    )
    sample = sample_df.select("draw", "label", indices.alias("slots")).toArrow()
    features = [
        view for chunk in sample["slots"].chunks for view in to_numpy_views(chunk)
    ]
    labels = sample["label"].to_pylist()
    return [
        Example(features[i], labels[i]) for i in np.argsort(sample["draw"].to_numpy())
    ]


@dataclass(frozen=True, eq=False)
class LinearModel:
    """Sparse log-odds weights. Model size is bounded by the feature space, not the corpus size."""

    space: FeatureSpace
    slots: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_dense(
        cls, feature_space: FeatureSpace, weights: np.ndarray
    ) -> LinearModel:
        """Build a sparse model from the non-zero entries of a dense weight vector."""
        indices = np.flatnonzero(weights).astype(np.int32)
        return cls(feature_space, indices, weights[indices].astype(np.float32))

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return P(label = 1) for each full text. Null or empty text uses only the intercept."""
        model_bc = spark.sparkContext.broadcast(replace(self))
        return map_values(
            spark,
            sanitise_text(text),
            lambda batch: model_bc.value.predict(batch),
            "double",
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return P(label = 1) for an in-memory batch of texts."""
        features = self.space.slots_of(texts)
        weights = self._dense[features.values.to_numpy()]
        offsets = features.offsets.to_numpy()[:-1]
        return pa.array(sigmoid(np.add.reduceat(weights, offsets, dtype=np.float64)))

    @cached_property
    def _dense(self) -> np.ndarray:
        dense = np.zeros(self.space.size, np.float32)
        dense[self.slots] = self.weights
        return dense


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to a probability, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
