"""Toxicity scoring with FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

A few words can make a document of any length toxic, so features are binary and not normalized by
length. Per-feature learning rates let a rare insult gain weight after only a few occurrences, and
L1 regularization leaves all but a few hundred of the eight million weights at zero
(McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013).

A long document has thousands of benign features, which together could explain its label as well as
a single insult does. To avoid this overfitting, features are selected before training. Document
frequencies are counted on the executors, and only the selected features are collected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from edgeloom.llm.classifier import (
    Example,
    FeatureSpace,
    LinearModel,
    TrainingSet,
    collect_examples,
    sigmoid,
)
from edgeloom.llm.ngrams import (
    SYMBOL_PATTERN,
    EncodedWords,
    to_list_array,
    build_feature_indices,
)
from edgeloom.llm.workers import ship_package, slice_by_bytes

# Features are counted in blocks, sized so that an offset within a block fits in two bytes.
_BLOCK_SIZE = 2**15
_HASH_BITS = 22
# Word prefixes act as language-independent stems, so that inflected forms share a weight.
_STEM_LENGTHS = (4, 5)
# Word offsets for bigrams and for skip-grams that skip one or two words.
_SKIP_GRAM_OFFSETS = ((0, 1), (0, 2), (0, 3))


def _slots(texts: pa.Array) -> pa.ListArray:
    words = EncodedWords.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), SYMBOL_PATTERN, " ")
    )
    unigrams = words.hashed()
    stems = [
        words.hashed(pc.utf8_slice_codeunits(words.distinct, 0, length), seed=length)
        for length in _STEM_LENGTHS
    ]
    skip_grams = [unigrams.grams(offsets) for offsets in _SKIP_GRAM_OFFSETS]
    return build_feature_indices(
        [[unigrams, *stems], skip_grams], _HASH_BITS, len(texts)
    )


WORDS_AND_SKIP_GRAMS = FeatureSpace(_slots, 2 * 2**_HASH_BITS + 1)


@dataclass(frozen=True)
class FeatureSelector:
    """Selects features overrepresented in toxic documents, with a z-score of at least ``least_z``.

    Features present in at least ``common_share`` of all documents are also selected. They are
    frequent enough to be estimated well, and they capture the base rates of languages and genres.
    """

    least_z: float = 4.0
    common_share: float = 0.1

    def narrow(self, examples: Sequence[Example], num_features: int) -> list[Example]:
        """Restrict examples to the intercept and the selected features, each seen at least twice."""
        doc_freq, toxic_freq = np.zeros(
            (2, num_features), np.min_scalar_type(len(examples))
        )
        for features, label in examples:
            doc_freq[features] += 1
            if label:
                toxic_freq[features] += 1
        num_toxic = sum(label for _, label in examples)
        is_selected = self._admits(doc_freq, toxic_freq, len(examples), num_toxic)
        is_selected[0] = True
        return [
            Example(features[is_selected[features]], label)
            for features, label in examples
        ]

    def select(self, texts: DataFrame, space: FeatureSpace) -> np.ndarray:
        """Return the sorted feature indices ``narrow`` would keep, given ``text`` and ``label``."""
        totals = tuple(texts.selectExpr("count(*)", "count_if(label = 1)").first())

        def select_in_block(occurrences: pa.Table) -> pa.Table:
            offset_lists = occurrences["places"].combine_chunks()
            offsets = offset_lists.flatten().to_numpy()
            is_toxic = np.repeat(
                occurrences["toxic"].to_numpy(), offset_lists.value_lengths().to_numpy()
            )
            doc_freq, toxic_freq = (
                np.bincount(x, minlength=_BLOCK_SIZE)
                for x in (offsets, offsets[is_toxic])
            )
            block_start = occurrences["block"][0].as_py() * _BLOCK_SIZE
            return pa.table(
                {
                    "slot": block_start
                    + np.flatnonzero(self._admits(doc_freq, toxic_freq, *totals))
                }
            )

        selected_df = (
            _get_feature_occurrences(texts, space)
            .groupBy("block")
            .applyInArrow(select_in_block, "slot bigint")
        )
        return np.union1d([0], selected_df.toArrow()["slot"].to_numpy()).astype(
            np.int32
        )

    def _admits(
        self, doc_freq: np.ndarray, toxic_freq: np.ndarray, texts: int, num_toxic: int
    ) -> np.ndarray:
        rate = num_toxic / max(texts, 1)
        is_significant = toxic_freq - rate * doc_freq >= self.least_z * np.sqrt(
            doc_freq * rate * (1 - rate)
        )
        return (doc_freq > 1) & (
            is_significant | (doc_freq >= self.common_share * texts)
        )


def _get_feature_occurrences(texts: DataFrame, space: FeatureSpace) -> DataFrame:
    """Return feature occurrences as block offsets (``places``), split by ``block`` and ``toxic``."""

    def partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"])
        ):
            feature_lists = space.slots_of(chunk["text"])
            labels = np.repeat(
                chunk["label"].to_numpy(), feature_lists.value_lengths().to_numpy()
            )
            for label in np.unique(labels):
                features = np.sort(feature_lists.flatten().to_numpy()[labels == label])
                blocks, block_indices = np.unique(
                    features // _BLOCK_SIZE, return_inverse=True
                )
                offsets = to_list_array(
                    (features % _BLOCK_SIZE).astype(np.int16),
                    block_indices,
                    len(blocks),
                )
                columns = [
                    blocks.astype(np.int32),
                    np.full(len(blocks), label == 1),
                    offsets,
                ]
                yield pa.record_batch(columns, ["block", "toxic", "places"])

    ship_package(texts.sparkSession)
    schema = "block int, toxic boolean, places array<smallint>"
    return texts.select("text", "label").mapInArrow(partition_features, schema)


def _restrict_feature_space(space: FeatureSpace, selected: np.ndarray) -> FeatureSpace:
    """Restrict ``space`` to the sorted feature indices in ``selected``, reindexed by position."""

    def extract_features(texts: pa.Array) -> pa.ListArray:
        feature_lists = space.slots_of(texts)
        new_indices = pc.index_in(feature_lists.flatten(), pa.array(selected))
        row_indices = feature_lists.value_parent_indices().filter(
            new_indices.is_valid()
        )
        return to_list_array(
            new_indices.drop_null().to_numpy(), row_indices.to_numpy(), len(texts)
        )

    return FeatureSpace(extract_features, len(selected))


@dataclass(frozen=True)
class FtrlProximal:
    """FTRL-proximal solver for logistic regression.

    A feature's learning rate is ``alpha / (beta + norm of its past gradients)``, and ``l1``
    controls sparsity.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.01
    epochs: int = 5

    def fit(self, examples: Sequence[Example], num_features: int) -> np.ndarray:
        """Fit the model and return a dense weight vector of length ``num_features``."""
        z_accum = np.zeros(num_features, np.float32)
        norms = np.zeros(num_features, np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for index in rng.permutation(len(examples)):
                features, label = examples[index]
                z, norm = z_accum[features], norms[features]
                weights = self._weights(z, norm)
                gradient = float(sigmoid(weights.sum())) - label
                norms[features] = new_norm = np.sqrt(norm * norm + gradient * gradient)
                z_accum[features] = (
                    z + gradient - (new_norm - norm) / self.alpha * weights
                )
        active = np.flatnonzero(np.abs(z_accum) > self.l1)
        final_weights = np.zeros(num_features, np.float32)
        final_weights[active] = self._weights(z_accum[active], norms[active])
        return final_weights

    def _weights(self, z: np.ndarray, norm: np.ndarray) -> np.ndarray:
        """Compute closed-form weights from accumulator ``z``; exactly zero where ``|z| <= l1``."""
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + norm) / self.alpha + self.l2
        )


def fit_toxicity(
    training: TrainingSet,
    solver: FtrlProximal = FtrlProximal(),
    admission: FeatureSelector = FeatureSelector(),
) -> LinearModel:
    """Train a toxicity classifier that predicts label 1. With no labeled data, every score is 0.5."""
    space = WORDS_AND_SKIP_GRAMS
    with training.sample() as sample_df:
        selected = admission.select(sample_df, space)
        examples = collect_examples(sample_df, _restrict_feature_space(space, selected))
    weights = solver.fit(examples, len(selected))
    return LinearModel(space, selected[weights != 0], weights[weights != 0])


def drop_toxic(
    documents: DataFrame,
    model: LinearModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return rows scoring below ``threshold`` unchanged, or all rows if the model has no weights."""
    if not len(model.slots):
        return documents
    return documents.filter(
        model.score(documents.sparkSession, text_column) < threshold
    )
