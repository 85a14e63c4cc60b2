"""Vectorized word and n-gram hashing for batches of texts, with no per-word Python loop."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# An odd 64-bit constant, 2^64 divided by the golden ratio, that makes a hash depend on word order.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Matches a run of characters other than letters, digits, combining marks or whitespace (RE2 syntax).
SYMBOL_PATTERN = r"[^\pL\pN\pM\s]+"


class TextHashes(NamedTuple):
    """Flattened 64-bit hashes for a batch of texts; ``owners`` holds each hash's text index."""

    values: np.ndarray
    owners: np.ndarray

    def grams(self, offsets: Sequence[int]) -> TextHashes:
        """Combine the hashes at ascending offsets: (0, 1) is a bigram and (0, 2) a skip-gram."""
        count = max(len(self.values) - offsets[-1], 0)
        combined = np.zeros(count, np.uint64)
        for offset in offsets:
            combined *= _HASH_MULTIPLIER
            combined += self.values[offset : offset + count]
        within_text = self.owners[:count] == self.owners[offsets[-1] :]
        return TextHashes(combined[within_text], self.owners[:count][within_text])


class EncodedWords(NamedTuple):
    """Flattened, dictionary-encoded words for a batch of texts."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split non-null texts on ASCII whitespace and dictionary-encode the words."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        row_ids = pc.list_parent_indices(word_lists).to_numpy()
        non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        return cls(encoded.dictionary, codes[non_empty], row_ids[non_empty])

    def hashed(self, replacements: pa.Array | None = None, seed: int = 0) -> TextHashes:
        """Hash each word, or the entry at its dictionary index in ``replacements`` if given."""
        strings = (self.distinct if replacements is None else replacements).cast(
            pa.large_binary()
        )
        digests = map(
            xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False), repeat(seed)
        )
        return TextHashes(
            np.fromiter(digests, np.uint64, len(strings))[self.codes], self.owners
        )


def build_feature_indices(
    families: Sequence[Sequence[TextHashes]], bits: int, text_count: int
) -> pa.ListArray:
    """Return each text's distinct hashed feature indices in ascending order.

    Every text includes index 0 for the intercept. Each feature family gets its own ``2 ** bits``
    buckets, so that the many rare bigrams can't collide with an informative word.
    """
    keys = [np.arange(text_count, dtype=np.int64) << 32]
    for family_index, family in enumerate(families):
        for hashes, row_ids in family:
            buckets = (
                (hashes >> np.uint64(64 - bits)).view(np.int64)
                + (family_index << bits)
                + 1
            )
            keys.append(row_ids << 32 | buckets)
    sorted_keys = np.sort(np.concatenate(keys))
    distinct_keys = sorted_keys[is_run_start(sorted_keys)]
    return to_list_array(
        distinct_keys.astype(np.int32), distinct_keys >> 32, text_count
    )


def shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    Only ASCII letters are lowercased. A text shorter than ``width`` words yields a single shingle
    containing all its words.
    """
    words = EncodedWords.of(pc.ascii_lower(texts)).hashed()
    lengths = np.bincount(words.owners, minlength=len(texts))
    pad_row_ids = np.repeat(
        np.arange(len(texts)), np.where(lengths, (width - lengths).clip(0), 0)
    )
    ends = np.cumsum(lengths)[pad_row_ids]
    words = TextHashes(
        np.insert(words.values, ends, 0), np.insert(words.owners, ends, pad_row_ids)
    )
    hashes, row_ids = words.grams(range(width))
    hashes = hashes.view(np.int64)
    for start, end in pairwise(
        np.searchsorted(row_ids, np.arange(len(texts) + 1)).tolist()
    ):
        hashes[start:end].sort()
    is_first = is_run_start(hashes) | is_run_start(row_ids)
    return to_list_array(hashes[is_first], row_ids[is_first], len(texts))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def to_list_array(
    values: np.ndarray, row_ids: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group values into ``num_rows`` lists. The values must already be sorted by row id."""
    offsets = np.searchsorted(row_ids, np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_numpy_views(lists: pa.ListArray) -> list[np.ndarray]:
    """Return a zero-copy NumPy view of each numeric list."""
    values = lists.values.to_numpy()
    return [values[start:end] for start, end in pairwise(lists.offsets.to_pylist())]
