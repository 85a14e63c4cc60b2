"""Small synthetic corpora and brute-force reference implementations of the set operators."""

from __future__ import annotations

import random
import re
from collections.abc import Mapping, Sequence, Set
from fractions import Fraction
from itertools import combinations
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq

from edgeloom.sources.frames import create_small_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "id",
    "row",
    "key",
    "rank",
    "score",
    "rate",
    "copies",
    "digest",
    "size",
    "a.b",
)

_LOWER_ASCII = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_words(seed: int, length: int) -> list[str]:
    """Generate random words, about a quarter of which are stop words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(["the", "a", "is", "of"])
            if rng.random() < 0.25
            else "".join(rng.choices(ascii_lowercase, k=6))
        )
        for _ in range(length)
    ]


def replace_random_words(words: Sequence[str], seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words and return the joined text."""
    rng, edited = random.Random(seed), list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited[index] = f"edit{rng.randrange(3)}"
    return " ".join(edited)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Two  words",
    "two words\n",
    "É é ß İ     \x00 \x1c ﻿ 😀 中文 𝒳",
    "la " * 500,
    "x" * 50_000,
    " ".join(generate_words(0, 40_000)),
]


def create_texts_df(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return create_small_df(spark, rows, "doc_id bigint, text string")


def with_clashing_columns(frame):
    """Add columns whose names may collide with an operator's internal columns."""
    return frame.selectExpr("*", *(f"'{name}' AS `{name}`" for name in CLASHING_NAMES))


def write_texts(path: Path, rows) -> str:
    """Write ``(doc_id, text)`` pairs to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )
    return str(path)


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating None as an empty string."""
    return (text or "").translate(_LOWER_ASCII)


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    """Return the distinct ``width``-word shingles; a shorter non-empty text forms one shingle."""
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_components(
    sets: Mapping[int, Set], similarity: float
) -> dict[int, int]:
    """Compare all pairs by Jaccard similarity and map each id to its component's smallest id."""
    threshold, labels = Fraction(str(similarity)), {key: key for key in sets}
    for a, b in combinations(sets, 2):
        if labels[a] != labels[b] and sets[a]:
            overlap = len(sets[a] & sets[b])
            if overlap >= threshold * (len(sets[a]) + len(sets[b]) - overlap):
                low, high = sorted((labels[a], labels[b]))
                labels = {
                    key: low if value == high else value
                    for key, value in labels.items()
                }
    return labels


def generate_near_duplicate_corpus() -> list[tuple[int, str | None]]:
    """Generate clusters and chains of near-duplicates around the similarity threshold.

    The corpus also includes exact duplicates, boilerplate and edge-case texts.
    """
    texts = list(EDGE_CASE_TEXTS)
    for seed, (length, max_edits, count) in enumerate(
        [(120, 4, 300), (60, 2, 60), (300, 9, 40)]
    ):
        words = generate_words(100 + seed, length)
        texts += [
            replace_random_words(words, n, 1 + n % max_edits) for n in range(count)
        ]
    chain_words = generate_words(200, 500)
    footer = generate_words(201, 70)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 8)]
    texts += [" ".join(generate_words(300 + n, n % 25) + footer) for n in range(150)]
    texts += [" ".join(generate_words(202, 50)).upper()] * 200 + [
        " ".join(generate_words(202, 50))
    ] * 100
    ids = random.Random(1).sample(range(-(2**62), 2**62, 2**20), len(texts))
    return list(zip(ids, texts))
