"""Test SpotSigs against a word-by-word reference implementation and all-pairs matching."""

from __future__ import annotations

import regex
from pyspark.sql import functions as F

from edgeloom.llm.fingerprints import (
    ANCHORS,
    STOP_WORDS,
    SpotSigs,
    fingerprint,
    jaccard_similarity,
)
from edgeloom.sources.frames import create_small_df
from tests.llm.corpora import (
    brute_force_components,
    generate_words,
    generate_near_duplicate_corpus,
    create_texts_df,
    with_clashing_columns,
)
from tests.support import rows_of


def spot_signatures(text: str | None) -> set[tuple]:
    words = regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())
    skip_words = ANCHORS | STOP_WORDS
    signatures = []
    chain = ()
    for word in reversed(["", *words]):
        if word and word not in skip_words:
            chain = (word, *chain[:2])
        elif chain and (not word or word in ANCHORS):
            signatures.append((word, chain))
    if len(signatures) <= 1:
        signatures += [tuple(words[start : start + 3]) for start in range(len(words))]
    return set(signatures)


def compare_fingerprints(
    spark, text_a: str | None, text_b: str | None
) -> tuple[float, bool]:
    a, b = map(SpotSigs().signatures, "ab")
    pair_df = create_small_df(spark, [(text_a, text_b)], "a string, b string")
    return tuple(
        pair_df.select(
            jaccard_similarity(a, b), fingerprint(a) == fingerprint(b)
        ).first()
    )


def test_near_duplicate_clusters_match_brute_force(spark, as_on_a_cluster):
    rows = generate_near_duplicate_corpus()
    signatures = {doc_id: spot_signatures(text) for doc_id, text in rows}
    labels = brute_force_components(signatures, 0.8)
    result = SpotSigs().near_duplicates(create_texts_df(spark, rows))
    assert rows_of(result) == sorted(
        (doc_id, len(signatures[doc_id]), labels[doc_id]) for doc_id in signatures
    )


def test_signatures_are_robust_to_navigation_boilerplate(spark):
    article = " ".join(generate_words(1, 200))
    menu = "Home | News | Sports | Weather | Login | " * 30
    assert compare_fingerprints(spark, article, menu + article + " " + menu)[0] > 0.85
    assert (
        compare_fingerprints(
            spark, menu + article, menu + " ".join(generate_words(2, 200))
        )[0]
        < 0.05
    )


def test_handles_case_punctuation_and_empty_texts(spark):
    assert compare_fingerprints(
        spark, "The cat, of course, is here.", "the CAT of course is here"
    ) == (1.0, True)
    assert compare_fingerprints(spark, None, " ... ") == (1.0, True)
    assert compare_fingerprints(spark, None, "the of") == (0.0, False)
    assert (
        0
        < compare_fingerprints(
            spark, "раз два три четыре пять", "раз два три четыре шесть"
        )[0]
        < 1
    )


def test_compatible_sizes_fall_in_same_or_adjacent_partitions(spark):
    partition = SpotSigs().length_partition
    size = F.col("id")
    gap = partition(F.floor(size * 5 / 4)) - partition(size)
    assert spark.range(1, 200_000).agg(F.max(gap)).first()[0] == 1


def test_handles_duplicate_ids_null_ids_column_collisions_and_empty_input(spark):
    text = " ".join(generate_words(3, 80))
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (2, "short"),
        (None, text),
        (3, None),
        (4, ""),
    ]
    documents = with_clashing_columns(create_texts_df(spark, rows))
    clusters = rows_of(SpotSigs().near_duplicates(documents), "id", "class_id")
    assert clusters == [(1, 1), (2, 1), (3, 3), (4, 4)]
    assert SpotSigs().near_duplicates(documents.limit(0)).count() == 0
