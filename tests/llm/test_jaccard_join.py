"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from edgeloom.llm import jaccard_join
from edgeloom.llm.jaccard_join import JaccardJoin, split_into_segments
from edgeloom.llm.linking import JaccardThreshold, sort_items_by_frequency
from edgeloom.llm.ngrams import shingle_sets
from edgeloom.llm.shingle_census import count_unshared_shingles
from edgeloom.sources.frames import create_small_df
from tests.llm.corpora import (
    brute_force_components,
    replace_random_words,
    generate_words,
    shingles,
    generate_near_duplicate_corpus,
    create_texts_df,
    with_clashing_columns,
)
from tests.support import rows_of


@given(st.lists(st.text(" \n\x0baAbé ", max_size=30), min_size=2, max_size=5))
def test_hashed_shingles_preserve_set_sizes_and_overlaps(texts):
    hashed = [set(hashes) for hashes in shingle_sets(pa.array(texts), 5).to_pylist()]
    assert list(map(len, hashed)) == [len(shingles(text)) for text in texts]
    assert len(hashed[0] & hashed[1]) == len(shingles(texts[0]) & shingles(texts[1]))


@pytest.mark.parametrize(
    ("similarity", "width", "fragments"), [(0.8, 5, 8), (0.9, 2, 3)]
)
def test_components_match_brute_force(
    spark, as_on_a_cluster, similarity, width, fragments
):
    rows = generate_near_duplicate_corpus()
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    labels = brute_force_components(sets, similarity)
    result = JaccardJoin(similarity, width, fragments).components(
        create_texts_df(spark, rows)
    )
    assert rows_of(result) == sorted(
        (doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id in sets
    )


def test_similarity_threshold_is_inclusive(spark):
    words = generate_words(1, 104)
    rows = [(1, " ".join(words)), (2, " ".join(words[:84])), (3, " ".join(words[21:]))]
    result = JaccardJoin().components(create_texts_df(spark, rows))
    assert rows_of(result) == [(1, 100, 1), (2, 80, 1), (3, 79, 3)]


def test_near_duplicate_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    pair_counts = []
    original_sum_overlaps = jaccard_join.sum_partial_overlaps

    def sum_overlaps_spy(segments, pairs):
        pair_counts.append(pairs.count())
        return original_sum_overlaps(segments, pairs)

    monkeypatch.setattr(jaccard_join, "sum_partial_overlaps", sum_overlaps_spy)
    words = generate_words(2, 200)
    documents = create_texts_df(
        spark, [(n, replace_random_words(words, n, 1 + n % 3)) for n in range(3000)]
    )
    assert set(rows_of(JaccardJoin().components(documents), "component_id")) == {(0,)}
    assert sum(pair_counts) < 20 * 3000


def test_counts_shingles_unique_to_each_document(spark):
    rows = [(doc_id, text or "") for doc_id, text in generate_near_duplicate_corpus()]
    frequency = Counter(shingle for _, text in rows for shingle in shingles(text))
    expected = {
        doc_id: sum(frequency[shingle] == 1 for shingle in shingles(text))
        for doc_id, text in rows
    }
    counts_df = count_unshared_shingles(
        create_texts_df(spark, rows).toDF("id", "text"), 5, 0
    )
    assert dict(rows_of(counts_df)) == {
        doc_id: count for doc_id, count in expected.items() if count
    }


def test_fragments_are_contiguous_ranges_of_global_order(spark):
    items = shingle_sets(pa.array([" ".join(generate_words(3, 204))]), 5)[0].as_py()
    rows = [(0, items), (1, items), *((n, items[::n]) for n in range(2, 9))]
    sets_df = create_small_df(spark, rows, "id bigint, items array<bigint>")
    sorted_df = sort_items_by_frequency(sets_df, JaccardThreshold.of(0.8)).filter(
        "id = 0"
    )
    segments = rows_of(split_into_segments(sorted_df, 8), "fragment", "items")
    assert len(segments) >= 5
    assert [item for _, segment in segments for item in segment] == sorted_df.select(
        "shared.item"
    ).first()[0]


def test_handles_duplicate_ids_null_ids_and_column_collisions(spark):
    long_text = " ".join(generate_words(4, 60))
    other_text = " ".join(generate_words(5, 50))
    rows = [
        (1, long_text),
        (1, long_text),
        (2, long_text + " end"),
        (2, other_text),
        (3, other_text),
        (None, long_text),
        (4, None),
    ]
    documents = with_clashing_columns(create_texts_df(spark, rows))
    deduplicated_df = JaccardJoin().drop_near_copies(documents)
    assert deduplicated_df.columns == documents.columns
    assert rows_of(deduplicated_df, "doc_id", "text") == [
        (1, long_text),
        (3, other_text),
        (4, None),
        (None, long_text),
    ]


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError, match="similarity"):
        JaccardThreshold.of(0)
