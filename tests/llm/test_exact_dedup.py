"""Test streaming deduplication across restarts, with and without hash collisions."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from edgeloom.llm.exact_dedup import (
    StreamingDeduplicator,
    drop_exact_duplicates,
    sha256_hex,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_texts_df,
    with_clashing_columns,
    write_texts,
)
from tests.support import rows_of


def length_parity(text):
    return (F.length(text) % 2).cast("string")


def expected_verdicts(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[ascii_lower(text)].append(doc_id)
    return sorted(
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in groups.values()
        for doc_id in ids
    )


@pytest.mark.parametrize("digest", [sha256_hex, length_parity])
def test_deduplication_is_correct_after_each_restart(
    spark, as_on_a_cluster, tmp_path, digest
):
    texts = [
        *EDGE_CASE_TEXTS,
        "É",
        "é",
        "cat",
        "dog",
        *["Hot"] * 400,
        *EDGE_CASE_TEXTS,
        "DOG",
        "hOT",
        "É",
    ]
    rows = [((n * 7919) % 1009, text) for n, text in enumerate(texts)]
    for name, start, end in (("m", 0, 13), ("a", 13, 300), ("z", 300, len(rows))):
        write_texts(tmp_path / "in box" / f"{name}.parquet", rows[start:end])
        stream = StreamingDeduplicator(
            spark, f"{tmp_path}/in box", f"{tmp_path}/state", digest=digest
        )
        result = stream.catch_up().verdicts().drop("digest")
        assert rows_of(result) == expected_verdicts(rows[:end])


def test_state_stores_one_locator_per_digest_and_no_text(spark, tmp_path):
    source = write_texts(
        tmp_path / "one.parquet", [(5, "same"), (6, "other"), (7, "SAME")]
    )
    StreamingDeduplicator(spark, source, f"{tmp_path}/state").catch_up()
    state = (
        spark.read.format("statestore").load(f"{tmp_path}/state/checkpoint").collect()
    )
    assert len(state) == 2
    assert all(
        "one.parquet" in str(entry) and "same" not in str(entry) for entry in state
    )


def test_digest_match_raises_when_original_row_is_missing(spark, tmp_path):
    write_texts(tmp_path / "inbox" / "a.parquet", [(1, "first"), (2, "text")])
    stream = StreamingDeduplicator(
        spark, f"{tmp_path}/inbox", f"{tmp_path}/state"
    ).catch_up()
    write_texts(tmp_path / "inbox" / "a.parquet", [(1, "first")])
    write_texts(tmp_path / "inbox" / "b.parquet", [(3, "text")])
    with pytest.raises(StreamingQueryException, match="a source file has changed"):
        stream.catch_up()


def test_handles_duplicate_ids_null_ids_and_column_collisions(spark):
    rows = [
        (1, "a"),
        (2, "A"),
        (2, "A"),
        (2, "b"),
        (3, "B"),
        (None, "c"),
        (None, "c"),
        (4, None),
        (0, ""),
    ]
    documents = with_clashing_columns(create_texts_df(spark, rows))
    deduplicated_df = drop_exact_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert rows_of(deduplicated_df, "doc_id", "text") == [
        (2, "A"),
        (3, "B"),
        (4, None),
        (None, "c"),
    ]
