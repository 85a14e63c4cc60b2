"""Test BPE encoding against tiktoken, and streaming decoding against whole-text decoding."""

from __future__ import annotations

import base64
import hashlib
import os
from itertools import cycle, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from edgeloom.llm import jobs
from edgeloom.llm.bpe import Codec
from edgeloom.llm.pieces import SPLIT_PATTERN, split_by_pattern, split_standard
from edgeloom.llm.transducers import ID_TYPE, MergeTransducer, Utf8Assembler
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_words,
    create_texts_df,
    write_texts,
)
from tests.support import plan_of, query, rows_of

SINGLE_BYTES = {bytes([value]): value for value in range(256)}


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / jobs.RANK_FILE).read_bytes().splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def codec(ranks) -> Codec:
    return Codec(ranks)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return create_tiktoken_encoder(ranks)


def create_tiktoken_encoder(ranks):
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


def encode_to_ids(codec: Codec, text: str) -> list[int]:
    return np.frombuffer(codec.encode(pa.array([text]))[0].as_py(), ID_TYPE).tolist()


@settings(deadline=None, max_examples=500)
@given(st.lists(st.text("'strevmldé0- \n\x85😀", max_size=12) | st.text(max_size=12)))
def test_batch_split_matches_regex_split(texts):
    batch = pa.array(["cut off", *texts], pa.string())[1:]
    assert (
        split_standard(batch).to_pylist()
        == split_by_pattern(batch, SPLIT_PATTERN).to_pylist()
    )


def test_rebuilt_transducer_returns_same_ids(ranks):
    pieces = pa.array([word.encode() for word in [*generate_words(1, 300), "ab" * 500]])
    small = MergeTransducer(ranks, max_arcs=50)
    large = MergeTransducer(ranks)
    assert small.run_each(pieces) == small.run_each(pieces) == large.run_each(pieces)


@settings(deadline=None, max_examples=300)
@given(st.text("the aAé'st09.-= \n\t\x1c\x85 　中😀²Ⅷ", max_size=80))
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, text):
    assert encode_to_ids(codec, text) == expected_ids(text)
    assert codec.decode(codec.encode(pa.array([text]))).to_pylist() == [text]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=60),
)
def test_encoding_matches_tiktoken_for_any_vocabulary(tokens, text):
    ranks = SINGLE_BYTES | {token.encode(): 256 + n for n, token in enumerate(tokens)}
    assert encode_to_ids(Codec(ranks), text) == create_tiktoken_encoder(ranks)(text)


@pytest.mark.parametrize("unit", [b"a", b" ", b"-", b"0", b"ab", b"the", "中".encode()])
def test_infinite_input_is_encoded_with_bounded_lookahead(ranks, expected_ids, unit):
    token_lengths = {rank: len(token) for token, rank in ranks.items()}
    consumed = bytearray()

    def generate_bytes():
        for byte in cycle(unit):
            consumed.append(byte)
            yield byte

    ids = list(islice(MergeTransducer(ranks, max_arcs=200).run(generate_bytes()), 300))
    assert len(consumed) - sum(token_lengths[token_id] for token_id in ids) <= 3 * max(
        token_lengths.values()
    )
    assert ids == expected_ids(unit.decode() * 30_000)[:300]


@given(
    st.binary(max_size=24) | st.text(max_size=12).map(str.encode),
    st.sets(st.integers(0, 48)),
)
def test_chunked_decoding_matches_full_decoding(data, split_offsets):
    assembler = Utf8Assembler()
    parts = [
        assembler.feed(data[a:b])
        for a, b in pairwise([0, *sorted(split_offsets), None])
    ]
    assert "".join(parts) + assembler.finish() == data.decode(errors="replace")


def test_multi_token_character_is_emitted_on_last_byte():
    parts = Codec(SINGLE_BYTES).decode_stream([byte] for byte in "a€".encode())
    assert list(parts) == ["a", "", "", "€", ""]
    with pytest.raises(IndexError):
        list(Codec(SINGLE_BYTES).decode_stream([[256]]))


def test_round_trip_job_digests_match_tiktoken(spark, sample, tmp_path, expected_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        *(t for (t,) in query(sample, "SELECT text FROM documents")),
    ]
    rows = [(0, None), *enumerate(texts), (None, "no id")]
    write_texts(tmp_path / "documents.parquet", rows)

    def compute_expected(text: str) -> tuple:
        ids = np.array(expected_ids(text), "<u4")
        return len(ids), *(
            hashlib.sha256(data).hexdigest() for data in (ids, text.encode())
        )

    result = jobs.token_round_trip(spark, str(tmp_path))
    assert rows_of(result) == [
        (doc_id, *compute_expected(text or "")) for doc_id, text in rows
    ]
    assert plan_of(result).count("ArrowEvalPython") == 1 and "Exchange" not in plan_of(
        result
    )


def test_ids_can_be_decoded_in_separate_step(spark):
    tokenizer = jobs.load_tokenizer(spark)
    rows = list(enumerate(EDGE_CASE_TEXTS))
    encoded = create_texts_df(spark, rows).withColumn("ids", tokenizer.encode("text"))
    decoded = encoded.select("doc_id", tokenizer.decode(encoded.ids))
    assert rows_of(decoded) == [(doc_id, text or "") for doc_id, text in rows]
