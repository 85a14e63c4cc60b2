"""Byte-level BPE encoding and decoding as column functions. Neither needs a shuffle.

The vocabulary is broadcast. Each Python worker compiles it to a transducer and keeps the parts used
by the corpus in a bounded cache that is reused across tasks.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.columns import sanitise_text
from edgeloom.llm.pieces import unflatten_bytes, split_standard
from edgeloom.llm.transducers import ID_TYPE, MergeTransducer, Utf8Assembler
from edgeloom.llm.workers import map_values

Splitter = Callable[[pa.Array], pa.ListArray]

_IDS_PER_CHUNK = 65_536


class Codec:
    """Encodes and decodes batches of texts with a vocabulary whose ranks are the token ids.

    ``split`` is the pre-tokenizer; use ``pieces.split_by_pattern`` for a custom split pattern.
    """

    def __init__(self, ranks: Mapping[bytes, int], split: Splitter = split_standard):
        self._ranks, self._split = ranks, split

    @classmethod
    def from_rank_file(
        cls, path: str | Path, split: Splitter = split_standard
    ) -> Codec:
        """Load a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {b64decode(token): int(rank) for token, rank in filter(None, lines)}, split
        )

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Encode each text as packed token ids, treating special tokens as ordinary text."""
        pieces = self._split(texts)
        dict_encoded = pieces.values.dictionary_encode()
        # A piece in the vocabulary maps to a single token, even if no merge sequence produces it.
        exact_matches = self._packed_ids.take(
            pc.index_in(dict_encoded.dictionary, self._tokens)
        )
        packed = pc.coalesce(
            exact_matches, self._transducer.run_each(dict_encoded.dictionary)
        )
        ids_per_text = pa.ListArray.from_arrays(
            pieces.offsets, packed.take(dict_encoded.indices)
        )
        return pc.binary_join(ids_per_text, b"")

    def decode(self, packed: pa.Array) -> pa.StringArray:
        """Decode each sequence of packed token ids to text."""

        def iter_chunks(ids: np.ndarray) -> Iterator[np.ndarray]:
            return (
                ids[i : i + _IDS_PER_CHUNK] for i in range(0, len(ids), _IDS_PER_CHUNK)
            )

        id_arrays = (np.frombuffer(value, ID_TYPE) for value in packed.to_pylist())
        return pa.array(
            ["".join(self.decode_stream(iter_chunks(ids))) for ids in id_arrays],
            pa.string(),
        )

    def decode_stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Incrementally decode chunks of ids, handling UTF-8 characters that span tokens."""
        assembler = Utf8Assembler()
        for ids in chunks:
            tokens = self._tokens.take(pa.array(ids, pa.uint32()))
            if tokens.null_count:
                raise IndexError("a token id isn't in the vocabulary")
            yield assembler.feed(
                tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
            )
        yield assembler.finish()

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Encode and then decode each text, returning a struct of ``ids`` and ``decoded``."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    @cached_property
    def _transducer(self) -> MergeTransducer:
        return MergeTransducer(self._ranks)

    @cached_property
    def _tokens(self) -> pa.BinaryArray:
        id_to_token = {rank: token for token, rank in self._ranks.items()}
        return pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())

    @cached_property
    def _packed_ids(self) -> pa.BinaryArray:
        ids = np.arange(len(self._tokens) + 1, dtype=np.int32)
        return unflatten_bytes(ids * ID_TYPE.itemsize, ids.astype(ID_TYPE))


class Tokenizer:
    """Broadcasts a codec once and applies it to Spark columns."""

    def __init__(self, spark: SparkSession, codec: Codec):
        self._spark = spark
        self._codec = spark.sparkContext.broadcast(codec)

    def encode(self, text: Column | str) -> Column:
        """Encode each full text as packed ``ID_TYPE`` ids; null or empty text yields no ids."""
        return self._apply(Codec.encode, sanitise_text(text), "binary")

    def decode(self, packed: Column) -> Column:
        """Decode packed ids to text; null yields an empty string and unknown ids raise an error."""
        return self._apply(Codec.decode, F.coalesce(packed, F.lit(b"")), "string")

    def round_trip(self, text: Column | str) -> Column:
        """Return ``ids`` and ``decoded`` text using one Python worker per task instead of two."""
        return self._apply(
            Codec.round_trip, sanitise_text(text), "ids binary, decoded string"
        )

    def _apply(
        self,
        method: Callable[[Codec, pa.Array], pa.Array],
        values: Column,
        result_type: str,
    ) -> Column:
        codec = self._codec
        return map_values(
            self._spark, values, lambda batch: method(codec.value, batch), result_type
        )


def token_count(packed: Column) -> Column:
    """Return the number of token ids in each packed value."""
    return (F.octet_length(packed) / ID_TYPE.itemsize).cast("bigint")
