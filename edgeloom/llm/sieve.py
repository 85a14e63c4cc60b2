"""Prefilter wide rows before a selective join to avoid shuffling rows that cannot match.

The join keys go into a fixed-size Bloom filter, which is broadcast. It has no false negatives. The
false positive rate is about 1% at two million keys and approaches 100% beyond fifty million, at
which point the join shuffles every row, as it would without the filter.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.plans.combine import aggregate

# The filter is a table of at most this many 64-bit words. A key sets three bits of one word.
_WORDS = 2**19
_BIT_SHIFTS = (40, 46, 52)


class PrefilterResult(NamedTuple):
    """Rows whose key may match (``suspects``) and rows whose key cannot match (``others``)."""

    suspects: DataFrame
    others: DataFrame


def prefilter_by_key(rows: DataFrame, keys_df: DataFrame, key: str) -> PrefilterResult:
    """Split ``rows`` by whether their ``key`` may be present in ``keys_df``.

    The key column must have the same type in both DataFrames. Null keys never match.
    """
    word_expr = f"pmod(xxhash64({key}), {_WORDS}) AS sieve_word"
    mask_expr = " | ".join(
        f"shiftleft(1L, int((xxhash64({key}) >> {n}) & 63))" for n in _BIT_SHIFTS
    )
    bloom_df = aggregate(
        keys_df.selectExpr(key, word_expr),
        "sieve_word",
        sieve_bits=f"bit_or({mask_expr})",
    )
    joined_df = rows.selectExpr("*", word_expr).join(
        F.broadcast(bloom_df), "sieve_word", "left"
    )
    may_match = F.expr(f"{key} IS NOT NULL AND (~sieve_bits & ({mask_expr})) <=> 0")
    return PrefilterResult(
        *(
            joined_df.filter(condition).select(rows.columns)
            for condition in (may_match, ~may_match)
        )
    )
