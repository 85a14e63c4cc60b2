"""Numeric and timestamp expression builders. Expressions are passed and returned as SQL strings."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta


def finite_or_null(expr: str) -> str:
    """Cast to double, returning null for null, NaN or infinite values."""
    return f"IF(abs(double({expr})) < double('inf'), double({expr}), NULL)"


def signed_log(expr: str) -> str:
    """Apply a sign-preserving ``log1p`` transform to compress heavy-tailed values."""
    return f"signum(double({expr})) * log1p(abs(double({expr})))"


def weighted_sum(weights: Iterable[float], exprs: Iterable[str]) -> str:
    """Sum the expressions, each multiplied by its constant weight."""
    terms = (
        f"{float(weight)!r}D * {expr}"
        for weight, expr in zip(weights, exprs, strict=True)
    )
    return f"({' + '.join(terms)})"


def hashed_fraction(*values: str | int) -> str:
    """Hash the values to a deterministic pseudorandom number in ``[0, 1)``."""
    return (
        f"(shiftrightunsigned(xxhash64({', '.join(map(str, values))}), 11) / {2**53}D)"
    )


def micros_between(start: str, end: str) -> str:
    """Compute the exact microseconds between timestamps, independent of the session time zone."""
    return f"CAST(CAST({end} - {start} AS DECIMAL(20, 6)) * 1000000 AS BIGINT)"


def epoch_micros(timestamp: str) -> str:
    """Convert a ``TIMESTAMP_NTZ`` to microseconds since the Unix epoch."""
    return micros_between("TIMESTAMP_NTZ '1970-01-01 00:00:00'", timestamp)


def interval_literal(duration: timedelta) -> str:
    """Format a duration as a SQL ``INTERVAL`` literal."""
    return f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS"


def long_array_literal(values: Iterable[int]) -> str:
    """A constant ``array<bigint>`` that is one node of the plan, however long it is."""
    return f"CAST(split('{' '.join(map(str, values))}', ' ') AS ARRAY<BIGINT>)"
