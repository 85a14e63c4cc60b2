"""Column expressions shared by the corpus operators. All of them are evaluated in the JVM."""

from __future__ import annotations

import json
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.names import quoted, resolve_name_conflicts


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains a dot."""
    return F.col(quoted(name))


def sanitise_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD. Accepts a column or name."""
    text = column(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def typed_literal(value: object, data_type: str) -> Column:
    """Convert nested lists and dictionaries to a single literal of the given SQL type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def add_result_columns(df: DataFrame, **results: Column) -> DataFrame:
    """Append result columns, renaming any conflicting input column to ``<name>_<i>``."""
    input_cols = (
        column(old).alias(new)
        for old, new in resolve_name_conflicts(df.columns, results).items()
    )
    return df.select(
        *input_cols, *(result.alias(name) for name, result in results.items())
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, using ``lower`` as a fast path for pure ASCII text."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def uniform_draw(*keys: Column) -> Column:
    """Hash the keys to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression at each reference, and per element inside a lambda.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array (e.g. running sum or max) by stride doubling.

    This is O(n log n), whereas appending to the accumulator in ``aggregate`` is O(n^2).
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(initial: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int"))
        return F.aggregate(
            F.transform(exponents, lambda p: F.pow(2, p).cast("int")),
            initial,
            scan_step,
        )

    return let(values, scan)
