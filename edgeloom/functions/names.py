"""Utilities for handling arbitrary user-supplied column names."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import count

from pyspark.sql import DataFrame


def quoted(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, handling dots, spaces, backticks and keywords."""
    return "`" + name.replace("`", "``") + "`"


def alias_expr(column: str, alias: str) -> str:
    """Build a SQL expression that selects ``column`` as ``alias``."""
    return f"{quoted(column)} AS {quoted(alias)}"


def make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Return the first unused name among ``name``, ``name_0``, ``name_1``, ..., ignoring case."""
    used = {existing.lower() for existing in existing_names}
    if name.lower() not in used:
        return name
    return next(f"{name}_{i}" for i in count() if f"{name}_{i}".lower() not in used)


def resolve_name_conflicts(
    names: Iterable[str], reserved: Iterable[str]
) -> dict[str, str]:
    """Map each name to itself or, if it is reserved, to the first unused ``<name>_<i>``."""
    reserved_lower = {name.lower() for name in reserved}
    mapping = {name: name for name in names}
    for name in mapping:
        if name.lower() in reserved_lower:
            mapping[name] = make_unique_name(name, [*reserved_lower, *mapping.values()])
    return mapping


def rename_reserved_columns(df: DataFrame, *reserved: str) -> DataFrame:
    """Rename columns that collide with the ``reserved`` names by adding a numeric suffix."""
    mapping = resolve_name_conflicts(df.columns, reserved)
    return df.toDF(*(mapping[name] for name in df.columns))


def columns_except(df: DataFrame, *excluded: str) -> list[str]:
    """Return the column names that are not in ``excluded``, preserving their order."""
    return [name for name in df.columns if name not in excluded]
