"""Convert a table name or an in-memory container to a DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any, Union

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edgeloom.sources.tables import TableStore

TableLike = Union[str, DataFrame, pd.DataFrame, pa.Table, Mapping[str, Any]]

# Spark has no unsigned or half-precision types, so widen them losslessly.
_WIDER_TYPES = {
    pa.uint8(): pa.int16(),
    pa.uint16(): pa.int32(),
    pa.uint32(): pa.int64(),
    pa.uint64(): pa.decimal128(20, 0),
    pa.float16(): pa.float32(),
    pa.string_view(): pa.string(),
}


def as_frame(
    spark: SparkSession, table: TableLike, tables: TableStore | None = None
) -> DataFrame:
    """Read a named table from ``tables`` or the session catalog, or convert an in-memory container.

    Supported containers are pandas DataFrames, mappings from column names to arrays, and anything
    that exports an Arrow stream, such as Arrow tables and Polars DataFrames. A pandas index is
    ignored, and the input is never mutated. NaN becomes null for pandas input, where it marks a
    missing value, and is preserved for all other containers.
    """
    if isinstance(table, DataFrame):
        return table
    if isinstance(table, str):
        return spark.table(table) if tables is None else tables.read(table)
    if isinstance(table, pd.DataFrame):
        arrow_table = pa.Table.from_pandas(table, preserve_index=False)
    elif isinstance(table, Mapping):
        arrow_table = pa.table(
            {name: _as_column(values) for name, values in table.items()}
        )
    elif hasattr(table, "__arrow_c_stream__"):
        arrow_table = pa.table(table)
    else:
        raise TypeError(
            f"can't use a {type(table).__name__} as a table; give a name, a Spark or pandas "
            "DataFrame, a mapping of arrays or an Arrow-compatible table"
        )
    schema = pa.schema(
        field.with_type(_to_spark_compatible_type(field.type))
        for field in arrow_table.schema
    )
    return spark.createDataFrame(arrow_table.cast(schema))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame whose size is known to the optimizer."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _as_column(values: Any) -> Any:
    """Convert a 2-D array to a list of rows; return any other input unchanged."""
    return list(values) if getattr(values, "ndim", 1) == 2 else values


def _to_spark_compatible_type(arrow_type: pa.DataType) -> pa.DataType:
    if pa.types.is_dictionary(arrow_type):
        return _to_spark_compatible_type(arrow_type.value_type)
    if isinstance(arrow_type, (pa.ListType, pa.LargeListType, pa.FixedSizeListType)):
        return pa.list_(_to_spark_compatible_type(arrow_type.value_type))
    return _WIDER_TYPES.get(arrow_type, arrow_type)
