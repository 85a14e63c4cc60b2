"""Shared test helpers."""

from __future__ import annotations

import io
import math
import os
import re
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter

from edgeloom.graph import Graph
from edgeloom.jobs import Job
from edgeloom.sources.frames import create_small_df

# Disable automatic broadcast joins and AQE partition coalescing.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_SQL_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "SMALLINT": "smallint",
    "TINYINT": "tinyint",
    "DOUBLE": "double",
    "FLOAT": "float",
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE[]": "array<double>",
    "BIGINT[]": "array<bigint>",
    "VARCHAR[]": "array<string>",
}


def data_folder(scale: str) -> str:
    """Return the folder containing the sample tables for the given scale."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{pattern}'")
    return connection


def query(folder: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in the folder and return its rows."""
    with connect_duckdb(folder) as connection:
        return connection.execute(sql).fetchall()


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    selected_df = frame.select(*columns) if columns else frame
    return sorted((tuple(row) for row in selected_df.collect()), key=_sort_key)


def collect_ordered_column(frame: DataFrame, order_by: str, column: str) -> list:
    """Collect the values of ``column`` into a list, sorted by ``order_by``."""
    return [
        row[column] for row in sorted(frame.collect(), key=lambda row: row[order_by])
    ]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and floating-point rounding error."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _same(actual_row, expected_row), f"{actual_row} != {expected_row}"


def assert_matches_sql(frame: DataFrame, folder: str, sql: str) -> None:
    """Assert that the DataFrame's schema and rows match the result of a DuckDB query."""
    with connect_duckdb(folder) as connection:
        result = connection.execute(sql)
        columns = [
            (name, _SQL_TYPES[str(sql_type)])
            for name, sql_type, *_ in result.description
        ]
        expected = result.fetchall()
    assert frame.dtypes == columns, f"{frame.dtypes} != {columns}"
    assert_same_rows(rows_of(frame), expected)


def create_graph(spark, vertices, edges, edge_columns: str = "") -> Graph:
    """Create a graph from vertex IDs and ``(src, dst, ...)`` tuples."""
    schema = ", ".join(filter(None, ["src bigint, dst bigint", edge_columns]))
    vertices_df = create_small_df(
        spark, [(vertex,) for vertex in vertices], "id bigint"
    )
    return Graph(vertices_df, create_small_df(spark, edges, schema))


@contextmanager
def running(spark, jobs: Iterable[Job], folder: str) -> Iterator[dict[str, Future]]:
    """Run jobs concurrently, since a single job leaves most cores idle on small tables."""
    pool = ThreadPoolExecutor(4)
    try:
        yield {job.__name__: pool.submit(job, spark, folder) for job in jobs}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def recorded_writes() -> Iterator[list[tuple[DataFrame, str]]]:
    """Record the DataFrame and path of each Parquet write made within the context."""
    writes = []
    original_write = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str, **options) -> None:
        writes.append((writer._df, path))
        original_write(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", record_write):
        yield writes


def assert_plans_scale(dfs: Iterable[DataFrame]) -> None:
    """Assert that no plan has a Cartesian or nested-loop join, Python UDF or single-partition sort."""
    unscalable_pattern = r"CartesianProduct|NestedLoopJoin|Python|Arrow|Sort .*\n.*Exchange SinglePartition"
    violations = [
        (m[0], plan)
        for plan in map(plan_of, dfs)
        if (m := re.search(unscalable_pattern, plan))
    ]
    assert not violations, "\n".join(
        f"{operator} in\n{plan}" for operator, plan in violations
    )


def with_read_failure(frame: DataFrame) -> DataFrame:
    """Return the DataFrame with a filter that raises an error when any row is read."""
    return frame.filter(
        f"raise_error('stopped on purpose at ' || {frame.columns[0]}) IS NULL"
    )


def plan_of(frame: DataFrame) -> str:
    """Return the physical plan as text. After an action on the DataFrame, this is the final AQE plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        frame.explain()
    return buffer.getvalue()


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session settings."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return 0, [_sort_key(item) for item in value]
    if value is None:
        return 2, 0
    return (1, 0) if isinstance(value, float) and math.isnan(value) else (0, value)


def _same(got, wanted) -> bool:
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_same, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-15)
    return got == wanted
