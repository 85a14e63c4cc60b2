"""Run Spark SQL over a graph's tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.functions.names import quoted
from edgeloom.graph import Graph
from edgeloom.operators.adjacency import IndexedEdges
from edgeloom.sources.frames import TableLike, as_frame

DEFAULT_ALIAS = "query_relation"


def expose(prefix: str, graph: Graph | IndexedEdges) -> list[str]:
    """Register a graph's tables as temporary views ``<prefix>_<table>`` and return their names.

    Every graph has ``vertices`` and ``edges``. An indexed graph also has ``offsets`` and
    ``targets`` (the destination vertices). Nothing is materialized, so query filters are pushed
    down to the scans. Only ``offsets`` triggers an eager scan, to count edges per vertex block.
    """
    if isinstance(graph, Graph):
        tables = {"vertices": graph.vertices, "edges": graph.edges}
    else:
        tables = {
            "vertices": graph.sources.rows,
            "targets": graph.targets.rows,
            "edges": graph.edges,
            "offsets": graph.offsets,
        }
    views = {f"{prefix}_{table}": df for table, df in tables.items()}
    for view_name, df in views.items():
        df.createOrReplaceTempView(quoted(view_name))
    return list(views)


def run_sql(
    spark: SparkSession,
    statement: str,
    parameters: Mapping[str, Any] | Sequence[Any] | None = None,
    alias: str = DEFAULT_ALIAS,
) -> DataFrame:
    """Run a statement, binding a mapping to ``:name`` markers or a sequence to ``?`` markers.

    Parameters are always bound as values, even if they contain quotes, and a missing parameter
    raises an error. Naive datetimes are bound as ``timestamp_ntz``.
    """
    if isinstance(parameters, Mapping):
        parameters = {
            name: _to_sql_parameter(value) for name, value in parameters.items()
        }
    elif parameters is not None:
        parameters = [_to_sql_parameter(value) for value in parameters]
    return spark.sql(statement, args=parameters).alias(alias)


def run_sql_for_each(
    spark: SparkSession,
    query: str,
    parameter_sets: TableLike,
    alias: str = DEFAULT_ALIAS,
) -> DataFrame:
    """Run a lateral subquery for each row of ``parameter_sets``, aliased as ``parameters``.

    Each result row starts with its parameter columns. Spark decorrelates the query into joins, so
    its tables are scanned once regardless of the number of parameter sets. Use equality predicates
    on parameters to keep those joins cheap. Parameters are always treated as values, and a missing
    parameter raises an error. For bulk inserts, use ``upkeep.append_rows``.
    """
    escaped_query = query.replace("{", "{{").replace("}", "}}")
    statement = f"SELECT * FROM {{sets}} AS parameters, LATERAL ({escaped_query}\n)"
    return spark.sql(statement, sets=as_frame(spark, parameter_sets)).alias(alias)


def _to_sql_parameter(value: Any) -> Any:
    if isinstance(value, datetime) and value.tzinfo is None:
        return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")
    return value
