"""Ingest uploaded CSV edge files, validating each line so that bad records never fail a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.graph import VertexTable
from edgeloom.plans.combine import left_join_spreading_nulls
from edgeloom.plans.scratch import materialize
from edgeloom.sources.tables import TableStore

FIELDS = ("from_id", "to_id", "strength", "created_at")

# Valid format for each field. Strength and timestamp may also be empty.
_ID_PATTERN = "[0-9]{1,18}"
_STRENGTH_PATTERN = r"[0-9]{1,18}(\.[0-9]+)?"
_TIMESTAMP_PATTERN = (
    "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)


def read_edge_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of the files under ``path`` as ``file_name`` and ``raw_text``."""
    return spark.read.text(path).selectExpr("_metadata.file_name", "value AS raw_text")


def import_lines(
    lines: DataFrame,
    vertices: VertexTable,
    tables: TableStore,
    edge_table: str,
    quarantine_table: str,
) -> None:
    """Create a typed edge table from the valid lines and a quarantine table from the rest."""
    classified = materialize(classify_lines(lines, vertices))
    tables.create(
        {
            edge_table: classified.filter("status = 'loaded'").drop(
                "raw_text", "status"
            ),
            quarantine_table: classified.filter("status <> 'loaded'"),
        }
    )


def classify_lines(lines: DataFrame, vertices: VertexTable) -> DataFrame:
    """Parse and validate ``raw_text``, adding a ``status`` and the four typed fields.

    The status is the first match among ``header``, ``bad_shape``, ``bad_id``, ``bad_strength``,
    ``bad_time``, ``unknown_vertex`` and ``loaded``. Typed fields are set only for the last two.
    """
    status_expr = "coalesce(fault, IF(from_known AND to_known, 'loaded', 'unknown_vertex')) AS status"
    df = _parse_lines(lines)
    for endpoint in ("from", "to"):
        vertex_keys = vertices.keys(f"{endpoint}_id").selectExpr(
            "*", f"true AS {endpoint}_known"
        )
        df = left_join_spreading_nulls(df, vertex_keys, f"{endpoint}_id")
    return df.selectExpr("line.*", status_expr, *FIELDS)


def _parse_lines(lines: DataFrame) -> DataFrame:
    raw_fields = lines.selectExpr(
        "struct(*) AS line", "split(raw_text, ',', 5) AS parts"
    ).selectExpr(
        "line",
        "size(parts) AS field_count",
        *(f"trim(get(parts, {i})) AS {name}" for i, name in enumerate(FIELDS)),
    )
    header = ",".join(FIELDS)
    error_expr = f"""
        CASE WHEN line.raw_text = '{header}' THEN 'header'
             WHEN field_count IS DISTINCT FROM {len(FIELDS)} THEN 'bad_shape'
             WHEN NOT ({_full_match_sql('from_id', _ID_PATTERN)} AND {_full_match_sql('to_id', _ID_PATTERN)}) THEN 'bad_id'
             WHEN strength <> '' AND NOT {_full_match_sql('strength', _STRENGTH_PATTERN)} THEN 'bad_strength'
             WHEN created_at <> '' AND (NOT {_full_match_sql('created_at', _TIMESTAMP_PATTERN)}
                  OR try_cast(created_at AS TIMESTAMP_NTZ) IS NULL) THEN 'bad_time'
        END AS fault"""
    types = ("BIGINT", "BIGINT", "DOUBLE", "TIMESTAMP_NTZ")
    return raw_fields.selectExpr("*", error_expr).selectExpr(
        "line",
        "fault",
        *(
            f"try_cast(IF(fault IS NULL, {f}, NULL) AS {t}) AS {f}"
            for f, t in zip(FIELDS, types)
        ),
    )


def _full_match_sql(field: str, pattern: str) -> str:
    return rf"({field} RLIKE r'\A{pattern}\z')"
