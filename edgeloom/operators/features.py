"""Select properties to use as features and assemble them into feature vectors."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField

from edgeloom.errors import NonNumericFeatureError
from edgeloom.functions.names import quoted, resolve_name_conflicts
from edgeloom.functions.types import is_feature_type
from edgeloom.graph import EdgeTable, PropertyGraph, VertexTable
from edgeloom.operators.adjacency import Adjacency, get_edge_column_aliases
from edgeloom.operators.ids import VERTEX_COLUMNS, VertexIndex

Table = TypeVar("Table", VertexTable, EdgeTable)


@dataclass(frozen=True)
class FeaturePolicy:
    """Rules for converting properties to features. Selection uses the schema only, never the data.

    Attributes:
        strict: Raise on the first property with an unsupported type instead of dropping it.
        by_name: Sort features by name instead of keeping declaration order.
        by_name_if_dropped: Sort by name only in tables where at least one property is dropped.
        decimals: Also accept decimal columns.
        list_widths: Array columns to accept, mapped to the number of elements to take from each.
        fill: Fill value for nulls in a feature vector. Nulls are preserved by default.
    """

    strict: bool = False
    by_name: bool = False
    decimals: bool = False
    list_widths: Mapping[str, int] = field(default_factory=dict)
    fill: float | None = None
    by_name_if_dropped: bool = False

    def accepts(self, column: StructField) -> bool:
        """Return whether a column can be used as a feature."""
        data_type = column.dataType
        if isinstance(data_type, ArrayType) and column.name in self.list_widths:
            data_type = data_type.elementType
        return is_feature_type(data_type, self.decimals)

    def select(self, table: Table) -> Table:
        """Return a copy of the table with only the properties accepted as features."""
        features = []
        for name in dict.fromkeys(table.properties):
            column = table.rows.schema[name]
            if self.accepts(column):
                features.append(name)
            elif self.strict:
                raise NonNumericFeatureError(
                    f"column {name} of table {table.name} is {column.dataType.simpleString()}, "
                    "which can't be a feature"
                )
        by_name = (
            self.by_name
            or self.by_name_if_dropped
            and set(features) != set(table.properties)
        )
        return replace(table, properties=sorted(features) if by_name else features)

    def select_all(self, graph: PropertyGraph) -> PropertyGraph:
        """Return a copy of the graph with feature selection applied to every table."""
        return PropertyGraph(
            graph.name,
            [self.select(table) for table in graph.vertex_tables],
            [self.select(table) for table in graph.edge_tables],
        )


DEFAULT_POLICY = FeaturePolicy()


class FeatureMatrix(NamedTuple):
    """Rows with an ``array<double>`` of features, and the name of each position in it."""

    rows: DataFrame
    names: list[str]


def build_node_matrix(
    table: VertexTable, index: VertexIndex, policy: FeaturePolicy = DEFAULT_POLICY
) -> FeatureMatrix:
    """Return ``vid``, ``vkey`` and the feature vector ``x`` for each indexed vertex of ``table``."""
    vector, names = _assemble_feature_vector(
        table, resolve_name_conflicts(table.properties, VERTEX_COLUMNS), policy
    )
    return FeatureMatrix(index.rows.select("vid", "vkey", vector.alias("x")), names)


def build_edge_matrix(
    table: EdgeTable, adjacency: Adjacency, policy: FeaturePolicy = DEFAULT_POLICY
) -> FeatureMatrix:
    """Return ``pos``, ``src``, ``dst`` and vector ``edge_attr`` per edge built from ``table``."""
    vector, names = _assemble_feature_vector(
        table, get_edge_column_aliases(table), policy
    )
    features_df = adjacency.edges.select("pos", "src", "dst", vector.alias("edge_attr"))
    return FeatureMatrix(features_df, names)


def _assemble_feature_vector(
    table: Table, aliases: Mapping[str, str], policy: FeaturePolicy
) -> tuple[Column, list[str]]:
    feature_exprs = {}
    for name in policy.select(table).properties:
        column = quoted(aliases[name])
        if isinstance(table.rows.schema[name].dataType, ArrayType):
            for i in range(policy.list_widths[name]):
                feature_exprs[f"{name}[{i}]"] = f"get({column}, {i})"
        else:
            feature_exprs[name] = column
    feature_cols = [
        F.expr(f"CAST({expr} AS DOUBLE)") for expr in feature_exprs.values()
    ]
    if policy.fill is not None:
        feature_cols = [
            F.coalesce(col, F.lit(float(policy.fill))) for col in feature_cols
        ]
    return F.array(*feature_cols).cast("array<double>"), list(feature_exprs)
