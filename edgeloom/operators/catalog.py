"""Describe, validate and build every graph in a catalog."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from edgeloom.errors import InvalidKeyError
from edgeloom.functions.names import quoted
from edgeloom.graph import EdgeTable, Relation, VertexTable
from edgeloom.operators.adjacency import compress, resolve_edges
from edgeloom.operators.features import DEFAULT_POLICY, FeaturePolicy
from edgeloom.operators.ids import VertexIndex, index_vertices
from edgeloom.plans.combine import union_all
from edgeloom.plans.parallel import map_concurrently
from edgeloom.sinks.adjacency_store import AdjacencyStore
from edgeloom.sources.catalog import CatalogEntry, GraphCatalog
from edgeloom.sources.frames import create_small_df

_KEY_TYPES = (LongType(), StringType())


def build_catalog(catalog: GraphCatalog, store: AdjacencyStore) -> DataFrame:
    """Save each valid edge entry's adjacency under its ``entry_id`` and return a status report.

    ``status`` is the first match among ``missing`` (unknown table or column), ``bad_type`` (join
    keys that aren't both bigint or both string), ``bad_keys`` (null or duplicate vertex keys) and
    ``built``. An invalid entry doesn't stop the others, and each vertex key is indexed only once.
    """
    entries = [entry for entry in catalog.entries if entry.kind == "edge"]
    schema_errors = {entry: _find_schema_error(catalog, entry) for entry in entries}
    endpoints = [
        ep
        for entry in entries
        if not schema_errors[entry]
        for ep in (entry.source, entry.target)
    ]
    keys = sorted({(ep.table, ep.column) for ep in endpoints})
    indexes = dict(
        zip(
            keys,
            map_concurrently(
                catalog.spark, lambda key: _try_index_vertices(catalog, *key), keys
            ),
        )
    )

    def build_entry(entry: CatalogEntry) -> tuple:
        sources = indexes.get((entry.source.table, entry.source.column))
        targets = indexes.get((entry.target.table, entry.target.column))
        if schema_errors[entry] or sources is None or targets is None:
            return (
                entry.entry_id,
                entry.graph_name,
                schema_errors[entry] or "bad_keys",
                *[None] * 4,
            )
        relation = Relation(entry.source.table, entry.member_table, entry.target.table)
        edges = catalog.tables[entry.member_table]
        table = EdgeTable(relation, edges, entry.source.key, entry.target.key)
        stored = store.save(
            compress(resolve_edges(table, sources, targets)), entry.entry_id
        )
        (max_out_degree,) = (
            stored.offsets().selectExpr("coalesce(max(row_end - row_start), 0)").first()
        )
        return (
            entry.entry_id,
            entry.graph_name,
            "built",
            *stored.shape,
            stored.edge_count,
            max_out_degree,
        )

    return create_small_df(
        catalog.spark,
        map_concurrently(catalog.spark, build_entry, entries),
        "entry_id bigint, graph_name string, status string, "
        "n_src bigint, n_dst bigint, edge_count bigint, max_out_degree bigint",
    )


def describe_properties(
    catalog: GraphCatalog, policy: FeaturePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per declared property, with its export treatment and non-null count.

    ``treatment`` is ``feature``, ``dropped`` or ``missing``. ``strict_ok`` indicates whether a
    strict export of the property's graph would succeed.
    """
    properties = [
        (
            entry,
            name,
            _classify_property(catalog.column(entry.member_table, name), policy),
        )
        for entry in catalog.entries
        for name in entry.properties
    ]
    strict_failures = {
        entry.graph_name for entry, _, treatment in properties if treatment != "feature"
    }
    report = create_small_df(
        catalog.spark,
        (
            (
                entry.entry_id,
                name,
                entry.graph_name,
                entry.kind,
                entry.member_table,
                catalog.is_homogeneous(entry.graph_name),
                treatment,
                entry.graph_name not in strict_failures,
            )
            for entry, name, treatment in properties
        ),
        "entry_id bigint, property string, graph_name string, kind string, member_table string, "
        "homogeneous boolean, treatment string, strict_ok boolean",
    )
    existing_columns = [
        (e.member_table, name)
        for e, name, treatment in properties
        if treatment != "missing"
    ]
    counts = _count_non_nulls(catalog, existing_columns)
    return report.join(counts, ["member_table", "property"], "left").select(
        *report.columns[:-1], "non_null_rows", "strict_ok"
    )


def _find_schema_error(catalog: GraphCatalog, entry: CatalogEntry) -> str | None:
    key_pairs = [
        (
            catalog.column(entry.member_table, ep.key),
            catalog.column(ep.table, ep.column),
        )
        for ep in (entry.source, entry.target)
    ]
    if any(column is None for pair in key_pairs for column in pair):
        return "missing"
    if any(
        fk.dataType != pk.dataType or fk.dataType not in _KEY_TYPES
        for fk, pk in key_pairs
    ):
        return "bad_type"
    return None


def _try_index_vertices(
    catalog: GraphCatalog, table: str, column: str
) -> VertexIndex | None:
    try:
        return index_vertices(VertexTable(table, catalog.tables[table], column))
    except InvalidKeyError:
        return None


def _classify_property(column: StructField | None, policy: FeaturePolicy) -> str:
    if column is None:
        return "missing"
    return "feature" if policy.accepts(column) else "dropped"


def _count_non_nulls(
    catalog: GraphCatalog, columns: Iterable[tuple[str, str]]
) -> DataFrame:
    """Count the non-null values in the given columns, scanning each table once."""
    columns_by_table = defaultdict(set)
    for table, name in columns:
        columns_by_table[table].add(name)
    schema = "member_table string, property string, non_null_rows bigint"
    count_dfs = [create_small_df(catalog.spark, [], schema)]
    for table, names in columns_by_table.items():
        counts = catalog.tables[table].agg(
            *(F.count(quoted(n)).alias(n) for n in sorted(names))
        )
        unpivoted = counts.unpivot([], None, "property", "non_null_rows")
        count_dfs.append(unpivoted.withColumn("member_table", F.lit(table)))
    return union_all(count_dfs)
