"""Jobs that operate on the catalog of named graphs."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.errors import InvalidKeyError
from edgeloom.functions.names import columns_except, quoted
from edgeloom.jobs.network import VERTEX_KEYS, JobContext
from edgeloom.operators.adjacency import EDGE_COLUMNS
from edgeloom.operators.catalog import build_catalog, describe_properties
from edgeloom.operators.features import FeaturePolicy
from edgeloom.plans.combine import union_all
from edgeloom.plans.parallel import map_concurrently
from edgeloom.sinks.adjacency_store import AdjacencyStore
from edgeloom.sinks.exports import open_dataset
from edgeloom.sinks.named_graphs import export_named, find_valid_graphs, store_named
from edgeloom.sources.catalog import CatalogEntry
from edgeloom.sources.frames import create_small_df

EDGE_WEIGHTS = {"knows": "strength", "likes": "stars"}

_EXPORT_SCHEMA = (
    "graph_name string, entry_id bigint, idx bigint, src bigint, dst bigint, weight double, "
    "features array<double>"
)


def catalog_graph_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every relation in the catalog, and store the adjacency of each valid one."""
    ctx = JobContext(spark, data_dir, out_dir)
    return build_catalog(ctx.catalog(), AdjacencyStore(spark, ctx.out_dir))


def catalog_graph_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save each valid catalog graph with its weights, then export it by name from the store."""
    ctx = JobContext(spark, data_dir, out_dir)
    catalog = ctx.catalog()
    store = AdjacencyStore(spark, ctx.out_dir)
    policy = FeaturePolicy(by_name_if_dropped=True)
    graph_names = find_valid_graphs(catalog, VERTEX_KEYS)
    keyed_tables = {*VERTEX_KEYS, "knows"}
    try:
        store_named(catalog, graph_names, store, EDGE_WEIGHTS, keyed_tables)
        is_stored = True
    except InvalidKeyError:
        # Fall back to storing graphs individually, so one with an invalid key can't block the rest.
        is_stored = False

    def export_graph(name: str) -> list[DataFrame]:
        if not is_stored:
            store_named(catalog, name, store, EDGE_WEIGHTS, keyed_tables)
        entry_ids = [entry.entry_id for entry in catalog.members(name, "edge")]
        path = f"{ctx.out_dir}/dataset-{quote(name, safe='')}"
        export_named(
            catalog, name, store, entry_ids, path, policy, keys_are_checked=True
        )
        dataset, dfs = open_dataset(spark, path), []
        for entry, nodes in zip(
            catalog.members(name, "vertex"), dataset.nodes.values()
        ):
            dfs.append(
                _to_export_rows(
                    entry, nodes.rows, nodes.properties, F.col("vid").alias("idx")
                )
            )
        for entry, adjacency in zip(
            catalog.members(name, "edge"), dataset.relations.values()
        ):
            weight = adjacency.weights().cast("double").alias("weight")
            features = columns_except(adjacency.edges, *EDGE_COLUMNS)
            index_cols = F.col("pos").alias("idx"), F.col("src"), F.col("dst")
            dfs.append(
                _to_export_rows(entry, adjacency.edges, features, *index_cols, weight)
            )
        return dfs

    exports = map_concurrently(spark, export_graph, graph_names)
    return union_all(
        [
            create_small_df(spark, [], _EXPORT_SCHEMA),
            *(df for dfs in exports for df in dfs),
        ]
    )


def _to_export_rows(
    entry: CatalogEntry, df: DataFrame, features: list[str], *cols: Column
) -> DataFrame:
    values = F.array(*(F.col(quoted(name)).cast("double") for name in features))
    return df.select(
        F.lit(entry.graph_name).alias("graph_name"),
        F.lit(entry.entry_id).alias("entry_id"),
        *cols,
        values.cast("array<double>").alias("features"),
    )


def property_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each named graph is homogeneous and which properties become features."""
    return describe_properties(JobContext(spark, data_dir).catalog())
