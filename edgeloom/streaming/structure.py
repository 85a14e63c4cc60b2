"""Incrementally update vertex degrees and connected components as edges change."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.algorithms.components import relabel, find_min_id_components
from edgeloom.functions.names import quoted, alias_expr
from edgeloom.graph import Graph, PropertyGraph, unordered_pairs
from edgeloom.operators.statistics import degrees
from edgeloom.operators.upkeep import ChangeFeed
from edgeloom.plans.combine import aggregate, fits_broadcast, prepare_for_skew_join
from edgeloom.plans.parallel import map_concurrently
from edgeloom.plans.scratch import materialize, materialize_with_metrics
from edgeloom.streaming.consumer import BatchOutput, StreamConsumer


class IncrementalDegrees(StreamConsumer):
    """Maintains the ``degrees`` table of a homogeneous graph from an edge change feed.

    ``decisions`` holds the latest effective change for each affected edge, including deletes, so a
    late or duplicate change can't overwrite a newer one. Each batch compares its edges before and
    after the changes and adds the delta to their endpoints' degrees. The initial ``edges`` and
    ``vertices`` are bucketed by key, so a batch reads only the buckets it needs.
    """

    def __init__(self, root: str, graph: PropertyGraph, feed: ChangeFeed):
        super().__init__(graph.spark, root)
        self.graph = graph
        self.feed = feed

    def keys(self) -> Mapping[str, str]:
        return {"edges": self.feed.key, "decisions": self.feed.key, "vertices": "id"}

    def initial(self, empty_batch_df: DataFrame) -> BatchOutput:
        graph = self.graph.keyed()
        edge_table = self.graph.edge_tables[0]
        columns = self.feed.key, edge_table.src_key, edge_table.dst_key
        return BatchOutput(
            {
                "vertices": graph.ids(),
                "edges": edge_table.rows.select(*map(quoted, columns)),
                "degrees": degrees(graph),
                "decisions": self.feed.deciding(empty_batch_df),
            }
        )

    def fold(self, name: str, rows: DataFrame) -> DataFrame:
        if name == "decisions":
            return self.feed.deciding(rows)
        return aggregate(
            rows, "id", out_degree="sum(out_degree)", in_degree="sum(in_degree)"
        )

    def process(self, batch_df: DataFrame) -> BatchOutput:
        edge_table = self.graph.edge_tables[0]
        new_changes_df = materialize(self.feed.deciding(batch_df))
        changed_keys_df = new_changes_df.select(quoted(self.feed.key))
        base_edges_df, prior_changes_df = map_concurrently(
            self.spark,
            lambda name: self.matching(name, changed_keys_df),
            ["edges", "decisions"],
        )
        key_exprs = alias_expr(edge_table.src_key, "src"), alias_expr(
            edge_table.dst_key, "dst"
        )
        before_df = self.feed.apply(base_edges_df, prior_changes_df).selectExpr(
            *key_exprs, "-1L AS change"
        )
        after_df = self.feed.apply(
            base_edges_df, prior_changes_df.unionByName(new_changes_df)
        ).selectExpr(*key_exprs, "1L")
        edge_deltas_df = materialize(before_df.union(after_df))
        vertices_df = self.matching(
            "vertices", edge_deltas_df.selectExpr("explode(array(src, dst))")
        )
        valid_df = edge_deltas_df.join(vertices_df.toDF("src"), "src", "semi").join(
            vertices_df.toDF("dst"), "dst", "semi"
        )
        endpoint_deltas_df = valid_df.selectExpr(
            "stack(2, src, change, 0L, dst, 0L, change) AS (id, out_degree, in_degree)"
        )
        degree_deltas_df = self.fold("degrees", endpoint_deltas_df).filter(
            "out_degree <> 0 OR in_degree <> 0"
        )
        return BatchOutput({"degrees": degree_deltas_df, "decisions": new_changes_df})


class IncrementalComponents(StreamConsumer):
    """Maintains the ``components`` table as ``(src, dst)`` edges arrive.

    Each vertex is labelled with the smallest ``id`` in its connected component. A batch runs on the
    small contracted graph of the components it connects, and appends rows only for vertices whose
    label changes. Edges with an unknown endpoint are ignored.
    """

    def __init__(self, root: str, graph: Graph):
        super().__init__(graph.spark, root)
        self.graph = graph

    def keys(self) -> Mapping[str, str]:
        return {"components": "id"}

    def initial(self, empty_batch_df: DataFrame) -> BatchOutput:
        singletons_df = self.graph.vertices.selectExpr("id", "id AS component")
        labels_df = singletons_df.unionByName(find_min_id_components(self.graph.edges))
        return BatchOutput({"components": self.fold("components", labels_df)})

    def fold(self, name: str, rows: DataFrame) -> DataFrame:
        return aggregate(rows, "id", component="min(component)")

    def process(self, batch_df: DataFrame) -> BatchOutput:
        edges_df = materialize(unordered_pairs(batch_df))
        endpoint_labels_df = self.matching(
            "components", edges_df.selectExpr("explode(array(src, dst))")
        )
        merges_df = find_min_id_components(
            relabel(
                edges_df,
                prepare_for_skew_join(self.fold("components", endpoint_labels_df)),
            )
        )
        merges_df, metrics = materialize_with_metrics(
            merges_df.filter("id <> component"), size="count(*)"
        )
        merges_df = merges_df.toDF("component", "merged")
        if fits_broadcast(merges_df, metrics["size"]):
            merges_df = F.broadcast(merges_df)
        # Stale rows reference components that no longer exist, so the join drops them.
        relabelled_df = self.added("components").join(merges_df, "component")
        return BatchOutput(
            {"components": relabelled_df.selectExpr("id", "merged AS component")}
        )
