"""Ingest streaming edges and vertex keys into a graph with dense vertex IDs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from edgeloom.functions.names import quoted, alias_expr, resolve_name_conflicts
from edgeloom.graph import VertexTable
from edgeloom.operators.ids import index_vertices
from edgeloom.plans.combine import left_join_spreading_nulls
from edgeloom.plans.numbering import number_rows
from edgeloom.plans.scratch import materialize
from edgeloom.streaming.consumer import BatchOutput, StreamConsumer


class EdgeIngest(StreamConsumer):
    """Appends edges with resolved ``src`` and ``dst`` to ``edges``, and the rest to ``quarantine``.

    Quarantined rows have a ``status`` of ``null_end`` or ``unknown_end``. Vertex IDs are assigned
    once and stored in ``vertices``, so they are stable across restarts.
    """

    def __init__(self, root: str, vertices: VertexTable, src_key: str, dst_key: str):
        super().__init__(vertices.rows.sparkSession, root)
        self.vertices = vertices
        self.src_key, self.dst_key = src_key, dst_key

    def keys(self) -> Mapping[str, str]:
        return {"vertices": "vkey"}

    def initial(self, empty_batch_df: DataFrame) -> BatchOutput:
        return BatchOutput({"vertices": index_vertices(self.vertices).rows})

    def process(self, batch_df: DataFrame) -> BatchOutput:
        status_expr = """CASE WHEN src_vkey IS NULL OR dst_vkey IS NULL THEN 'null_end'
                         WHEN src IS NULL OR dst IS NULL THEN 'unknown_end' END AS status"""
        column_aliases = resolve_name_conflicts(
            batch_df.columns, ("src", "dst", "status")
        )
        key_exprs = (
            alias_expr(self.src_key, "src_vkey"),
            alias_expr(self.dst_key, "dst_vkey"),
        )
        edges_df = batch_df.selectExpr(*key_exprs, "struct(*) AS edge")
        endpoints_df = edges_df.selectExpr("explode(array(src_vkey, dst_vkey))")
        ids_df = self.matching("vertices", endpoints_df).select("vkey", "vid")
        for endpoint in ("src", "dst"):
            edges_df = left_join_spreading_nulls(
                edges_df, ids_df.toDF(f"{endpoint}_vkey", endpoint), f"{endpoint}_vkey"
            )
        passthrough_exprs = (
            f"edge.{alias_expr(*pair)}" for pair in column_aliases.items()
        )
        resolved_df = materialize(
            edges_df.selectExpr(*passthrough_exprs, "src", "dst", status_expr)
        )
        return BatchOutput(
            {
                "edges": resolved_df.filter("status IS NULL").drop("status"),
                "quarantine": resolved_df.filter("status IS NOT NULL").drop(
                    "src", "dst"
                ),
            }
        )


class VertexRegistry(StreamConsumer):
    """Maintains ``ids``, mapping ``vkey`` to ``vid``. New keys get permanent, sequential IDs."""

    def __init__(self, root: str, vertices: VertexTable, key: str):
        super().__init__(vertices.rows.sparkSession, root)
        self.vertices = vertices
        self.key = key

    def keys(self) -> Mapping[str, str]:
        return {"ids": "vkey"}

    def initial(self, empty_batch_df: DataFrame) -> BatchOutput:
        index = index_vertices(self.vertices)
        return BatchOutput(
            {"ids": index.rows.select("vid", "vkey")}, {"size": index.size}
        )

    def process(self, batch_df: DataFrame) -> BatchOutput:
        key_type = self.initial_table("ids").schema["vkey"].dataType
        keys_df = batch_df.select(
            batch_df[quoted(self.key)].cast(key_type).alias("vkey")
        ).dropna()
        new_keys_df = keys_df.distinct().join(
            self.matching("ids", keys_df), "vkey", "anti"
        )
        ranked_keys = number_rows(new_keys_df, ["vkey"], "rank")
        next_id = self.total("size")
        new_ids_df = ranked_keys.rows.selectExpr(f"rank + {next_id} AS vid", "vkey")
        return BatchOutput({"ids": new_ids_df}, {"size": next_id + ranked_keys.size})
