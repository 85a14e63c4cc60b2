"""Resumable sharded export for long-running jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom import files
from edgeloom.errors import GraphError, TargetExistsError
from edgeloom.functions.names import rename_reserved_columns
from edgeloom.operators.adjacency import Adjacency
from edgeloom.plans.combine import checksum
from edgeloom.plans.parallel import map_concurrently
from edgeloom.plans.scratch import draft_folder
from edgeloom.sinks.bundles import MANIFEST, Bundle

_LAYOUT_FILE = "_layout.json"

# Table name -> (shard key column, sort column within a shard).
_TABLES = {"nodes": ("vid", "vid"), "edges": ("src", "pos")}


class ShardedExport:
    """An export that partitions nodes and their outgoing edges into equal ranges of ``vid``.

    Shard ``k`` is stored in ``nodes/shard=k`` and ``edges/shard=k``, and is committed once it has a
    marker in ``_shards``. Shards are staged in ``<root>.drafts`` and then moved into place. If an
    interrupted run left a shard in place without its marker, that shard is moved to the staging
    directory and replaced, so reading all files of a finished export yields no duplicate rows.

    Ids are ranks, so a graph rebuilt from the same tables resumes exactly where the previous run
    stopped. A graph with different content is rejected.
    """

    def __init__(self, spark: SparkSession, root: str, shard_count: int):
        self.spark = spark
        self.root = root.rstrip("/")
        self.shard_count = shard_count

    def finished_shards(self) -> list[int]:
        """Return the ids of the committed shards."""
        names = files.list_names(self.spark, f"{self.root}/_shards")
        return sorted(int(name) for name in names if name.isdigit())

    def is_complete(self) -> bool:
        """Return whether the manifest exists, which marks the whole dataset as ready to read."""
        return files.exists(self.spark, f"{self.root}/{MANIFEST}")

    def write(
        self,
        adjacency: Adjacency,
        shards_per_commit: int = 16,
        stop_after: int | None = None,
    ) -> None:
        """Write the pending shards, or only the next ``stop_after`` to limit the run time."""
        source_dfs = {"nodes": adjacency.sources.rows, "edges": adjacency.edges}
        layout = {
            "node_count": adjacency.sources.size,
            "edge_count": adjacency.edge_count,
            "shard_count": self.shard_count,
            "columns": [df.schema.simpleString() for df in source_dfs.values()],
            "checksums": map_concurrently(self.spark, checksum, source_dfs.values()),
        }
        self._claim(layout)

        def select_shards(shards: Sequence[int]) -> dict[str, DataFrame]:
            return {
                n: self._rows_of(shards, adjacency, source_dfs[n], *_TABLES[n])
                for n in _TABLES
            }

        pending_shards = sorted(
            set(range(self.shard_count)) - set(self.finished_shards())
        )
        shards_to_write = pending_shards[:stop_after]
        for start in range(0, len(shards_to_write), shards_per_commit):
            shards = shards_to_write[start : start + shards_per_commit]
            with draft_folder(self.spark, f"{self.root}.drafts") as staging_dir:
                Bundle.write(
                    self.spark,
                    staging_dir,
                    select_shards(shards),
                    dict.fromkeys(_TABLES, "shard"),
                )
                for shard in shards:
                    self._put_in_place(staging_dir, shard)
        if shards_to_write == pending_shards and not self.is_complete():
            schemas = {
                name: df.schema.jsonValue() for name, df in select_shards([0]).items()
            }
            manifest = {"facts": layout, "schemas": schemas}
            files.write_json(self.spark, f"{self.root}/{MANIFEST}", manifest)

    def nodes(self) -> DataFrame:
        """Return all nodes with their ``shard``."""
        return Bundle.open(self.spark, self.root).table("nodes")

    def edges(self) -> DataFrame:
        """Return all edges with the ``shard`` of their source node."""
        return Bundle.open(self.spark, self.root).table("edges")

    def summary(self) -> DataFrame:
        """Return row counts, first ids, a checksum and a remote node count per non-empty shard."""
        nodes_by_shard = self.nodes().groupBy("shard")
        node_count = Bundle.open(self.spark, self.root).facts["node_count"]
        per_target = self.edges().groupBy("shard", "dst")
        per_target = per_target.agg(
            F.expr("count(*) AS edges"), F.expr("min(pos) AS pos")
        )
        edge_stats = per_target.groupBy("shard").agg(
            F.expr("sum(edges) AS edge_count"),
            F.expr("min(pos) AS first_pos"),
            F.expr("sum(dst * edges) AS dst_sum"),
            F.expr(
                f"count_if({self._shard_of('dst', node_count)} <> shard) AS remote_nodes"
            ),
        )
        return (
            nodes_by_shard.agg(
                F.expr("count(*) AS node_count"), F.expr("min(vid) AS first_vid")
            )
            .join(edge_stats, "shard", "left")
            .fillna(0, ["edge_count", "dst_sum", "remote_nodes"])
        )

    def _claim(self, layout: dict) -> None:
        """Write the layout metadata, or validate it against that of a previous run."""
        layout_path = f"{self.root}/{_LAYOUT_FILE}"
        if not files.exists(self.spark, layout_path):
            existing_names = files.list_names(self.spark, self.root)
            if any(not name.startswith(_LAYOUT_FILE) for name in existing_names):
                raise TargetExistsError(f"{self.root} isn't empty")
            files.write_json(self.spark, layout_path, layout)
        elif files.read_json(self.spark, layout_path) != layout:
            raise GraphError(f"{self.root} holds shards of another graph or layout")

    def _put_in_place(self, staging_dir: str, shard: int) -> None:
        for name in _TABLES:
            files.make_folder(self.spark, f"{self.root}/{name}")
            staged_path, target_path = (
                f"{folder}/{name}/shard={shard}" for folder in (staging_dir, self.root)
            )
            if files.exists(self.spark, target_path):
                files.move(
                    self.spark, target_path, f"{staging_dir}-replaced-{name}-{shard}"
                )
            if files.exists(self.spark, staged_path):
                files.move(self.spark, staged_path, target_path)
        files.write_bytes(self.spark, f"{self.root}/_shards/{shard}", b"")

    def _shard_of(self, vid_col: str, node_count: int) -> str:
        return f"CAST({self.shard_count} * {vid_col} DIV {max(1, node_count)} AS INT)"

    def _rows_of(
        self,
        shards: Sequence[int],
        adjacency: Adjacency,
        df: DataFrame,
        vid_col: str,
        sort_col: str,
    ) -> DataFrame:
        node_count = adjacency.sources.size
        # A simple range predicate is pushed down, so the scan skips the row groups of other shards.
        min_vid, max_vid = (
            shard * node_count // self.shard_count
            for shard in (shards[0], shards[-1] + 1)
        )
        return (
            rename_reserved_columns(df, "shard")
            .filter(f"{vid_col} >= {min_vid} AND {vid_col} <= {max_vid}")
            .withColumn("shard", F.expr(self._shard_of(vid_col, node_count)))
            .filter(F.col("shard").isin(list(shards)))
            .sortWithinPartitions("shard", sort_col)
        )
