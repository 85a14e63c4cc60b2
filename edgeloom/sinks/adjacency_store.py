"""Write-once, read-many storage for adjacencies in compressed sparse row form, keyed by id."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from edgeloom.functions.names import columns_except, quoted
from edgeloom.operators.adjacency import Adjacency, add_edge_sources
from edgeloom.operators.ids import VertexIndex
from edgeloom.plans.combine import union_all
from edgeloom.plans.numbering import repartition_by_index
from edgeloom.sinks.bundles import Bundle, VersionedBundleStore

DEFAULT_ADJACENCY_ID = 1


@dataclass(frozen=True)
class StoredAdjacency:
    """A stored adjacency version. Sources are not stored per edge; ``expand`` reconstructs them."""

    bundle: Bundle

    @property
    def shape(self) -> tuple[int, int]:
        """The source and destination vertex counts."""
        return tuple(self.bundle.facts["shape"])

    @property
    def edge_count(self) -> int:
        """The number of edges."""
        return self.bundle.facts["edge_count"]

    @property
    def weight_kind(self) -> str:
        """The edge weight type: ``integer``, ``double`` or ``none``."""
        return self.bundle.facts["weight_kind"]

    def offsets(self) -> DataFrame:
        """Return each source's ``vid``, ``vkey`` and edge range (``row_start``, ``row_end``)."""
        return self.bundle.table("offsets")

    def destinations(self) -> DataFrame:
        """Return each edge's ``pos`` and ``dst``, plus any ``eid``, ``weight`` and properties."""
        return self.bundle.table("destinations")

    def target_keys(self) -> DataFrame:
        """Return the ``vid`` and ``vkey`` of every destination vertex."""
        table_name = (
            "target_keys" if "target_keys" in self.bundle.schemas else "offsets"
        )
        return self.bundle.table(table_name).select("vid", "vkey")

    def id_map(self) -> DataFrame:
        """Return a refresh's ``vkey``, ``old_vid`` and ``vid`` (null if absent from a version)."""
        return self.bundle.table("id_map")

    def row_pointers(self) -> DataFrame:
        """Return the n + 1 CSR row pointers as ``(vid, pointer, vkey)``. The last key is null."""
        end_pointer = self.bundle.spark.range(1, numPartitions=1).selectExpr(
            f"{self.shape[0]}L AS vid", f"{self.edge_count}L AS pointer"
        )
        start_pointers = self.offsets().selectExpr(
            "vid", "row_start AS pointer", "vkey"
        )
        return union_all([start_pointers, end_pointer])

    def expand(self) -> DataFrame:
        """Return all edges with ``src``, ``dst`` and their keys ``src_vkey`` and ``dst_vkey``."""
        destinations = self.destinations()
        passthrough_cols = [
            quoted(name) for name in columns_except(destinations, "pos", "dst")
        ]
        return (
            add_edge_sources(self.offsets(), destinations)
            .join(self.target_keys().toDF("dst", "dst_vkey"), "dst")
            .select("pos", "src", "dst", "src_vkey", "dst_vkey", *passthrough_cols)
        )

    def restore(self) -> Adjacency:
        """Return the original adjacency for querying or transforming without rebuilding it."""
        sources = targets = VertexIndex(
            self.offsets().select("vid", "vkey"), self.shape[0]
        )
        if "target_keys" in self.bundle.schemas:
            targets = VertexIndex(self.target_keys(), self.shape[1])
        edges = add_edge_sources(
            self.offsets(), self.destinations(), self.edge_count
        ).drop("src_vkey")
        return _RestoredAdjacency(
            sources, targets, edges, self.edge_count, self.offsets(), edges
        )


@dataclass(frozen=True)
class _RestoredAdjacency(Adjacency):
    """An adjacency loaded from a store that reuses the stored row ranges and edge order."""

    stored_offsets: DataFrame
    stored_edges: DataFrame

    @cached_property
    def offsets(self) -> DataFrame:
        ranges = self.stored_offsets.selectExpr(
            "vkey", "row_end - row_start AS out_degree", "row_start", "row_end"
        )
        # Features are also joined on the vertex key, so both joins share one shuffle of them.
        df = self.sources.rows.join(ranges, "vkey")
        df = df.select("vid", *map(quoted, columns_except(df, "vid")))
        return repartition_by_index(df, "vid", self.sources.size)

    def ranges(self) -> DataFrame:
        return repartition_by_index(
            self.stored_offsets.drop("vkey"), "vid", self.sources.size
        )

    def edges_in_order(self) -> DataFrame:
        return (
            self.edges if self.edges is self.stored_edges else super().edges_in_order()
        )


@dataclass(frozen=True)
class AdjacencyStore:
    """A folder of adjacencies. Saving to an existing id adds a version and keeps earlier ones."""

    spark: SparkSession
    root: str

    def save(
        self,
        adjacency: Adjacency,
        adjacency_id: int = DEFAULT_ADJACENCY_ID,
        offsets: DataFrame | None = None,
    ) -> StoredAdjacency:
        """Store the adjacency's offsets, destinations, key mappings and shape.

        If the same edges are already stored, pass their ``offsets`` to avoid recounting them.
        """
        offsets = adjacency.offsets if offsets is None else offsets
        return self._publish(adjacency, adjacency_id, offsets, {})

    def refresh(
        self, adjacency: Adjacency, adjacency_id: int = DEFAULT_ADJACENCY_ID
    ) -> StoredAdjacency:
        """Store a new version along with a mapping from old to new source ids.

        Ids are ranks, so inserting a vertex renumbers all later ones. Use the mapping to migrate
        embeddings and other results keyed by the old ids to the new version.
        """
        old_ids = self.load(adjacency_id).offsets().selectExpr("vkey", "vid AS old_vid")
        id_map = old_ids.join(adjacency.sources.lookup("vkey", "vid"), "vkey", "full")
        return self._publish(
            adjacency, adjacency_id, adjacency.offsets, {"id_map": id_map}
        )

    def holds(self, adjacency_id: int = DEFAULT_ADJACENCY_ID) -> bool:
        """Return whether a committed version exists for ``adjacency_id``."""
        return not self._versions(adjacency_id).is_empty()

    def load(
        self, adjacency_id: int = DEFAULT_ADJACENCY_ID, version: int | None = None
    ) -> StoredAdjacency:
        """Load a version of an adjacency, defaulting to the latest committed one."""
        versions = self._versions(adjacency_id)
        return StoredAdjacency(
            versions.latest() if version is None else versions.version(version)
        )

    def _publish(
        self,
        adjacency: Adjacency,
        adjacency_id: int,
        offsets: DataFrame,
        extra_tables: dict[str, DataFrame],
    ) -> StoredAdjacency:
        tables = {
            "offsets": offsets.select("vid", "vkey", "row_start", "row_end"),
            "destinations": adjacency.edges.drop("src"),
            **extra_tables,
        }
        if adjacency.targets is not adjacency.sources:
            tables["target_keys"] = adjacency.targets.rows.select("vid", "vkey")
        bundle = self._versions(adjacency_id).publish(
            tables,
            shape=adjacency.shape,
            edge_count=adjacency.edge_count,
            weight_kind=adjacency.weight_kind,
        )
        return StoredAdjacency(bundle)

    def _versions(self, adjacency_id: int) -> VersionedBundleStore:
        return VersionedBundleStore(
            self.spark, f"{self.root}/adjacency-{adjacency_id:d}"
        )
