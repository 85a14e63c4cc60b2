"""Pre-partitioned edges for iterative message passing, so that no iteration shuffles the edges.

Edges are partitioned by source, and vertex values are shuffled or broadcast to them. A hub is a
source with more than half the average number of edges per partition, so there are at most twice as
many hubs as partitions. To mitigate skew, a hub's edges are salted (the ``lane`` column) into
buckets a fraction of that size, and its values are replicated for each salt. Messages to a
high-degree destination are partially aggregated on the map side.

The partitioned edges are cached on top of a checkpoint, from which partitions are recomputed if an
executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.plans.combine import aggregate, fits_broadcast
from edgeloom.plans.parallel import choose_task_count
from edgeloom.plans.scratch import LoopState

_SALTS_PER_PARTITION = 16


class MessageRouter:
    """Sends values along edges. Use it as a context manager, and materialize results inside."""

    def __init__(self, edges: DataFrame, match: Sequence[str] = ()):
        """``match`` lists additional join keys between the vertex values and the edges."""
        self._stored = LoopState(edges)
        metrics = self._stored.advance(
            edges, size="count(*)", loops="count_if(src = dst)"
        )
        self.edges = self._stored.rows
        self.edge_count = metrics["size"]
        self._loop_count = metrics["loops"]
        self._keys = ["src", *match]
        self.partitions = choose_task_count(edges.sparkSession, self.edge_count)
        self._hub_lanes = self._find_hubs()
        self._layout = self._by_source()

    def __enter__(self) -> MessageRouter:
        # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
        self._layout.persist().write.format("noop").mode("append").save()
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._layout.unpersist()
        self._stored.discard()

    def send(self, values: DataFrame, row_count: int | None = None) -> DataFrame:
        """Join each row of ``values`` to the outgoing edges of its ``id``.

        The result has the edge columns and the remaining columns of ``values``. Pass the measured
        ``row_count`` of ``values`` to allow a broadcast join when it is small enough.
        """
        senders = values.withColumnRenamed("id", "src")
        join_keys = self._keys
        if row_count is not None and fits_broadcast(values, row_count):
            senders = F.broadcast(senders)
        else:
            if self._hub_lanes:
                senders = self._in_every_lane(senders, "src")
                join_keys = [*join_keys, "lane"]
            # Without this, Spark reshuffles the edges when the values have more partitions.
            senders = senders.repartition(self.partitions, *join_keys)
        messages = self._layout.join(senders, join_keys)
        return messages.drop("lane") if self._hub_lanes else messages

    def gather(self, vertices: DataFrame, /, **agg_exprs: str) -> DataFrame:
        """Run one superstep, applying SQL aggregates to each vertex's incoming messages.

        Every vertex must have a self-loop. ``vertices`` and the result have one row per ``id``.
        Each vertex receives its own row and those of its in-neighbours. Supersteps can be chained
        without an intermediate write.
        """
        messages = self.send(vertices, self._loop_count)
        return aggregate(messages, "dst", **agg_exprs).withColumnRenamed("dst", "id")

    def mirrored(self) -> DataFrame:
        """Return the reversed edges, already partitioned by ``dst`` for local aggregation."""
        return self._layout.selectExpr("dst AS src", "src AS dst")

    def tally(
        self, msgs: DataFrame, by: str, vertices: DataFrame, /, **aggs: str
    ) -> DataFrame:
        """Apply SQL aggregates to ``msgs``, grouped by receiver ``id`` and ``by``, in one shuffle.

        The aggregates can reference ``is_own`` instead of ``src`` and ``dst``, and the result also
        includes the receiver's columns from ``vertices``. The edges must be symmetric, so that the
        hubs are also the skewed destinations; their incoming messages are salted.
        """
        msgs, join_keys = msgs.withColumn("id", F.col("dst")), ["id"]
        if self._hub_lanes:
            salt = F.pmod(F.xxhash64(by), self._lane_count("id"))
            msgs = msgs.withColumn("lane", salt.cast("int"))
            vertices, join_keys = self._in_every_lane(vertices, "id"), ["id", "lane"]
        msgs = msgs.withColumn("is_own", F.expr("src = dst")).drop("src", "dst")
        msgs, vertices = (
            df.repartition(self.partitions, *join_keys) for df in (msgs, vertices)
        )
        aggregated = aggregate(msgs, [*join_keys, by], **aggs)
        return aggregated.join(vertices.hint("shuffle_hash"), join_keys).drop("lane")

    def _find_hubs(self) -> dict[Any, int]:
        """Return the number of salt buckets for each hub, in descending order of out-degree."""
        avg_size = self.edge_count / self.partitions
        hubs = (
            self.edges.groupBy("src")
            .count()
            .filter(F.col("count") > avg_size / 2)
            .collect()
        )
        hubs.sort(key=lambda hub: hub["count"], reverse=True)
        return {
            hub: ceil(_SALTS_PER_PARTITION * degree / avg_size) for hub, degree in hubs
        }

    def _lane_count(self, id_col: str = "src") -> Column:
        counts = F.map_from_arrays(
            F.lit([*self._hub_lanes]), F.lit([*self._hub_lanes.values()])
        )
        return F.when(
            F.col(id_col).isin(*self._hub_lanes), counts[F.col(id_col)]
        ).otherwise(1)

    def _in_every_lane(self, df: DataFrame, id_col: str) -> DataFrame:
        salts = F.sequence(F.lit(0), self._lane_count(id_col) - 1)
        return df.withColumn("lane", F.explode(salts))

    def _by_source(self) -> DataFrame:
        edges, join_keys = self.edges, self._keys
        if self._hub_lanes:
            salt = F.pmod(F.expr("hash(*)"), self._lane_count())
            edges = edges.withColumn("lane", salt)
            join_keys = [*join_keys, "lane"]
        return edges.repartition(self.partitions, *join_keys).sortWithinPartitions(
            *join_keys
        )


def own(value: str) -> str:
    """Build the SQL aggregate that selects a vertex's own ``value`` from its self-loop message."""
    return f"max(IF(src = dst, {value}, NULL))"


def neighbour_aggregate_sql(agg_func: str, value: str) -> str:
    """Build the SQL that applies ``agg_func`` to incoming messages, excluding self-loops."""
    return f"{agg_func}(IF(src = dst, NULL, {value}))"
