"""Graph partitioning for iterative jobs whose vertex values are too wide to shuffle once per edge.

Closely connected vertices get the same ``home`` region, and each edge is assigned to the home of
its destination. A vertex value is replicated to every region that holds one of its outgoing edges.
Edges and values are bucketed by region, so an iteration joins and aggregates them without a
shuffle. Edges into a hub are assigned to the home of their source instead, and the hub's value is
replicated to every region (Chen et al., "PowerLyra", 2015). Partitioning affects storage size but
never the messages a vertex receives.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.functions.values import long_array_literal
from edgeloom.plans.combine import (
    aggregate,
    fits_broadcast,
    prepare_for_skew_join,
    union_all,
)
from edgeloom.plans.routing import MessageRouter
from edgeloom.plans.scratch import BucketedTable, materialize, materialize_with_metrics
from edgeloom.session import defaults_within

_MIN_REGIONS = 2
_MIN_EDGES_PER_REGION = 200_000
# Each iteration writes one file per pair of regions, so cap the count and let regions grow instead.
_MAX_REGIONS = 256
_MAX_HUBS_PER_REGION = 8

_LABEL_PROPAGATION_ROUNDS = 4
# The label of a vertex far above the mean degree would dominate the neighbouring communities.
_MAX_VOTER_DEGREE_RATIO = 16

_SETTINGS = {
    # Avoid shuffling tables bucketed by region when joining on both vertex and region.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


class Regions:
    """Edges bucketed by ``region``. Create instances with ``cut_into_regions``.

    In ``edges``, ``is_hub`` indicates whether ``dst`` is a hub. Stored vertex values have the
    columns ``id``, ``region``, ``home`` and ``is_hub`` in addition to their own.
    """

    def __init__(
        self, reverse_router: MessageRouter, edges_per_region: int, cleanup: ExitStack
    ):
        spark = reverse_router.edges.sparkSession
        edge_count = reverse_router.edge_count
        parallelism = min(
            spark.sparkContext.defaultParallelism,
            ceil(edge_count / _MIN_EDGES_PER_REGION),
        )
        self._count = min(
            _MAX_REGIONS,
            max(_MIN_REGIONS, parallelism, ceil(edge_count / edges_per_region)),
        )
        self._everywhere = long_array_literal(_find_bucket_keys(spark, self._count))
        self._cleanup = cleanup
        home_regions, metrics = materialize_with_metrics(
            self._find_homes(reverse_router), hubs="count_if(is_hub)"
        )
        self._has_hubs = metrics["hubs"] > 0
        self.edges = self._lay_out(
            _assign_edge_regions(reverse_router, home_regions), "src"
        )
        required_regions = union_all(
            [
                self.edges.selectExpr("src AS id", "region").distinct(),
                home_regions.selectExpr("*", "home AS region"),
            ]
        )
        readers_sql = f"IF(max(is_hub), {self._everywhere}, collect_set(region))"
        routing_table = aggregate(
            required_regions,
            "id",
            home="max(home)",
            is_hub="max(is_hub)",
            readers=readers_sql,
        )
        self._addresses = self._lay_out(
            routing_table.selectExpr("*", "home AS region"), "id"
        )

    def address(self, values: DataFrame) -> DataFrame:
        """Add routing columns for ``publish`` to ``values`` (unique ``id``, any partitioning)."""
        return values.join(self._addresses.drop("region"), "id")

    def send(
        self, values: DataFrame, row_count: int | None = None, endpoint: str = "src"
    ) -> DataFrame:
        """Join published ``values`` to every edge whose ``endpoint`` matches their ``id``.

        Pass the measured ``row_count`` so that small inputs can be broadcast, avoiding a sort.
        """
        values = values.drop("home", "is_hub")
        if row_count is not None and fits_broadcast(values, row_count):
            broadcast_values = F.broadcast(values.withColumnRenamed("id", endpoint))
            return self.edges.join(broadcast_values, [endpoint, "region"])
        return join_within_region(self.edges, values, endpoint)

    def receive(self, sent: DataFrame, /, **aggregations: str) -> DataFrame:
        """Aggregate ``sent`` messages by recipient ``id``. Hubs get partial results per region."""
        aggregated = aggregate(sent, ["dst", "region", "is_hub"], **aggregations)
        return aggregated.withColumnRenamed("dst", "id")

    def complete(self, received: DataFrame, /, **aggregations: str) -> DataFrame:
        """Return one row per ``id`` with its ``readers``. SQL ``aggregations`` merge hub rows."""
        parts = [
            join_within_region(
                received.filter("NOT is_hub").drop("is_hub"), self._addresses
            )
        ]
        if self._has_hubs:
            hubs = aggregate(received.filter("is_hub"), "id", **aggregations)
            parts.append(hubs.join(self._addresses.filter("is_hub"), "id"))
        return union_all(parts).drop("region")

    def publish(self, values: DataFrame, replicate_when: str = "true") -> BucketedTable:
        """Write each row to its home region, and to all ``readers`` if the SQL predicate holds."""
        region_sql = f"explode(IF({replicate_when}, readers, array(home))) AS region"
        return self._store(values.selectExpr("*", region_sql).drop("readers"))

    def send_home(self, replies: DataFrame) -> DataFrame:
        """Write rows derived from published values to the regions with edges into their ``id``."""
        region_sql = f"explode(IF(is_hub, {self._everywhere}, array(home))) AS region"
        routed = replies.drop("region").selectExpr("*", region_sql)
        return self._store(routed.drop("home", "is_hub")).rows

    def _find_homes(self, reverse_router: MessageRouter) -> DataFrame:
        """Assign home regions by hashing the community, or the vertex in oversized communities."""
        endpoints = reverse_router.edges.selectExpr(
            "stack(2, src, 1, dst, 0) AS (id, entering)"
        )
        degrees, metrics = materialize_with_metrics(
            aggregate(endpoints, "id", degree="sum(entering)"), size="count(*)"
        )
        max_voter_degree = (
            _MAX_VOTER_DEGREE_RATIO
            * reverse_router.edge_count
            // max(metrics["size"], 1)
        )
        memberships = _detect_communities(
            reverse_router, degrees, f"degree <= {max_voter_degree}"
        )
        community_loads = prepare_for_skew_join(
            aggregate(memberships, "circle", load="sum(degree + 1)")
        )
        max_load = ceil(reverse_router.edge_count / self._count / _MAX_HUBS_PER_REGION)
        region_index_sql = (
            f"pmod(IF(load > {max_load}, hash(id), hash(circle)), {self._count})"
        )
        return memberships.join(community_loads, "circle").selectExpr(
            "id",
            f"{self._everywhere}[{region_index_sql}] AS home",
            f"degree > {max_load} AS is_hub",
        )

    def _lay_out(self, df: DataFrame, vertex_col: str) -> DataFrame:
        return self._store(df.repartition(self._count, "region"), vertex_col).rows

    def _store(self, df: DataFrame, vertex_col: str = "id") -> BucketedTable:
        table = BucketedTable(df, "region", self._count, vertex_col)
        self._cleanup.callback(table.discard)
        return table


@contextmanager
def cut_into_regions(edges: DataFrame, edges_per_region: int) -> Iterator[Regions]:
    """Partition ``(src, dst)`` edges into regions. Materialize results before the context exits.

    Each region is processed by one task, so lower ``edges_per_region`` for wider values.
    """
    with ExitStack() as cleanup:
        with MessageRouter(
            edges.selectExpr("dst AS src", "src AS dst")
        ) as reverse_router:
            regions = Regions(reverse_router, edges_per_region, cleanup)
        with defaults_within(edges.sparkSession, _SETTINGS):
            yield regions


def join_within_region(
    df: DataFrame, values: DataFrame, vertex_col: str = "id", how: str = "inner"
) -> DataFrame:
    """Join ``vertex_col`` in ``df`` to ``id`` in ``values`` within the same region."""
    return df.join(
        values.withColumnRenamed("id", vertex_col).hint("merge"),
        [vertex_col, "region"],
        how,
    )


def filter_destination_replicas(values: DataFrame) -> DataFrame:
    """Keep the replicas of published ``values`` co-located with the edges into their ``id``."""
    return values.filter("is_hub OR region = home")


def _find_bucket_keys(spark: SparkSession, bucket_count: int) -> list[int]:
    """Return region ids that Spark hashes to distinct buckets."""
    candidates = spark.range(0, 64 * bucket_count, numPartitions=1)
    candidates = candidates.selectExpr(
        "id", f"pmod(hash(id), {bucket_count}) AS bucket"
    )
    return sorted(
        row.key for row in aggregate(candidates, "bucket", key="min(id)").collect()
    )


def _detect_communities(
    router: MessageRouter, degrees: DataFrame, voter_condition: str
) -> DataFrame:
    """Run label propagation and return ``id``, ``degree`` and the community label ``circle``."""
    memberships = degrees.selectExpr("*", "hash(id) AS circle")
    for _ in range(_LABEL_PROPAGATION_ROUNDS):
        messages = router.send(
            memberships.filter(voter_condition).drop("degree")
        ).filter("src <> dst")
        votes = union_all([memberships, messages.selectExpr("dst AS id", "circle")])
        vote_counts = aggregate(
            votes.repartition(router.partitions, "id"),
            ["id", "circle"],
            degree="max(degree)",
            votes="count(*)",
        )
        top_label_sql = "max_by(circle, shiftleft(votes, 32) + circle)"
        memberships = materialize(
            aggregate(vote_counts, "id", degree="max(degree)", circle=top_label_sql)
        )
    return memberships


def _assign_edge_regions(
    reverse_router: MessageRouter, home_regions: DataFrame
) -> DataFrame:
    edges = reverse_router.send(home_regions).selectExpr(
        "dst AS src", "src AS dst", "home", "is_hub"
    )
    source_regions = home_regions.selectExpr("id AS src", "home")
    hub_in_edges = edges.filter("is_hub").drop("home").join(source_regions, "src")
    return union_all([edges.filter("NOT is_hub"), hub_in_edges]).withColumnRenamed(
        "home", "region"
    )
