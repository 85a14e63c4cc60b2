"""Triangle counts and clustering coefficients.

Each edge is oriented towards its higher-degree endpoint, so a vertex's adjacency list contains only
neighbours of equal or higher degree: at most ``sqrt(2m)`` for ``m`` edges, and almost none for a
hub. Each triangle is then found once, by intersecting the lists of its two lowest-ranked vertices.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log

from pyspark.sql import DataFrame

from edgeloom.functions.values import hashed_fraction
from edgeloom.graph import Graph, symmetrise_edges
from edgeloom.plans.combine import aggregate, union_all
from edgeloom.plans.numbering import rank_within_groups
from edgeloom.plans.parallel import choose_task_count, run_concurrently
from edgeloom.plans.scratch import materialize, materialize_with_metrics
from edgeloom.sources.frames import create_small_df

# If a sample is too small, retry with this multiple of the estimated required sample size.
_SAMPLE_MARGIN = 1.2


@dataclass(frozen=True)
class Triangles:
    """A graph prepared for triangle counting."""

    pairs: DataFrame
    pair_count: int
    degrees: DataFrame
    ahead: DataFrame

    @classmethod
    def of(cls, graph: Graph) -> Triangles:
        """Materialize each vertex's ``degree`` and its degree-oriented adjacency list."""
        pairs, metrics = materialize_with_metrics(graph.pairs(), size="count(*)")
        endpoints = union_all(
            [symmetrise_edges(pairs).toDF("id", "other"), graph.ids()]
        )
        degrees = materialize(aggregate(endpoints, "id", degree="count(other)"))
        oriented_edges = (
            pairs.join(degrees.toDF("src", "src_degree"), "src")
            .join(degrees.toDF("dst", "dst_degree"), "dst")
            .selectExpr(
                "IF(src_degree <= dst_degree, src, dst) AS low",
                "IF(src_degree <= dst_degree, dst, src) AS high",
            )
        )
        adjacency = materialize(
            aggregate(oriented_edges, "low", ahead="collect_list(high)")
        )
        return cls(pairs, metrics["size"], degrees, adjacency)

    def per_vertex(self) -> DataFrame:
        """Return ``id``, ``degree``, ``triangles`` and local ``clustering`` for every vertex."""
        explode_expr = "posexplode(concat(array(low, mid), tops)) AS (corner, id)"
        partial_counts = (
            self._closings()
            .selectExpr(explode_expr, "size(tops) AS found")
            .selectExpr("id", "IF(corner < 2, found, 1) AS found")
        )
        counts = aggregate(
            union_all([partial_counts, self.degrees]),
            "id",
            degree="max(degree)",
            triangles="coalesce(sum(found), 0)",
        )
        clustering_expr = "2 * triangles / (CAST(degree AS DOUBLE) * (degree - 1))"
        return counts.selectExpr(
            "*", f"IF(degree > 1, {clustering_expr}, 0) AS clustering"
        )

    def per_pair(self) -> DataFrame:
        """Count the ``common`` neighbours of each edge ``src < dst``, omitting edges with none."""
        triangle_edges = (
            self._closings()
            .selectExpr("low", "mid", "explode(tops) AS top")
            .selectExpr("stack(3, low, mid, low, top, mid, top) AS (a, b)")
            .selectExpr("least(a, b) AS src", "greatest(a, b) AS dst")
        )
        return aggregate(triangle_edges, ["src", "dst"], common="count(*)")

    def estimate(
        self,
        relative_error: float = 0.1,
        clustering_error: float = 0.02,
        failure_prob: float = 1e-4,
    ) -> DataFrame:
        """Return one row: exact ``neighbour_pairs``, estimated ``triangles`` and ``mean_clustering``.

        Both estimates use wedge sampling, which tests whether random pairs of a vertex's neighbours
        are linked. Sample sizes come from the Chernoff and Hoeffding bounds, so on any graph each
        estimate exceeds its error tolerance with probability at most about ``failure_prob``.
        """
        spark = self.pairs.sparkSession
        log_term = log(2 / failure_prob)
        estimates = run_concurrently(
            spark,
            lambda: self._sample_total(ceil(3 * log_term / relative_error**2)),
            lambda: self._sample_clustering(ceil(log_term / (2 * clustering_error**2))),
        )
        schema = "neighbour_pairs bigint, triangles bigint, mean_clustering double"
        return create_small_df(spark, [(self.pair_count, *estimates)], schema)

    def _sample_total(self, min_closed: int) -> int:
        """Estimate the triangle count, sampling more wedges until ``min_closed`` are closed."""
        adjacency = self.ahead.selectExpr("*", "bigint(size(ahead)) AS n").filter(
            "n > 1"
        )
        adjacency = adjacency.selectExpr("*", "n * (n - 1) DIV 2 AS wedges")
        (wedge_count,) = adjacency.selectExpr("coalesce(sum(wedges), 0)").first()
        stride = max(1, wedge_count // (2 * min_closed))
        while True:
            sample = (
                adjacency.selectExpr(
                    "*", f"explode(sequence(0L, wedges - 1, n * {stride})) AS lot"
                )
                .selectExpr("*", f"least(lot + n * {stride}, wedges) - 1 AS last")
                .selectExpr("*", f"explode(sequence(lot, last, {stride})) AS first")
                .selectExpr("*", f"first + pmod(xxhash64(low, first), {stride}) AS w")
                .filter("w < wedges")
                .selectExpr(
                    "ahead[int(w % n)] AS a", "ahead[int((w + 1 + w DIV n) % n)] AS b"
                )
            )
            closed_count = self._count_linked(sample)
            if closed_count >= min_closed or stride == 1:
                return closed_count * stride
            stride = max(
                1, int(stride * (closed_count + 1) / (_SAMPLE_MARGIN * min_closed))
            )

    def _sample_clustering(self, sample_size: int) -> float | None:
        """Estimate mean clustering from about ``sample_size`` wedges, spread evenly over vertices."""
        centres = self.degrees.filter("degree > 1").toDF("src", "degree")
        if not (centre_count := centres.count()):
            return None
        num_draws_expr = (
            f"int({sample_size / centre_count!r}D + {hashed_fraction('src')})"
        )
        second_index_expr = (
            "(i + 1 + pmod(xxhash64(src, draw, 2), degree - 1)) % degree"
        )
        sample, metrics = materialize_with_metrics(
            centres.selectExpr(
                "*", f"posexplode(array_repeat(0, {num_draws_expr})) AS (draw, unused)"
            )
            .selectExpr("*", "pmod(xxhash64(src, draw, 1), degree) AS i")
            .selectExpr("src", "i", f"{second_index_expr} AS j"),
            size="count(*)",
        )
        neighbours = symmetrise_edges(self.pairs).join(sample, "src", "semi")
        indexed = rank_within_groups(neighbours, "src", ["dst"], "slot").select(
            "src", "slot", "dst"
        )
        for index_col, endpoint_col in (("i", "a"), ("j", "b")):
            sample = sample.join(
                indexed.toDF("src", index_col, endpoint_col), ["src", index_col]
            )
        return self._count_linked(sample) / metrics["size"]

    def _count_linked(self, wedges: DataFrame) -> int:
        canonical_pairs = wedges.selectExpr(
            "least(a, b) AS src", "greatest(a, b) AS dst"
        )
        return canonical_pairs.join(self.pairs, ["src", "dst"], "semi").count()

    def _closings(self) -> DataFrame:
        """List triangles by lowest-ranked edge ``(low, mid)``, with third vertices in ``tops``."""
        num_partitions = choose_task_count(self.ahead.sparkSession, self.pair_count)
        pairs = self.ahead.repartition(num_partitions, "low").selectExpr(
            "*", "explode(ahead) AS mid"
        )
        return (
            pairs.join(self.ahead.toDF("mid", "beyond"), "mid")
            .selectExpr("low", "mid", "array_intersect(ahead, beyond) AS tops")
            .filter("size(tops) > 0")
        )
