"""Neighbourhood overlap between vertex pairs, without enumerating pairs of a hub's neighbours."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from edgeloom.graph import Graph, symmetrise_with_direction
from edgeloom.plans.combine import aggregate, prepare_for_skew_join
from edgeloom.plans.numbering import rank_within_groups
from edgeloom.plans.scratch import materialize, materialize_with_metrics
from edgeloom.plans.tiles import salted_join

_CHUNK = 512
# Sets with more buckets than this are ranked across multiple tasks.
_PIECES_PER_TASK = 8


def compute_pair_connections(graph: Graph, requests: DataFrame) -> DataFrame:
    """Count direct and two-hop connections for each ``(src, dst)`` row of ``requests``.

    Adds ``forward_edges`` and ``backward_edges``, the edge counts in each direction, and
    ``middle_count``, the number of intermediate vertices on two-hop paths from ``src`` to ``dst``.
    Each distinct pair expands its shorter adjacency list and semi-joins to check the other edge.
    """
    pair_keys = ["src", "dst"]
    edge_counts = materialize(aggregate(graph.edges, pair_keys, edges="count(*)"))
    arcs = edge_counts.filter("src <> dst").select(*pair_keys)
    pairs = requests.select(*pair_keys).distinct()
    adjacency = symmetrise_with_direction(arcs).toDF("start", "via", "forward")
    degrees = materialize(
        aggregate(
            adjacency,
            "start",
            leaving="count_if(forward)",
            entering="count_if(NOT forward)",
        )
    )
    lookups = materialize(
        pairs.join(degrees.selectExpr("start AS src", "leaving"), "src")
        .join(degrees.selectExpr("start AS dst", "entering"), "dst")
        .selectExpr(
            *pair_keys,
            "leaving <= entering AS forward",
            "least(leaving, entering) AS width",
        )
        .selectExpr(
            *pair_keys, "width", "(IF(forward, src, dst) AS start, forward) AS list"
        )
    )
    match_counts, metrics = materialize_with_metrics(
        aggregate(lookups, "list", matches="sum(width)"),
        total="coalesce(sum(matches), 0)",
    )
    keyed_adjacency = adjacency.selectExpr("(start, forward) AS list", "forward", "via")
    two_hop_paths = (
        salted_join(lookups, keyed_adjacency, "list", match_counts, metrics["total"])
        .selectExpr(
            *pair_keys, "IF(forward, via, src) AS tail", "IF(forward, dst, via) AS head"
        )
        .join(arcs.toDF("tail", "head"), ["tail", "head"], "semi")
    )
    pair_stats = (
        pairs.join(edge_counts.toDF("src", "dst", "forward_edges"), pair_keys, "left")
        .join(edge_counts.toDF("dst", "src", "backward_edges"), pair_keys, "left")
        .join(
            aggregate(two_hop_paths, pair_keys, middle_count="count(*)"),
            pair_keys,
            "left",
        )
    )
    return requests.join(prepare_for_skew_join(pair_stats), pair_keys, "left").fillna(
        0, pair_stats.columns[2:]
    )


def find_similar_pairs(
    graph: Graph, min_jaccard: float, min_shared: int = 1, chunk: int = _CHUNK
) -> DataFrame:
    """Return all pairs ``a < b`` with similar neighbour sets, with ``shared`` and ``jaccard``.

    Uses the exact prefix filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection" (2008). Neighbours are sorted by ascending frequency, and two sets that meet the
    thresholds must have overlapping prefixes, so hubs, which sort last, yield no candidates. Pairs
    that also pass the exact bitmap filter of Sandes et al. (2020) are then verified against the
    full sets, including hubs.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1")
    threshold = _SimilarityBounds(
        Fraction(min_jaccard).limit_denominator(1_000_000), min_shared
    )
    neighbours = materialize(graph.neighbours())
    bitmap_expr = "bit_xor(shiftleft(1L, pmod(hash(dst), 64)))"
    set_stats = materialize(
        aggregate(neighbours, "src", size="count(*)", bitmap=bitmap_expr)
    )
    pieces = materialize(_split_into_buckets(neighbours.join(set_stats, "src"), chunk))
    # Adjacency is symmetric: a vertex is in each neighbour's set, so its frequency is its ``size``.
    members = pieces.selectExpr(
        "explode(members) AS src", "src AS dst", "size AS frequency"
    )
    eligible = set_stats.filter(f"size >= {min_shared}")
    large_sets = materialize(
        eligible.filter(f"size > {_PIECES_PER_TASK * chunk}").select("src")
    )
    ranked = rank_within_groups(
        members.join(eligible, "src"), "src", ["frequency", "dst"], "rank", large_sets
    )
    return (
        _count_shared(
            _generate_candidate_pairs(ranked, threshold),
            pieces.filter(f"size >= {min_shared}"),
            chunk,
        )
        .filter(f"shared >= {threshold.overlap('size_a', 'size_b')}")
        .selectExpr(
            "least(a, b) AS a",
            "greatest(a, b) AS b",
            "shared",
            "shared / (size_a + size_b - shared) AS jaccard",
        )
    )


@dataclass(frozen=True)
class _SimilarityBounds:
    """SQL overlap bounds that use integer arithmetic so no pair is lost to rounding."""

    jaccard: Fraction
    shared: int

    def overlap(self, size: str, other_size: str) -> str:
        """Return SQL for the minimum overlap required between two sets of the given sizes."""
        return self._share_of(
            f"({size} + {other_size})", self.jaccard / (1 + self.jaccard)
        )

    def least_overlap(self, size: str) -> str:
        """Return SQL for the minimum overlap a set requires, whatever the other set's size."""
        return self._share_of(size, self.jaccard)

    def _share_of(self, size: str, ratio: Fraction) -> str:
        numerator = ratio.numerator
        denominator = ratio.denominator
        return f"greatest({self.shared}, ({size} * {numerator} + {denominator - 1}) DIV {denominator})"


def _generate_candidate_pairs(
    ranked: DataFrame, threshold: _SimilarityBounds
) -> DataFrame:
    """Return the pairs that pass the prefix, positional and bitmap filters, smaller set first.

    Each member flips one bit of its set's ``bitmap``. Shared members cancel out, so the Hamming
    distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    prefixes = ranked.selectExpr("dst", "src", "size", "bitmap", "size - rank AS rest")
    prefixes = materialize(
        prefixes.filter(f"rest >= {threshold.least_overlap('size')}")
    )
    smaller_set_filter = f"rest >= {threshold.overlap('size', 'size')}"
    matches_expr = f"double(count_if({smaller_set_filter})) * (count(*) - 1)"
    match_counts, metrics = materialize_with_metrics(
        aggregate(prefixes, "dst", matches=matches_expr, rows="count(*)"),
        matches="coalesce(sum(matches), 0)",
    )
    smaller = prefixes.filter(smaller_set_filter).toDF(
        "dst", "a", "size_a", "bitmap_a", "rest_a"
    )
    larger = prefixes.toDF("dst", "b", "size_b", "bitmap_b", "rest_b")
    min_overlap = threshold.overlap("size_a", "size_b")
    return (
        salted_join(
            smaller, larger, "dst", match_counts, metrics["matches"], all_keys=True
        )
        .filter("size_a < size_b OR size_a = size_b AND a < b")
        .filter(f"least(rest_a, rest_b) >= {min_overlap}")
        .filter(
            f"size_a + size_b - bit_count(bitmap_a ^ bitmap_b) >= 2 * {min_overlap}"
        )
        .select("a", "b", "size_a", "size_b")
        .distinct()
    )


def _split_into_buckets(members: DataFrame, chunk: int) -> DataFrame:
    """Hash each set into buckets of up to roughly ``chunk`` members.

    Bucket counts are powers of two, so each bucket of a larger set maps to exactly one bucket of a
    smaller set.
    """
    bucketed = members.selectExpr(
        "*", f"pmod(xxhash64(dst), {_bucket_count_expr('size', chunk)}) AS piece"
    )
    return aggregate(bucketed, ["src", "size", "piece"], members="collect_list(dst)")


def _bucket_count_expr(size: str, chunk: int) -> str:
    return f"shiftleft(1L, CAST(ceil(log2(greatest({size} / {chunk}, 1))) AS INT))"


def _count_shared(candidates: DataFrame, pieces: DataFrame, chunk: int) -> DataFrame:
    """Count each candidate pair's common neighbours by intersecting their sets bucket by bucket."""
    num_buckets_a, num_buckets_b = (
        _bucket_count_expr(size, chunk) for size in ("size_a", "size_b")
    )
    pieces = pieces.select("src", "piece", "members")
    bucket_pairs = (
        candidates.selectExpr(
            "*", f"explode(sequence(0, {num_buckets_b} - 1)) AS piece_b"
        )
        .selectExpr("*", f"piece_b % {num_buckets_a} AS piece_a")
        .join(pieces.toDF("a", "piece_a", "of_a"), ["a", "piece_a"])
        .join(pieces.toDF("b", "piece_b", "of_b"), ["b", "piece_b"])
    )
    return aggregate(
        bucket_pairs,
        candidates.columns,
        shared="sum(size(array_intersect(of_a, of_b)))",
    )
