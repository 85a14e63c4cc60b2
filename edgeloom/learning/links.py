"""Link prediction based on weighted common neighbours.

Each vertex is weighted by its smoothed local clustering coefficient. A candidate's score is the sum
of those weights over the common neighbours, following Liu et al., "Link prediction in complex
networks: a local naive Bayes model" (2011). Weights are rounded up to parts per million, so sums
are exact and every common neighbour contributes, even the largest hub.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.algorithms.suggestions import rank_two_hop_candidates
from edgeloom.algorithms.triangles import Triangles
from edgeloom.graph import Graph, symmetrise_edges
from edgeloom.plans.combine import top_per_group, union_all
from edgeloom.plans.numbering import expand_ranges, number_rows
from edgeloom.plans.scratch import materialize

# Local clustering coefficient, smoothed with a prior of one connected neighbour pair out of five.
_LINKED_PER_MILLION = (
    "ceil(1e6 * (triangles + 1) / (double(degree) * (degree - 1) / 2 + 5))"
)


def predict_links(graph: Graph, k: int) -> DataFrame:
    """Return the top ``k`` link candidates for each non-isolated vertex.

    The output columns are ``id``, ``position``, ``candidate`` and ``score``. Edge direction is
    ignored. If common neighbours yield fewer than ``k`` candidates, the remaining positions fall
    back to the highest-degree other vertices, with lower scores.
    """
    triangles = Triangles.of(graph)
    neighbours = symmetrise_edges(triangles.pairs)
    weights = triangles.per_vertex().selectExpr("id", f"{_LINKED_PER_MILLION} AS vote")
    candidates = materialize(rank_two_hop_candidates(neighbours, k, weights))
    complete_ids = candidates.filter(f"position = {k}").select("id")
    incomplete = materialize(
        triangles.degrees.filter("degree > 0").join(complete_ids, "id", "anti")
    )
    partial_top_k = candidates.join(incomplete, "id", "semi").drop("position")
    existing_edges = neighbours.toDF("id", "candidate").join(incomplete, "id", "semi")
    fallbacks = _select_top_degree_candidates(triangles.degrees, incomplete, k).join(
        union_all([existing_edges, partial_top_k]), ["id", "candidate"], "anti"
    )
    padded_top_k = top_per_group(
        union_all([partial_top_k, fallbacks]), "id", [F.desc("score"), "candidate"], k
    )
    return union_all(
        [candidates.join(incomplete, "id", "anti"), padded_top_k]
    ).selectExpr("id", "position", "candidate", "score / 1e6 AS score")


def _select_top_degree_candidates(
    degrees: DataFrame, vertices: DataFrame, k: int
) -> DataFrame:
    """Select enough top-degree candidates to leave ``k`` after excluding self and neighbours."""
    ranked = number_rows(degrees, [F.desc("degree"), "id"], "rank").rows
    return (
        expand_ranges(
            vertices.selectExpr("id", f"degree + {k + 1} AS needed"), "needed", "rank"
        )
        .join(ranked.selectExpr("rank", "id AS candidate"), "rank")
        .filter("id <> candidate")
        .selectExpr("id", "candidate", "1 / (rank + 2) AS score")
    )
