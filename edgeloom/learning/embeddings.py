"""Low-dimensional vertex embeddings that place connected vertices close together.

Random vectors are averaged over neighbours for ``hops`` hops and then whitened. A single pass, the
default, is a random projection of each vertex's short random walks, which separates small
communities. Further passes perform subspace iteration, converging to the spectral embedding and its
coarse structure. Only a ``width`` by ``width`` covariance matrix is collected to the driver.

Initial vectors are hashed from vertex ids, so the first hop computes them inline.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from edgeloom.functions.values import hashed_fraction, weighted_sum
from edgeloom.graph import Graph
from edgeloom.plans.combine import aggregate
from edgeloom.plans.routing import MessageRouter
from edgeloom.plans.scratch import materialize

# Eigenvalues below this fraction of the largest are treated as floating-point noise.
_EPSILON = 1e-9


def embed_vertices(
    graph: Graph, width: int = 16, passes: int = 1, hops: int = 3, seed: int = 0
) -> DataFrame:
    """Return ``id``, ``degree`` and a unit-norm ``embedding`` (zeros for isolated vertices)."""
    vector_cols = [f"x{i}" for i in range(width)]
    init_exprs = (
        f"{hashed_fraction(seed, i, 'src')} - 0.5 AS {x}"
        for i, x in enumerate(vector_cols)
    )
    agg_exprs = {
        "degree": "count(*) - 1",
        **{x: f"sum({x}) / count(*)" for x in vector_cols},
    }
    with MessageRouter(graph.with_loops(graph.neighbours())) as router:
        vectors = aggregate(
            router.mirrored().selectExpr("dst AS id", *init_exprs), "id", **agg_exprs
        )
        for pass_index in range(passes):
            for _ in range(hops if pass_index else hops - 1):
                vectors = router.gather(vectors, **agg_exprs)
            vectors = _whiten(materialize(vectors), vector_cols)
    return _l2_normalise(vectors, vector_cols)


def _whiten(vectors: DataFrame, vector_cols: Sequence[str]) -> DataFrame:
    """Scale all principal components to equal degree-weighted variance so that none dominates."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        _compute_second_moments(vectors, vector_cols)
    )
    is_significant = eigenvalues > _EPSILON * eigenvalues.max()
    whitening = (
        eigenvectors
        * is_significant
        / np.sqrt(np.where(is_significant, eigenvalues, 1))
    )
    exprs = (
        f"{weighted_sum(weights, vector_cols)} AS {x}"
        for weights, x in zip(whitening.T, vector_cols)
    )
    return vectors.selectExpr("id", "degree", *exprs)


def _compute_second_moments(
    vectors: DataFrame, vector_cols: Sequence[str]
) -> np.ndarray:
    """Return the degree-weighted sum of the vectors' outer products."""
    entries = vectors.selectExpr(
        "*", f"posexplode(array({', '.join(vector_cols)})) AS (axis, value)"
    )
    sums = aggregate(
        entries, "axis", **{x: f"sum(degree * value * {x})" for x in vector_cols}
    )
    moments = np.zeros((len(vector_cols), len(vector_cols)))
    for axis, *row in sums.collect():
        moments[axis] = row
    return moments


def _l2_normalise(vectors: DataFrame, vector_cols: Sequence[str]) -> DataFrame:
    """Scale vectors to unit L2 norm, returning zeros for isolated vertices.

    A non-isolated vertex with a zero vector falls back to the first basis vector.
    """
    norm = f"sqrt({' + '.join(f'{x} * {x}' for x in vector_cols)})"
    components = (
        f"CASE WHEN degree = 0 THEN 0D WHEN length > 0 THEN {x} / length ELSE {int(i == 0)}D END"
        for i, x in enumerate(vector_cols)
    )
    return vectors.selectExpr("*", f"{norm} AS length").selectExpr(
        "id", "degree", f"array({', '.join(components)}) AS embedding"
    )
