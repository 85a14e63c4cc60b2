"""Jobs that compute new person features from the features of their neighbours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from edgeloom.algorithms.propagation import (
    Layer,
    run_gnn_inference,
    smooth_feature,
    aggregate_out_neighbours,
)
from edgeloom.functions.values import finite_or_null
from edgeloom.jobs.network import SOCIAL_SQL, JobContext

SMOOTHING_HOPS = 3

# Pretrained weights for the scoring GNN, which applies the same layer twice.
SCORING_LAYER = Layer(
    own_weights=((0.8, -0.5), (-0.3, 0.9)),
    neighbour_weights=((0.6, 0.0), (0.0, 0.7)),
    bias=(0.1, 0.0),
)


def neighbour_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate over each person's out-neighbours and save the results as node features."""
    ctx = JobContext(spark, data_dir, out_dir)
    features = aggregate_out_neighbours(
        ctx.keyed(["verified", "reputation", "logins"]),
        target_count="count(dst)",
        verified_targets="count_if(verified)",
        mean_reputation=f"avg({finite_or_null('reputation')})",
        max_logins="max(logins)",
    )
    return ctx.save("node_features", features.withColumnRenamed("id", "person_id"))


NEIGHBOUR_FEATURES_SQL = f"""{SOCIAL_SQL}
SELECT p.person_id, count(t.person_id) AS target_count,
       count(*) FILTER (t.verified) AS verified_targets,
       avg(t.reputation) FILTER (isfinite(t.reputation)) AS mean_reputation,
       max(t.logins) AS max_logins
FROM persons p LEFT JOIN arcs ON from_id = p.person_id LEFT JOIN persons t ON t.person_id = to_id
GROUP BY p.person_id
"""


def feature_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth reputation over one, two and three hops using the normalised adjacency matrix."""
    graph = JobContext(spark, data_dir).keyed(["reputation"])
    smoothed = smooth_feature(
        graph, f"coalesce({finite_or_null('reputation')}, 0)", SMOOTHING_HOPS
    )
    return smoothed.withColumnRenamed("id", "person_id")


FEATURE_PROPAGATION_SQL = f"""{SOCIAL_SQL},
links AS (
    SELECT a, b, 1 / sqrt(count(*) OVER (PARTITION BY a) * count(*) OVER (PARTITION BY b)) AS w
    FROM (FROM neighbours UNION ALL SELECT person_id, person_id FROM persons)),
x0 AS (SELECT person_id, if(isfinite(reputation), reputation, 0) AS x FROM persons),
x1 AS (SELECT a AS person_id, sum(w * x) AS x FROM links JOIN x0 ON person_id = b GROUP BY a),
x2 AS (SELECT a AS person_id, sum(w * x) AS x FROM links JOIN x1 ON person_id = b GROUP BY a),
x3 AS (SELECT a AS person_id, sum(w * x) AS x FROM links JOIN x2 ON person_id = b GROUP BY a)
SELECT person_id, x1.x AS hop1, x2.x AS hop2, x3.x AS hop3
FROM x1 JOIN x2 USING (person_id) JOIN x3 USING (person_id)
"""


def graph_network_inference(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layers: Sequence[Layer] = (SCORING_LAYER, SCORING_LAYER),
) -> DataFrame:
    """Score each person from age and plan tier with a pretrained GNN and save the scores.

    The last layer has two outputs, and the score is the softmax probability of the first.
    """
    ctx = JobContext(spark, data_dir, out_dir)
    feature_exprs = ("coalesce(age, 0) / 100", "coalesce(tier, 0) / 3")
    logits = run_gnn_inference(ctx.keyed(["age", "tier"]), feature_exprs, layers)
    scores = logits.selectExpr("id AS person_id", "1 / (1 + exp(h2 - h1)) AS score")
    return ctx.save("node_features", scores)


_LAYER_SQL = """
    SELECT v.person_id,
           greatest(0.8 * v.h1 - 0.5 * v.h2 + 0.6 * coalesce(avg(u.h1), 0) + 0.1, 0) AS h1,
           greatest(0.9 * v.h2 - 0.3 * v.h1 + 0.7 * coalesce(avg(u.h2), 0), 0) AS h2
    FROM {0} v LEFT JOIN neighbours ON a = v.person_id LEFT JOIN {0} u ON u.person_id = b
    GROUP BY v.person_id, v.h1, v.h2"""

GRAPH_NETWORK_INFERENCE_SQL = f"""{SOCIAL_SQL},
inputs AS (
    SELECT person_id, coalesce(age, 0) / 100 AS h1, coalesce(tier, 0) / 3 AS h2 FROM persons),
hidden AS ({_LAYER_SQL.format("inputs")}),
outputs AS ({_LAYER_SQL.format("hidden")})
SELECT person_id, 1 / (1 + exp(h2 - h1)) AS score FROM outputs
"""
