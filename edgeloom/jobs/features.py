"""Jobs that extract numeric features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.jobs.network import LIKES, NETWORK_SQL, SOCIAL_SQL, JobContext
from edgeloom.operators import features
from edgeloom.operators.adjacency import build_adjacency
from edgeloom.operators.features import FeaturePolicy
from edgeloom.operators.ids import index_vertices


def numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the person columns with supported feature types, preserving their data types."""
    ctx = JobContext(spark, data_dir)
    persons = ctx.vertices("persons", ctx.table("persons").columns)
    return index_vertices(FeaturePolicy(by_name=True).select(persons)).rows.drop("vkey")


NUMERIC_FEATURES_SQL = f"""{SOCIAL_SQL}
SELECT vid, activity, age, fingerprint, logins, person_id, place_id, reputation, segment, tier,
       verified
FROM people
"""


def node_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble five person properties, including a decimal and an array, into 12 non-null doubles.

    Feature names are stored in the metadata of the vector column ``x``.
    """
    properties = ["reputation", "age", "verified", "balance", "taste"]
    persons = JobContext(spark, data_dir).vertices("persons", properties)
    policy = FeaturePolicy(strict=True, decimals=True, list_widths={"taste": 8}, fill=0)
    matrix = features.build_node_matrix(persons, index_vertices(persons), policy)
    return matrix.rows.withColumnRenamed("vkey", "person_id").withMetadata(
        "x", {"feature_names": matrix.names}
    )


NODE_MATRIX_SQL = f"""{SOCIAL_SQL}
SELECT vid, person_id,
       [coalesce(value, 0) FOR value IN list_concat(
           [reputation, age::DOUBLE, verified::DOUBLE, balance::VARCHAR::DOUBLE],
           [taste[i]::DOUBLE FOR i IN range(1, 9)])] AS x
FROM people
"""


def edge_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each like's stars and dwell time into a feature vector, in adjacency order."""
    graph = JobContext(spark, data_dir).graph(
        [LIKES], {"likes": ["liked_at", "stars", "dwell"]}
    )
    return features.build_edge_matrix(
        graph.edge_table(LIKES), build_adjacency(graph)
    ).rows


EDGE_MATRIX_SQL = f"""{NETWORK_SQL}
SELECT row_number() OVER (ORDER BY src, dst, liked_at, stars, dwell) - 1 AS pos, src, dst,
       [stars::DOUBLE, dwell::DOUBLE] AS edge_attr
FROM liked
"""
