"""Jobs that write graphs to tables. Each job reads its output back and returns it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.jobs.network import (
    KNOWS,
    LIKES,
    LIVES_IN,
    NETWORK_SQL,
    SOCIAL_SQL,
    WROTE,
    JobContext,
)
from edgeloom.learning.ratings import predict_mean_ratings
from edgeloom.operators.datasets import build_dataset
from edgeloom.operators.ids import index_vertices
from edgeloom.plans.combine import union_labelled
from edgeloom.plans.parallel import map_concurrently
from edgeloom.sinks import graph_tables
from edgeloom.sinks.exports import export_hetero, open_dataset

_COMMON_COLUMN_NAMES = {
    "vid": "idx",
    "pos": "idx",
    "vkey": "vertex_key",
    "src": "src",
    "_dst": "_dst",
    "prediction": "prediction",
}


def save_homogeneous(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add out-degree as a node feature and save the social graph as three tables."""
    ctx = JobContext(spark, data_dir, out_dir)
    dataset = build_dataset(ctx.social(["age", "reputation"], ["strength", "messages"]))
    dataset = dataset.with_node_features(
        "persons", dataset.relations[KNOWS].out_degrees()
    )
    table_names = ("node_features", "edge_features", "edges")
    graph_tables.save_homogeneous(dataset, ctx.outputs, *table_names)
    saved_tables = [
        rows.withColumnsRenamed({"vid": "idx", "pos": "idx", "vkey": "person_id"})
        for rows in map_concurrently(spark, ctx.outputs.read, table_names)
    ]
    return union_labelled("stored_table", dict(zip(table_names, saved_tables)))


SAVE_HOMOGENEOUS_SQL = f"""{SOCIAL_SQL}
SELECT 'node_features' AS stored_table, vid AS idx, person_id, age, reputation, out_degree
FROM people JOIN ranges USING (vid)
UNION ALL BY NAME
SELECT 'edge_features' AS stored_table, pos AS idx, strength, messages FROM slots
UNION ALL BY NAME
SELECT 'edges' AS stored_table, pos AS idx, src, dst AS _dst FROM slots
"""


def save_hetero(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save persons, posts, places and their likes, wrote and lives_in edges as separate tables."""
    ctx = JobContext(spark, data_dir, out_dir)
    features = {
        "persons": ["reputation"],
        "posts": ["view_count"],
        "places": ["area_km2"],
        "likes": ["stars"],
    }
    dataset = build_dataset(ctx.graph([LIKES, WROTE, LIVES_IN], features))
    table_names = graph_tables.save_heterogeneous(dataset, ctx.outputs)
    saved_tables = map(
        _to_common_schema, map_concurrently(spark, ctx.outputs.read, table_names)
    )
    return union_labelled("stored_table", dict(zip(table_names, saved_tables)))


def _to_common_schema(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        *(
            (
                f"{col_name} AS {_COMMON_COLUMN_NAMES[col_name]}"
                if col_name in _COMMON_COLUMN_NAMES
                else f"CAST({col_name} AS DOUBLE) AS feature"
            )
            for col_name in rows.columns
        )
    )


SAVE_HETERO_SQL = f"""{NETWORK_SQL},
like_slots AS (SELECT row_number() OVER (ORDER BY src, dst, stars) - 1 AS pos, * FROM liked)
SELECT 'nodes_persons' AS stored_table, vid AS idx, person_id AS vertex_key, reputation AS feature,
       NULL::BIGINT AS src, NULL::BIGINT AS _dst
FROM people
UNION ALL SELECT 'nodes_posts', vid, post_id, view_count, NULL, NULL FROM post_ids
UNION ALL SELECT 'nodes_places', vid, place_id, area_km2, NULL, NULL FROM place_ids
UNION ALL SELECT 'edge_features_likes', pos, NULL, stars, NULL, NULL FROM like_slots
UNION ALL SELECT 'edges_likes', pos, NULL, NULL, src, dst FROM like_slots
UNION ALL
SELECT 'edges_wrote', row_number() OVER (ORDER BY s.vid, d.vid) - 1, NULL, NULL, s.vid, d.vid
FROM post_ids d JOIN people s ON s.person_id = d.author_id
UNION ALL
SELECT 'edges_lives_in', row_number() OVER (ORDER BY s.vid, d.vid) - 1, NULL, NULL, s.vid, d.vid
FROM people s JOIN place_ids d USING (place_id)
"""


def export_predict_save(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the likes graph, reload it, add predicted ratings and save the result as tables."""
    ctx = JobContext(spark, data_dir, out_dir)
    features = {"persons": ["reputation"], "posts": ["view_count"], "likes": ["stars"]}
    exported = export_hetero(ctx.graph([LIKES], features), f"{ctx.out_dir}/dataset")
    dataset = open_dataset(spark, exported.path)
    predictions = predict_mean_ratings(dataset.relations[LIKES], "stars")
    graph_tables.save_heterogeneous(
        dataset.with_node_features("persons", predictions.sources)
        .with_node_features("posts", predictions.targets)
        .with_edge_features(LIKES, predictions.edges),
        ctx.outputs,
    )
    read_output = ctx.outputs.read
    saved_tables = {
        "persons": read_output("nodes_persons"),
        "posts": read_output("nodes_posts"),
        "likes": read_output("edges_likes").join(
            read_output("edge_features_likes"), "pos"
        ),
    }
    combined = union_labelled(
        "type_name", {name: _to_common_schema(df) for name, df in saved_tables.items()}
    )
    return combined.select(
        "type_name", "idx", "vertex_key", "src", "_dst", "feature", "prediction"
    )


EXPORT_PREDICT_SAVE_SQL = f"""{NETWORK_SQL},
by_person AS (
    SELECT vid, p.person_id, reputation,
           coalesce(avg(stars), (SELECT avg(stars) FROM liked)) AS prediction
    FROM people p LEFT JOIN liked ON src = vid GROUP BY vid, p.person_id, reputation),
by_post AS (
    SELECT vid, p.post_id, view_count,
           coalesce(avg(stars), (SELECT avg(stars) FROM liked)) AS prediction
    FROM post_ids p LEFT JOIN liked ON dst = vid GROUP BY vid, p.post_id, view_count)
SELECT 'persons' AS type_name, vid AS idx, person_id AS vertex_key, NULL::BIGINT AS src,
       NULL::BIGINT AS _dst, reputation AS feature, prediction
FROM by_person
UNION ALL SELECT 'posts', vid, post_id, NULL, NULL, view_count, prediction FROM by_post
UNION ALL
SELECT 'likes', row_number() OVER (ORDER BY src, dst, stars) - 1, NULL, src, dst, stars,
       (a.prediction + b.prediction) / 2
FROM liked JOIN by_person a ON a.vid = src JOIN by_post b ON b.vid = dst
"""


def save_node_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save only the node feature table of the social graph, without reading any edges."""
    ctx = JobContext(spark, data_dir, out_dir)
    nodes = index_vertices(ctx.vertices("persons", ["age", "reputation", "verified"]))
    return ctx.save("node_features", nodes.rows)


SAVE_NODE_FEATURES_SQL = f"""{SOCIAL_SQL}
SELECT vid, person_id AS vkey, age, reputation, verified FROM people
"""


def save_edge_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save only the edge feature table of the social graph, keyed by adjacency position."""
    ctx = JobContext(spark, data_dir, out_dir)
    _, adjacency = build_dataset(
        ctx.social(ties=["strength", "latency", "muted"])
    ).single()
    return ctx.save("edge_features", graph_tables.edge_feature_rows(adjacency))


SAVE_EDGE_FEATURES_SQL = f"{SOCIAL_SQL} SELECT pos, strength, latency, muted FROM slots"


def save_edge_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save only the edge list of the social graph, using dense vertex ids."""
    ctx = JobContext(spark, data_dir, out_dir)
    _, adjacency = build_dataset(ctx.social()).single()
    return ctx.save("edges", graph_tables.edge_list(adjacency))


SAVE_EDGE_LIST_SQL = f"{SOCIAL_SQL} SELECT pos, src, dst AS _dst FROM slots"
