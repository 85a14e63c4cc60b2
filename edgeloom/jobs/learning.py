"""Jobs that train models on the social network and write their predictions back.

The supervised jobs predict for every row, but mask the labels of one row in five to form a
holdout set for evaluating accuracy.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from edgeloom.functions.values import finite_or_null, signed_log
from edgeloom.jobs.network import JobContext
from edgeloom.learning import anomalies
from edgeloom.learning.embeddings import embed_vertices
from edgeloom.learning.labels import classify_vertices, score_vertices
from edgeloom.learning.links import predict_links
from edgeloom.learning.weights import predict_weights
from edgeloom.plans.combine import aggregate

EMBEDDING_WIDTH = 16
LINK_CANDIDATES = 10
LINK_CUTOFF = date(2024, 7, 1)
# Number of questions in the sign-up survey.
TASTE_ANSWERS = 8
# A 32-bit counter at its maximum has overflowed, so the true count is unknown.
SATURATED_COUNTER = 2**31 - 1


def node_classification(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each person's segment from their profile and neighbours, and save the result."""
    ctx = JobContext(spark, data_dir, out_dir)
    features = [
        "IF(age BETWEEN 1 AND 120, age, NULL)",
        signed_log("activity"),
        *(signed_log(f"get(taste, {i})") for i in range(TASTE_ANSWERS)),
    ]
    predictions = classify_vertices(
        ctx.keyed(["segment", "age", "activity", "taste"]),
        _masked_label_expr("segment", "id"),
        features,
    )
    return ctx.save(
        "node_features",
        _format_predictions(predictions, "person_id", "predicted_segment"),
    )


def hetero_node_classification(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict and save spam scores for posts from their content, authors, likes and topics."""
    ctx = JobContext(spark, data_dir, out_dir)
    posts, persons, likes, tags = ctx.tables("posts", "persons", "likes", "post_topics")
    post_features = posts.selectExpr(
        "post_id AS id",
        f"{_masked_label_expr('spam', 'post_id')} AS label",
        "has_link",
        f"{signed_log('sentiment')} AS sentiment",
        f"{signed_log('view_count')} AS views",
        "reply_to IS NULL AS opens_thread",
    )
    engagement_features = aggregate(
        likes.withColumnRenamed("post_id", "id"),
        "id",
        like_count="ln(count(*))",
        mean_stars="avg(stars)",
        mean_dwell=f"avg({finite_or_null(signed_log('dwell'))})",
    )
    authors = posts.selectExpr("post_id AS id", "author_id AS group")
    author_features = authors.join(
        persons.withColumnRenamed("person_id", "group"), "group"
    ).selectExpr(
        "id",
        f"{signed_log('reputation')} AS author_reputation",
        "verified AS author_verified",
    )
    groups = {
        "author": authors,
        "topic": tags.selectExpr("post_id AS id", "topic AS group"),
    }
    scores = score_vertices(
        post_features, [engagement_features, author_features], groups
    )
    return ctx.save("nodes_posts", _format_predictions(scores, "post_id", "spam_score"))


def edge_strength_regression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict and save the strength of every edge from interaction and neighbourhood features."""
    ctx = JobContext(spark, data_dir, out_dir)
    graph = ctx.social(
        ["age", "place_id", "reputation"],
        ["edge_id", "strength", "messages", "latency", "muted", "channel"],
    )
    features = [
        f"log1p(nullif(messages, {SATURATED_COUNTER}))",
        "IF(latency > 0, ln(latency), NULL)",
        "muted",
        "trim(channel) RLIKE '(?i)^broadcast$'",
        "source.place_id = target.place_id",
        "log1p(abs(int(source.age) - target.age))",
        *(signed_log(f"{endpoint}.reputation") for endpoint in ("source", "target")),
    ]
    label = _masked_label_expr(
        "IF(strength BETWEEN 0 AND 1, strength, NULL)", "edge_id"
    )
    edges = graph.edge_rows(graph.edge_tables[0])
    predictions = predict_weights(
        graph.keyed(), "edge_id", label, features, default=0.5, edge_rows=edges
    )
    return ctx.save(
        "edge_features",
        _format_predictions(predictions, "edge_id", "predicted_strength"),
    )


def link_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each person's ten most likely new links from edges created before July 2024."""
    graph = JobContext(spark, data_dir).keyed(ties=["created_at"])
    train_graph = graph.where_edges(f"created_at < DATE '{LINK_CUTOFF}'")
    candidates = predict_links(train_graph, LINK_CANDIDATES)
    return candidates.toDF("person_id", "position", "candidate_id", "score")


def node_embeddings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Learn and save an embedding per person, such that neighbours have similar embeddings."""
    ctx = JobContext(spark, data_dir, out_dir)
    embeddings = embed_vertices(ctx.keyed(), EMBEDDING_WIDTH)
    return ctx.save(
        "node_features", embeddings.toDF("person_id", "neighbour_count", "embedding")
    )


def anomalous_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score anomalies in each person's edges, likes and profile to detect bots and duplicates."""
    ctx = JobContext(spark, data_dir)
    graph = ctx.keyed(["logins", "reputation"])
    likes = ctx.table("likes").selectExpr("person_id AS id", "liked_at AS time")
    signals = [
        anomalies.compute_reciprocity_signals(graph),
        anomalies.compute_near_duplicate_signals(graph),
        anomalies.compute_activity_signals(likes),
    ]
    return anomalies.score_anomalies(graph.vertices, signals).withColumnRenamed(
        "id", "person_id"
    )


def _held_out_expr(key: str) -> str:
    return f"{key} % 5 = 0"


def _masked_label_expr(label: str, key: str) -> str:
    """Return a SQL expression that sets the label to null for holdout rows."""
    return f"IF({_held_out_expr(key)}, NULL, {label})"


def _format_predictions(
    predictions: DataFrame, key: str, prediction_col: str
) -> DataFrame:
    return predictions.selectExpr(
        f"id AS {key}",
        f"{_held_out_expr('id')} AS held_out",
        f"prediction AS {prediction_col}",
    )
