"""Jobs that match and count motifs in the network."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from edgeloom.algorithms.neighbourhoods import find_similar_pairs
from edgeloom.algorithms.patterns import find_already_linked_paths, count_relays
from edgeloom.algorithms.suggestions import rank_two_hop_candidates
from edgeloom.algorithms.triangles import Triangles
from edgeloom.jobs.network import SOCIAL_SQL, JobContext

SUGGESTIONS_PER_PERSON = 3
MIN_JACCARD = 0.5
MIN_SHARED_NEIGHBOURS = 5
RELAY_SPAN = timedelta(days=7)


def hetero_pattern_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find persons who liked a post by an author they already knew."""
    ctx = JobContext(spark, data_dir)
    matches = find_already_linked_paths(
        ctx.likes_by_persons().withColumnRenamed("liked_at", "time"),
        ctx.authorship(),
        ctx.table("knows").selectExpr(
            "from_id AS src", "to_id AS dst", "created_at AS time"
        ),
    )
    return matches.toDF(
        "person_id", "post_id", "author_id", "first_liked_at", "known_since"
    )


HETERO_PATTERN_MATCH_SQL = f"""{SOCIAL_SQL}
SELECT l.person_id, l.post_id, author_id, min(liked_at) AS first_liked_at,
       min(t.created_at) AS known_since
FROM likes l JOIN posts USING (post_id)
JOIN ties t ON from_id = l.person_id AND to_id = author_id AND t.created_at < liked_at
WHERE from_id <> to_id
GROUP BY ALL
"""


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's triangle count and local clustering coefficient."""
    counts = Triangles.of(JobContext(spark, data_dir).keyed()).per_vertex()
    return counts.withColumnsRenamed({"id": "person_id", "degree": "neighbour_count"})


TRIANGLE_COUNTS_SQL = f"""{SOCIAL_SQL},
closed AS (
    SELECT x.a AS person_id, count(*) AS triangles
    FROM neighbours x JOIN neighbours y ON y.a = x.a AND x.b < y.b
    JOIN neighbours z ON z.a = x.b AND z.b = y.b
    GROUP BY x.a)
SELECT person_id, d AS neighbour_count, coalesce(closed.triangles, 0) AS triangles,
       coalesce(2 * closed.triangles / (d * (d - 1)), 0) AS clustering
FROM (SELECT person_id, (SELECT count(*) FROM neighbours WHERE a = person_id) AS d FROM persons)
LEFT JOIN closed USING (person_id)
"""


def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest each person's top three unconnected friends of friends, by intermediary count."""
    suggestions = rank_two_hop_candidates(
        JobContext(spark, data_dir).keyed().arcs(), SUGGESTIONS_PER_PERSON
    )
    return suggestions.toDF("person_id", "position", "candidate_id", "via_count")


FRIEND_SUGGESTIONS_SQL = f"""{SOCIAL_SQL},
reached AS (
    SELECT x.from_id, y.to_id, count(*) AS via_count
    FROM arcs x JOIN arcs y ON y.from_id = x.to_id AND y.to_id <> x.from_id GROUP BY ALL)
SELECT from_id AS person_id,
       row_number() OVER (PARTITION BY from_id ORDER BY via_count DESC, to_id)::INT AS position,
       to_id AS candidate_id, via_count
FROM reached ANTI JOIN arcs USING (from_id, to_id)
QUALIFY position <= {SUGGESTIONS_PER_PERSON}
"""


def similar_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all person pairs with high neighbourhood Jaccard similarity, such as cloned accounts."""
    pairs = find_similar_pairs(
        JobContext(spark, data_dir).keyed(), MIN_JACCARD, MIN_SHARED_NEIGHBOURS
    )
    return pairs.toDF("person_a", "person_b", "shared_count", "jaccard")


SIMILAR_NEIGHBOURHOODS_SQL = f"""{SOCIAL_SQL},
sized AS (SELECT *, count(*) OVER (PARTITION BY a) AS d FROM neighbours)
SELECT x.a AS person_a, y.a AS person_b, count(*) AS shared_count,
       count(*) / (x.d + y.d - count(*)) AS jaccard
FROM sized x JOIN sized y ON y.b = x.b AND x.a < y.a
GROUP BY x.a, y.a, x.d, y.d
HAVING shared_count >= {MIN_SHARED_NEIGHBOURS} AND jaccard >= {MIN_JACCARD}
"""


def timed_relays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per person how often an incoming edge is followed by an outgoing edge within a week."""
    edges = JobContext(spark, data_dir).keyed(ties=["created_at"]).edges
    relay_counts = count_relays(
        edges.withColumnRenamed("created_at", "time"), RELAY_SPAN
    )
    return relay_counts.withColumnRenamed("id", "person_id")


TIMED_RELAYS_SQL = f"""{SOCIAL_SQL}
SELECT x.to_id AS person_id, count(*) AS relay_count,
       count(*) FILTER (y.to_id = x.from_id) AS return_count
FROM ties x JOIN ties y ON y.from_id = x.to_id
WHERE x.src <> x.dst AND y.src <> y.dst AND y.created_at > x.created_at
  AND y.created_at <= x.created_at + INTERVAL {RELAY_SPAN.days} DAYS
GROUP BY x.to_id
"""
