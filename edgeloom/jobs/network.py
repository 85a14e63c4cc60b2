"""Social network schema shared by the jobs: vertex types, relations and source tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from edgeloom.graph import EdgeTable, Graph, PropertyGraph, Relation, VertexTable
from edgeloom.operators.upkeep import ChangeFeed, UpdateFeed
from edgeloom.plans.parallel import map_concurrently
from edgeloom.plans.scratch import new_scratch_path
from edgeloom.session import apply_defaults
from edgeloom.sources.catalog import GraphCatalog
from edgeloom.sources.tables import FolderTables

VERTEX_KEYS = {
    "persons": "person_id",
    "posts": "post_id",
    "topics": "topic",
    "places": "place_id",
}

KNOWS = Relation("persons", "knows", "persons")
LIKES = Relation("persons", "likes", "posts")
POST_TOPICS = Relation("posts", "post_topics", "topics")
WROTE = Relation("persons", "wrote", "posts")
LIVES_IN = Relation("persons", "lives_in", "places")

# Maps each relation to its (table, source key, destination key).
_EDGE_SOURCES = {
    KNOWS: ("knows", "from_id", "to_id"),
    LIKES: ("likes", "person_id", "post_id"),
    POST_TOPICS: ("post_topics", "post_id", "topic"),
    WROTE: ("posts", "author_id", "post_id"),
    LIVES_IN: ("persons", "person_id", "place_id"),
}

TIE_CHANGES = ChangeFeed(key="edge_id", time="changed_at", number="change_id")
PERSON_UPDATES = UpdateFeed(key="person_id", time="updated_at", number="update_id")


class JobContext:
    """Context for a job run, with input tables in ``data_dir`` and output tables in ``out_dir``.

    ``out_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = apply_defaults(spark)
        self.inputs = FolderTables(spark, data_dir)
        self.out_dir = out_dir or new_scratch_path(spark, "output")
        self.outputs = FolderTables(spark, self.out_dir)
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Read an input table, reusing the DataFrame on later calls."""
        if name not in self._opened:
            self._opened[name] = self.inputs.read(name)
        return self._opened[name]

    def tables(self, *names: str) -> list[DataFrame]:
        """Read multiple input tables, listing their files concurrently."""
        return map_concurrently(self.spark, self.table, names)

    def vertices(self, name: str, properties: Sequence[str] = ()) -> VertexTable:
        """Return the vertex table for a vertex type."""
        return VertexTable(name, self.table(name), VERTEX_KEYS[name], properties)

    def edges(
        self, relation: Relation, properties: Sequence[str] = (), **options
    ) -> EdgeTable:
        """Return the edge table for a relation, passing ``options`` to ``EdgeTable``."""
        table_name, src_key, dst_key = _EDGE_SOURCES[relation]
        return EdgeTable(
            relation, self.table(table_name), src_key, dst_key, properties, **options
        )

    def graph(
        self,
        relations: Sequence[Relation],
        properties: Mapping[str, Sequence[str]] | None = None,
    ) -> PropertyGraph:
        """Build a property graph from the given relations and their vertex types.

        ``properties`` maps vertex and edge type names to their property columns.
        """
        properties = properties or {}
        vertex_types = dict.fromkeys(
            name for r in relations for name in (r.src_type, r.dst_type)
        )
        self.tables(
            *{*vertex_types, *(_EDGE_SOURCES[relation][0] for relation in relations)}
        )
        return PropertyGraph(
            "network",
            [self.vertices(name, properties.get(name, ())) for name in vertex_types],
            [self.edges(r, properties.get(r.edge_type, ())) for r in relations],
        )

    def social(
        self,
        person_cols: Sequence[str] = (),
        ties: Sequence[str] = (),
        weight: str | None = None,
    ) -> PropertyGraph:
        """Build the graph of persons and ``knows`` edges with the given properties.

        Parallel edges are ordered by ``edge_id``.
        """
        self.tables("persons", "knows")
        edges = self.edges(KNOWS, ties, order=["edge_id"], weight=weight)
        return PropertyGraph("social", [self.vertices("persons", person_cols)], [edges])

    def keyed(self, person_cols: Sequence[str] = (), ties: Sequence[str] = ()) -> Graph:
        """Return the social graph keyed by person id, for use in graph algorithms."""
        return self.social(person_cols, ties).keyed()

    def likes_by_persons(self) -> DataFrame:
        """Return likes by known persons as edges to post ids, with ``liked_at`` and ``stars``."""
        likes = self.table("likes").selectExpr(
            "person_id AS src", "post_id AS dst", "liked_at", "stars"
        )
        return likes.join(self.vertices("persons").keys("src"), "src", "semi")

    def authorship(self) -> DataFrame:
        """Return post-to-author edges, excluding authors missing from ``persons``."""
        posts = self.table("posts").selectExpr("post_id AS src", "author_id AS dst")
        return posts.join(self.vertices("persons").keys("dst"), "dst", "semi")

    def homes(self) -> DataFrame:
        """Return the person (``id``) and place (``group``) for each resident of a known place."""
        persons = self.table("persons").selectExpr(
            "person_id AS id", "place_id AS group"
        )
        return persons.join(self.vertices("places").keys("group"), "group", "semi")

    def catalog(self) -> GraphCatalog:
        """Load the catalog of named graphs defined over the network's vertex and edge tables."""
        table_names = sorted(
            {*VERTEX_KEYS, *(table for table, _, _ in _EDGE_SOURCES.values())}
        )
        existing_names = [name for name in table_names if self.inputs.exists(name)]
        entries, *tables = self.tables("graph_catalog", *existing_names)
        return GraphCatalog(entries, dict(zip(existing_names, tables)))

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to a new output table and read it back."""
        self.outputs.create({name: df})
        return self.outputs.read(name)


# Shared CTEs for the reference queries that define the jobs' results: persons with dense ids,
# edges between known persons, those edges in adjacency order, and undirected neighbours.
SOCIAL_SQL = """
WITH RECURSIVE people AS (
    SELECT row_number() OVER (ORDER BY person_id) - 1 AS vid, * FROM persons),
ties AS (
    SELECT k.*, s.vid AS src, d.vid AS dst
    FROM knows k
    JOIN people s ON s.person_id = k.from_id
    JOIN people d ON d.person_id = k.to_id),
slots AS (
    SELECT row_number() OVER (ORDER BY src, dst, edge_id) - 1 AS pos, * FROM ties),
ranges AS (
    SELECT vid, out_degree,
           CAST(sum(out_degree) OVER (ORDER BY vid) - out_degree AS BIGINT) AS row_start,
           CAST(sum(out_degree) OVER (ORDER BY vid) AS BIGINT) AS row_end
    FROM (SELECT vid, count(src) AS out_degree
          FROM people LEFT JOIN ties ON src = vid GROUP BY vid)),
arcs AS (
    SELECT DISTINCT from_id, to_id FROM ties WHERE from_id <> to_id),
neighbours AS (
    SELECT DISTINCT unnest([from_id, to_id]) AS a, unnest([to_id, from_id]) AS b FROM arcs)
"""

# Extends SOCIAL_SQL with CTEs that map the other vertex types and relations to dense ids.
NETWORK_SQL = f"""{SOCIAL_SQL},
post_ids AS (SELECT row_number() OVER (ORDER BY post_id) - 1 AS vid, * FROM posts),
topic_ids AS (SELECT row_number() OVER (ORDER BY topic) - 1 AS vid, * FROM topics),
place_ids AS (SELECT row_number() OVER (ORDER BY place_id) - 1 AS vid, * FROM places),
liked AS (
    SELECT l.*, s.vid AS src, d.vid AS dst
    FROM likes l JOIN people s USING (person_id) JOIN post_ids d USING (post_id)),
tagged AS (
    SELECT t.*, s.vid AS src, d.vid AS dst
    FROM post_topics t JOIN post_ids s USING (post_id) JOIN topic_ids d USING (topic))
"""
