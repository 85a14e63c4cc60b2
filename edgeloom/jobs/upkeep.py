"""Jobs that load new rows and change feeds into stored tables and adjacencies."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from edgeloom.graph import PropertyGraph
from edgeloom.jobs.network import PERSON_UPDATES, SOCIAL_SQL, TIE_CHANGES, JobContext
from edgeloom.operators.adjacency import build_adjacency
from edgeloom.operators.drift import find_drift
from edgeloom.operators.statistics import out_degrees
from edgeloom.operators.upkeep import append_rows
from edgeloom.plans.combine import union_all
from edgeloom.plans.parallel import run_concurrently
from edgeloom.plans.scratch import materialize
from edgeloom.sinks.adjacency_store import AdjacencyStore
from edgeloom.sinks.bundles import VersionedBundleStore, scan_bundles
from edgeloom.sources.edge_files import FIELDS, import_lines

TIE_COLUMNS = ("edge_id", "from_id", "to_id", "strength")

# Two CTEs: the latest change per edge, and the edges after applying those changes.
CURRENT_TIES_SQL = """
deciding AS (
    SELECT * FROM knows_changes WHERE op IN ('add', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY edge_id ORDER BY changed_at DESC, change_id DESC) = 1),
current_ties AS (
    SELECT edge_id, from_id, to_id, strength, change_id AS last_change_id
    FROM deciding WHERE op <> 'delete'
    UNION ALL
    SELECT edge_id, from_id, to_id, strength, NULL FROM knows ANTI JOIN deciding USING (edge_id))
"""


def bulk_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append all added edges to a copy of ``knows`` in one write and compare the out-degrees."""
    ctx = JobContext(spark, data_dir, out_dir)
    social = ctx.social()

    def read_out_degrees(degree_col: str) -> DataFrame:
        graph = _replace_tables(social, ctx.table("persons"), ctx.outputs.read("knows"))
        return out_degrees(graph.keyed()).toDF("person_id", degree_col)

    ctx.outputs.create({"knows": ctx.table("knows")})
    # Materialize before appending: Spark treats two scans of a path in one plan as identical.
    degrees_before = materialize(read_out_degrees("degree_before"))
    new_edges = ctx.table("knows_changes").filter("op = 'add'").select(*TIE_COLUMNS)
    append_rows(ctx.outputs, "knows", new_edges)
    return degrees_before.join(read_out_degrees("degree_after"), "person_id")


BULK_APPEND_SQL = f"""{SOCIAL_SQL}
SELECT person_id, out_degree AS degree_before,
       out_degree + (SELECT count(*) FROM knows_changes c
                     WHERE op = 'add' AND c.from_id = p.person_id
                       AND c.to_id IN (SELECT person_id FROM persons)) AS degree_after
FROM people p JOIN ranges USING (vid)
"""


def edge_file_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load valid lines from uploaded edge files, quarantine the rest, and report each status."""
    ctx = JobContext(spark, data_dir, out_dir)
    lines = ctx.table("edge_lines")
    outputs = ctx.outputs
    import_lines(lines, ctx.vertices("persons"), outputs, "edges", "quarantine")
    loaded = outputs.read("edges").selectExpr("*", "'loaded' AS status")
    return union_all([loaded, outputs.read("quarantine")]).select(
        "line_id", "status", *FIELDS
    )


EDGE_FILE_IMPORT_SQL = r"""
WITH fields AS (
    SELECT line_id, raw_text, [trim(part, ' ') FOR part IN string_split(raw_text, ',')] AS f
    FROM edge_lines),
checked AS (
    SELECT *, CASE
        WHEN raw_text = 'from_id,to_id,strength,created_at' THEN 'header'
        WHEN len(f) <> 4 THEN 'bad_shape'
        WHEN NOT regexp_full_match(f[1] || ',' || f[2], '[0-9]{1,18},[0-9]{1,18}') THEN 'bad_id'
        WHEN NOT regexp_full_match(f[3], '([0-9]{1,18}(\.[0-9]+)?)?') THEN 'bad_strength'
        WHEN f[4] <> '' AND (f[4] < '0001' OR f[4] IS DISTINCT FROM
            strftime(try_strptime(f[4], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')) THEN 'bad_time'
        END AS fault
    FROM fields),
typed AS (
    SELECT line_id, fault,
           CASE WHEN fault IS NULL THEN try_cast(f[1] AS BIGINT) END AS from_id,
           CASE WHEN fault IS NULL THEN try_cast(f[2] AS BIGINT) END AS to_id,
           CASE WHEN fault IS NULL THEN try_cast(f[3] AS DOUBLE) END AS strength,
           CASE WHEN fault IS NULL THEN try_cast(f[4] AS TIMESTAMP) END AS created_at
    FROM checked)
SELECT line_id,
       coalesce(fault, CASE WHEN from_id IN (SELECT person_id FROM persons)
                             AND to_id IN (SELECT person_id FROM persons)
                            THEN 'loaded' ELSE 'unknown_vertex' END) AS status,
       from_id, to_id, strength, created_at
FROM typed
"""


def vertex_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert partial updates into the stored persons table and publish a new version.

    Each version retains the updates that supplied its current values, so runs on the same
    ``out_dir`` produce the same table regardless of how the feed is batched. The report covers
    all of those runs.
    """
    ctx = JobContext(spark, data_dir, out_dir)
    persons, updates = ctx.tables("persons", "person_updates")
    store = VersionedBundleStore(spark, f"{ctx.out_dir}/persons")
    if store.is_empty():
        store.publish({"persons": persons, "winning": updates.limit(0)})
    previous = store.latest()
    latest_updates = materialize(
        PERSON_UPDATES.winning(previous.table("winning").unionByName(updates))
    )
    published = store.publish(
        {
            "persons": PERSON_UPDATES.merge(previous.table("persons"), latest_updates),
            "winning": latest_updates,
            "received": updates.select("person_id", "update_id"),
            "quarantine": PERSON_UPDATES.without_key(updates),
        }
    )
    history = store.history()
    report = PERSON_UPDATES.report(
        history[0].table("persons"), scan_bundles(history, "received")
    )
    merged = published.table("persons").select(
        "person_id", "handle", "age", "reputation", "verified"
    )
    return merged.join(report, "person_id")


VERTEX_UPSERT_SQL = """
WITH latest AS (
    SELECT person_id, count(DISTINCT update_id) AS update_count,
           last(handle ORDER BY updated_at, update_id) FILTER (handle IS NOT NULL) AS handle,
           last(age ORDER BY updated_at, update_id) FILTER (age IS NOT NULL) AS age,
           last(reputation ORDER BY updated_at, update_id)
               FILTER (reputation IS NOT NULL) AS reputation,
           last(verified ORDER BY updated_at, update_id) FILTER (verified IS NOT NULL) AS verified
    FROM person_updates WHERE person_id IS NOT NULL GROUP BY person_id)
SELECT coalesce(u.person_id, p.person_id) AS person_id, coalesce(u.handle, p.handle) AS handle,
       coalesce(u.age, p.age) AS age, coalesce(u.reputation, p.reputation) AS reputation,
       coalesce(u.verified, p.verified) AS verified, coalesce(update_count, 0) AS update_count,
       CASE WHEN p.person_id IS NULL THEN 'inserted'
            WHEN u.person_id IS NULL THEN 'kept' ELSE 'updated' END AS outcome
FROM persons p FULL JOIN latest u ON u.person_id = p.person_id
"""


def edge_changes_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge CDC inserts, updates and deletes into the stored edges and publish a new version.

    Each version retains the latest change per edge, including tombstones, so runs on the same
    ``out_dir`` produce the same edges regardless of how the feed is batched.
    """
    ctx = JobContext(spark, data_dir, out_dir)
    knows, changes = ctx.tables("knows", "knows_changes")
    store = VersionedBundleStore(spark, f"{ctx.out_dir}/knows")
    if store.is_empty():
        store.publish(
            {"knows": knows.select(*TIE_COLUMNS), "deciding": changes.limit(0)}
        )
    previous = store.latest()
    latest_changes = materialize(
        TIE_CHANGES.deciding(previous.table("deciding").unionByName(changes))
    )
    merged = TIE_CHANGES.apply(previous.table("knows"), latest_changes)
    return store.publish({"knows": merged, "deciding": latest_changes}).table("knows")


EDGE_CHANGES_MERGE_SQL = f"WITH {CURRENT_TIES_SQL} SELECT * FROM current_ties"


def csr_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the stored adjacency from both change feeds and map old vertex ids to new ones."""
    ctx = JobContext(spark, data_dir, out_dir)
    social = ctx.social()
    store = AdjacencyStore(spark, ctx.out_dir)

    def ensure_initial_version() -> None:
        if not store.holds():
            store.save(build_adjacency(social))

    _, rebuilt = run_concurrently(
        spark,
        ensure_initial_version,
        lambda: build_adjacency(_apply_change_feeds(ctx, social)),
    )
    refreshed = store.refresh(rebuilt)
    return (
        refreshed.offsets()
        .join(refreshed.id_map().drop("vid"), "vkey")
        .selectExpr(
            "vkey AS person_id",
            "vid",
            "old_vid",
            "row_end - row_start AS out_degree",
            "row_start",
        )
    )


_EVERYONE_SQL = f"""{SOCIAL_SQL}, {CURRENT_TIES_SQL},
everyone AS (
    SELECT person_id FROM persons
    UNION SELECT person_id FROM person_updates WHERE person_id IS NOT NULL)"""

CSR_REFRESH_SQL = f"""{_EVERYONE_SQL},
counted AS (
    SELECT person_id, count(edge_id) AS out_degree
    FROM everyone
    LEFT JOIN (SELECT * FROM current_ties WHERE to_id IN (SELECT person_id FROM everyone))
           ON from_id = person_id
    GROUP BY person_id)
SELECT person_id, row_number() OVER (ORDER BY person_id) - 1 AS vid, people.vid AS old_vid,
       out_degree,
       CAST(sum(out_degree) OVER (ORDER BY person_id) - out_degree AS BIGINT) AS row_start
FROM counted LEFT JOIN people USING (person_id)
"""


def adjacency_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report edges that differ between the stored weighted adjacency and the current tables."""
    ctx = JobContext(spark, data_dir, out_dir)
    social = ctx.social(weight="strength")
    store = AdjacencyStore(spark, ctx.out_dir)
    if not store.holds():
        store.save(build_adjacency(social))
    return find_drift(store.load(), _apply_change_feeds(ctx, social), "edge_id")


ADJACENCY_DRIFT_SQL = f"""{_EVERYONE_SQL},
valid AS (FROM current_ties WHERE from_id IN (FROM everyone) AND to_id IN (FROM everyone))
SELECT edge_id,
       CASE WHEN s.edge_id IS NULL THEN 'added' WHEN c.edge_id IS NULL THEN 'removed'
            WHEN s.from_id <> c.from_id OR s.to_id <> c.to_id THEN 'moved'
            WHEN s.strength IS DISTINCT FROM c.strength THEN 'reweighted' END AS difference,
       pos AS stored_pos, s.strength AS stored_weight, c.strength AS current_weight
FROM slots s FULL JOIN valid c USING (edge_id)
WHERE difference IS NOT NULL
"""


def _apply_change_feeds(ctx: JobContext, social: PropertyGraph) -> PropertyGraph:
    """Return the social graph with new person keys added and edge changes applied."""
    persons, knows, updates, changes = ctx.tables(
        "persons", "knows", "person_updates", "knows_changes"
    )
    keys = (
        persons.select("person_id")
        .union(updates.select("person_id"))
        .dropna()
        .distinct()
    )
    return _replace_tables(social, materialize(keys), TIE_CHANGES.apply(knows, changes))


def _replace_tables(
    social: PropertyGraph, persons: DataFrame, knows: DataFrame
) -> PropertyGraph:
    """Return a copy of the social graph backed by the given vertex and edge DataFrames."""
    return PropertyGraph(
        social.name,
        [replace(social.vertex_tables[0], rows=persons)],
        [replace(social.edge_tables[0], rows=knows)],
    )
