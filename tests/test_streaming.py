"""Tests for stream consumers: crash recovery, duplicates, late data and compaction."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial
from shutil import copytree

import pytest
from pyspark.errors import StreamingQueryException

from edgeloom.errors import DataNotFoundError, TargetExistsError
from edgeloom.graph import VertexTable
from edgeloom.operators.upkeep import ChangeFeed
from edgeloom.sources.frames import create_small_df
from edgeloom.streaming import consumer
from edgeloom.streaming.activity import HourlyCounts, HeavyHitterTracker, MutualEdges
from edgeloom.streaming.ingest import EdgeIngest, VertexRegistry
from edgeloom.streaming.replay import replay
from edgeloom.streaming.structure import IncrementalDegrees
from tests import tiny
from tests.support import collect_ordered_column, plan_of, recorded_writes, rows_of

EDGE_SCHEMA = "id bigint, src bigint, dst bigint, time timestamp_ntz"
OBSERVATION_SCHEMA = "time timestamp_ntz, group string, id int"


def at(hours: float) -> datetime:
    return datetime(2024, 3, 9, 12) + timedelta(hours=hours)


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to a source directory, run a consumer on it, and return the terminated query."""

    def run_consumer(consumer, schema: str, rows: list[tuple]):
        source_dir = str(tmp_path / "inbox")
        create_small_df(spark, rows, schema).write.mode("append").parquet(source_dir)
        query = consumer.start(spark.readStream.schema(schema).parquet(source_dir))
        query.awaitTermination()
        return query

    return run_consumer


@pytest.mark.parametrize("published", [False, True])
def test_failed_batch_is_counted_exactly_once(spark, tmp_path, deliver, published):
    class FailingHourlyCounts(HourlyCounts):
        def commit(self, batch, batch_id):
            if published:
                super().commit(batch, batch_id)
            raise RuntimeError("stopped on purpose")

    failing_consumer = FailingHourlyCounts(spark, str(tmp_path), {"ids": "id"})
    restarted_consumer = HourlyCounts(spark, str(tmp_path), {"ids": "id"})
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        deliver(
            failing_consumer, OBSERVATION_SCHEMA, [(at(0.1), "a", 1), (at(0.2), "a", 2)]
        )
    deliver(
        restarted_consumer, OBSERVATION_SCHEMA, [(at(0.2), "a", 2), (at(0.3), "a", 3)]
    )
    assert rows_of(restarted_consumer.table("hours")) == [(at(0), "a", 3)]


def test_registry_assigns_stable_ids_in_batch_order(spark, tmp_path, deliver):
    for keys in ([90, None, 90], [10], [5, 90, 70]):
        registry = VertexRegistry(
            str(tmp_path), tiny.social(spark).vertex_tables[0], "key"
        )
        registry.compact_every = 2
        deliver(registry, "key bigint", [(key,) for key in keys])
    assert rows_of(registry.table("ids")) == list(
        enumerate([10, 20, 30, 40, 50, 90, 5, 70])
    )
    assert registry.initial_table("ids").count() == 5


def test_compaction_rewrites_rows_once_per_tier_and_skips_vertices(
    spark, tmp_path, deliver
):
    ingest = EdgeIngest(str(tmp_path), tiny.social(spark).vertex_tables[0], "s", "d")
    ingest.compact_every = 3
    deliver(ingest, tiny.KNOWS_SCHEMA, [(0, 10, 20, 1.0)])
    for batch_id in range(1, 13):
        ingest.commit(
            create_small_df(spark, [(batch_id, 10, 20, 1.0)], tiny.KNOWS_SCHEMA),
            batch_id,
        )
    copy_counts_df = (
        spark.read.parquet(f"{tmp_path}/commits/*/edges").groupBy("k").count()
    )
    assert collect_ordered_column(copy_counts_df, "k", "count") == [3] * 9 + [2] * 3 + [
        1
    ]
    assert collect_ordered_column(ingest.table("edges"), "k", "k") == list(range(13))
    assert len(list(tmp_path.glob("commits/*/vertices"))) == 1


def test_lookup_prunes_buckets_by_batch_keys(spark, tmp_path, deliver, monkeypatch):
    monkeypatch.setattr(consumer, "ROWS_PER_BUCKET", 100)
    registry = VertexRegistry(
        str(tmp_path), VertexTable("many", spark.range(3000), "id"), "key"
    )
    with recorded_writes() as writes:
        deliver(registry, "key int", [(5,), (2999,), (3007,)])
    (lookup_df,) = [
        df for df, _ in writes if any("/commits/" in path for path in df.inputFiles())
    ]
    assert sum("/commits/" in path for path in lookup_df.inputFiles()) <= 3
    assert len(list(tmp_path.glob("commits/*/ids/key_bucket=*"))) == 32
    assert "hashpartitioning" not in plan_of(lookup_df)
    assert rows_of(registry.table("ids")) == [
        *zip(range(3000), range(3000)),
        (3000, 3007),
    ]


def test_rejects_second_replay_into_same_consumer(spark, tmp_path):
    edges = tiny.social(spark).keyed().edges
    create_tracker = partial(HeavyHitterTracker, spark, str(tmp_path), 0.1)
    assert replay(edges, create_tracker, deliveries=1).total("src") == 6
    with pytest.raises(TargetExistsError):
        replay(edges, create_tracker)


def test_consumer_requires_checkpoint_to_resume(spark, tmp_path, deliver):
    deliver(
        HeavyHitterTracker(spark, f"{tmp_path}/first", 0.1),
        EDGE_SCHEMA,
        [(1, 2, 3, at(0))],
    )
    copytree(tmp_path / "first" / "commits", tmp_path / "second" / "commits")
    with pytest.raises(DataNotFoundError, match="checkpoint"):
        deliver(
            HeavyHitterTracker(spark, f"{tmp_path}/second", 0.1),
            EDGE_SCHEMA,
            [(2, 2, 3, at(0))],
        )


def test_late_change_does_not_overwrite_newer_change(spark, tmp_path, deliver):
    degrees = IncrementalDegrees(
        str(tmp_path), tiny.social(spark), ChangeFeed("k", "time", "number")
    )
    degrees.compact_every = 1
    for change, expected_out_degrees in (
        ((2, "delete", 100, at(2), None, None), [3, 1, 1, 0, 0]),
        ((1, "update", 100, at(1), 40, 10), [3, 1, 1, 0, 0]),
        ((3, "add", 100, at(2), 50, 50), [3, 1, 1, 0, 1]),
    ):
        deliver(
            degrees,
            "number int, op string, k long, time timestamp_ntz, s long, d long",
            [change],
        )
        assert (
            collect_ordered_column(degrees.table("degrees"), "id", "out_degree")
            == expected_out_degrees
        )


def test_max_delay_evicts_expired_state(spark, tmp_path, deliver):
    counts = HourlyCounts(
        spark, str(tmp_path), {"ids": "id"}, max_delay=timedelta(hours=2)
    )
    deliver(counts, OBSERVATION_SCHEMA, [(at(0.1), "a", 1), (at(2.5), "a", 1)])
    query = deliver(
        counts,
        OBSERVATION_SCHEMA,
        [(at(0.6), "a", 1), (at(0.7), "a", 2), (at(500), "a", 1)],
    )
    assert collect_ordered_column(counts.table("hours"), "hour_start", "ids") == [
        2,
        1,
        1,
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_mutual_pair_is_emitted_once_regardless_of_arrival_order(
    spark, tmp_path, deliver
):
    day = timedelta(hours=24)
    mutual_edges = MutualEdges(spark, str(tmp_path), within=day)
    reverse_edge = (50, 2, 1, at(24))
    deliver(
        mutual_edges,
        EDGE_SCHEMA,
        [reverse_edge, (51, 2, 1, at(24.01)), (52, 8, 9, at(5000))],
    )
    deliver(mutual_edges, EDGE_SCHEMA, [(7, 1, 2, at(0))] * 2)
    deliver(mutual_edges, EDGE_SCHEMA, [reverse_edge])
    assert rows_of(mutual_edges.table("pairs")) == [
        (7, 50, 1, 2, day // timedelta(microseconds=1))
    ]


def test_detects_gradually_emerging_heavy_hitter_with_small_summary(
    spark, tmp_path, deliver
):
    tracker = HeavyHitterTracker(spark, str(tmp_path), error=0.02)
    for batch_id, hub_edge_count in enumerate([1, 2, 40]):
        sources = [-1] * hub_edge_count + list(
            range(100 * batch_id + hub_edge_count, 100 * batch_id + 100)
        )
        deliver(
            tracker, "src bigint, dst bigint", [(source, None) for source in sources]
        )
    ((side, hub_id, estimated_count),) = tracker.hubs(0.1).collect()
    assert (side, hub_id, tracker.table("summary").count()) == ("src", -1, 1)
    assert 43 - 0.02 * 300 <= estimated_count <= 43
