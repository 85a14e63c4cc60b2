"""Query plans distribute work across tasks when the data is heavily skewed to one key."""

from __future__ import annotations

from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from edgeloom.jobs import statements
from edgeloom.operators.adjacency import build_csr
from edgeloom.plans.combine import (
    aggregate,
    fits_broadcast,
    left_join_spreading_nulls,
    prepare_for_skew_join,
)
from edgeloom.plans.numbering import (
    expand_ranges,
    number_rows,
    rank_within_groups,
    add_running_totals,
)
from edgeloom.plans.parallel import map_concurrently
from edgeloom.plans.routing import MessageRouter
from edgeloom.plans.scratch import (
    LoopState,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from edgeloom.plans.tiles import salted_join
from tests.support import collect_ordered_column, plan_of, rows_of, settings


@pytest.fixture
def hub_edges(spark):
    """Return skewed edges, 90% of which have vertex 7 as their source."""
    df = spark.range(40_000, numPartitions=16)
    return df.selectExpr("IF(id % 10 = 0, id % 1000, 7) AS src", "id % 997 AS dst")


def largest_partition_fraction(df, partition_col) -> float:
    sizes = [row["count"] for row in df.groupBy(partition_col).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("as_on_a_cluster")
class TestWithAHub:
    def test_csr_sort_is_distributed(self, spark, hub_edges):
        edges = build_csr(spark, hub_edges, "src", "dst", spark.range(1000), "id").edges
        assert rows_of(edges) == [
            (pos, *edge) for pos, edge in enumerate(rows_of(hub_edges))
        ]
        assert largest_partition_fraction(edges, F.input_file_name()) < 0.25

    def test_numbering_duplicate_rows_is_distributed(self, hub_edges):
        numbered = number_rows(hub_edges.select("src"), ["src"], "n")
        assert collect_ordered_column(numbered.rows, "n", "n") == list(
            range(numbered.size)
        )
        assert largest_partition_fraction(numbered.rows, F.input_file_name()) < 0.25

    def test_ranks_restart_in_each_group(self, hub_edges):
        window_rank = F.expr("row_number() OVER (PARTITION BY src ORDER BY dst) - 1")
        ranked_df = rank_within_groups(hub_edges, "src", ["dst"], "rank")
        assert rows_of(ranked_df, "src", "dst", "rank") == rows_of(
            hub_edges.select("*", window_rank)
        )

    def test_running_totals_accumulate_across_blocks(self, hub_edges):
        totals_df = add_running_totals(
            number_rows(hub_edges, ["src", "dst"], "n"), "n", {"sum": "dst"}
        )
        expected = accumulate(dst for _, dst in rows_of(hub_edges))
        assert collect_ordered_column(totals_df, "n", "sum") == list(expected)

    def test_router_distributes_edges_and_shuffles_only_values(self, spark, hub_edges):
        values_df = materialize(spark.range(1000).selectExpr("id", "-id AS value"))
        with MessageRouter(hub_edges) as router:
            messages_df = router.send(values_df)
            plan_above_cache, _, _ = plan_of(messages_df).partition("InMemoryRelation")
            assert (
                "SortMergeJoin" in plan_above_cache
                and "Exchange" not in plan_above_cache
            )
            assert rows_of(messages_df) == [
                (src, dst, -src) for src, dst in rows_of(hub_edges)
            ]
            assert largest_partition_fraction(messages_df, F.spark_partition_id()) < 0.6

    def test_join_with_aggregate_uses_aqe_skew_join(self, spark, hub_edges):
        low_thresholds = {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
        with settings(spark, low_thresholds):
            joined_df = hub_edges.join(
                prepare_for_skew_join(aggregate(hub_edges, "src", n="count(*)")), "src"
            )
            assert len(joined_df.collect()) == 40_000
            assert "skew=true" in plan_of(joined_df)

    def test_null_join_keys_are_distributed(self, spark, hub_edges):
        keys_df = hub_edges.selectExpr("nullif(src, 7) AS id")
        joined_df = left_join_spreading_nulls(
            keys_df,
            materialize(spark.range(1000).selectExpr("id", "-id AS value")),
            "id",
        )
        assert rows_of(joined_df) == [
            (key, key and -key) for (key,) in rows_of(keys_df)
        ]
        assert largest_partition_fraction(joined_df, F.spark_partition_id()) < 0.4

    def test_salted_join_distributes_hot_key(self, spark):
        left_df, right_df = (
            spark.range(3000).selectExpr("7 AS key", f"id AS {name}") for name in "ab"
        )
        match_counts_df = spark.range(1).selectExpr("7 AS key", "9e6 AS matches")
        joined_df = salted_join(left_df, right_df, "key", match_counts_df, 9e6)
        assert joined_df.selectExpr("count(*)", "count_if(a = b)").first() == (
            9_000_000,
            3000,
        )
        assert largest_partition_fraction(joined_df, F.spark_partition_id()) < 0.5

    def test_large_range_expansion_is_distributed(self, spark):
        expanded_df = expand_ranges(
            spark.range(2).selectExpr("id * 1000001 AS length"), "length", "i"
        )
        assert expanded_df.selectExpr("count(DISTINCT i)", "max(i)").first() == (
            1_000_001,
            1_000_000,
        )
        assert largest_partition_fraction(expanded_df, F.spark_partition_id()) < 0.5


def test_broadcast_requires_small_bounded_size(spark):
    assert fits_broadcast(spark.range(1), 1000)
    assert not fits_broadcast(spark.range(1), 10**9)
    assert not fits_broadcast(spark.range(1).selectExpr("string(id)"), 1)


def test_parameterized_query_pushes_down_filters_and_prunes_columns(spark, sample):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of(statements.graph_sql_params(spark, sample))
    assert "EqualTo(channel,friend's pick)" in plan
    assert "strength" not in plan and "bio" not in plan


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_tables(spark):
    def list_table_dirs() -> set[Path]:
        checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
        return {file.parent for file in checkpoint_dir.rglob("part-*")}

    existing_df = materialize(spark.range(3))
    dirs_before = list_table_dirs()
    with scratch_scope(spark):
        map_concurrently(spark, materialize, [existing_df, existing_df])
        state = LoopState(existing_df)
        row_counts = [
            state.advance(state.rows.union(existing_df), n="count(*)")["n"]
            for _ in range(3)
        ]
        assert (row_counts, len(list_table_dirs() - dirs_before)) == ([6, 9, 12], 3)
    assert (existing_df.count(), list_table_dirs()) == (3, dirs_before)


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=sc))
