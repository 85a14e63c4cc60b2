"""Monitor activity in an edge stream: hourly counts, reciprocal edges and heavy hitters."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from edgeloom.functions.names import quoted
from edgeloom.functions.values import epoch_micros
from edgeloom.plans.combine import aggregate, union_all
from edgeloom.plans.scratch import materialize, materialize_with_metrics
from edgeloom.plans.tiles import salted_join
from edgeloom.streaming.consumer import BatchOutput, StreamConsumer

_HOUR = timedelta(hours=1)
_SIDES = ("src", "dst")


class HourlyCounts(StreamConsumer):
    """Maintains ``hours``: exact distinct counts per ``hour_start`` (from ``time``) and ``group``.

    ``distinct`` maps each output column to the input column whose non-null values it counts. Values
    are deduplicated per hour in Spark's state store, so a late row updates the hour it belongs to
    and duplicates have no effect.

    By default, rows are counted no matter how late they arrive. If ``max_delay`` is set, a watermark
    evicts the state of older hours, and rows delayed by more than that may be dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        distinct: Mapping[str, str],
        max_delay: timedelta | None = None,
    ):
        super().__init__(spark, root)
        self.distinct = distinct
        self.max_delay = max_delay

    def prepare(self, stream: DataFrame) -> DataFrame:
        values_sql = ", ".join(
            f"string({quoted(column)})" for column in self.distinct.values()
        )
        hour_expr = (
            "CAST(date(time) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(time))"
        )
        hourly_values = stream.selectExpr(
            f"{hour_expr} AS hour_start",
            "group",
            f"posexplode(array({values_sql})) AS (counter, value)",
        ).filter("value IS NOT NULL AND hour_start IS NOT NULL")
        if self.max_delay is not None:
            event_time_expr = (
                f"timestamp_micros({epoch_micros('hour_start')}) AS instant"
            )
            delay = f"{(self.max_delay + _HOUR).total_seconds()} seconds"
            hourly_values = hourly_values.selectExpr(
                "*", event_time_expr
            ).withWatermark("instant", delay)
        return hourly_values.dropDuplicates()

    def process(self, batch: DataFrame) -> BatchOutput:
        count_exprs = {
            name: f"count_if(counter = {i})" for i, name in enumerate(self.distinct)
        }
        return BatchOutput(
            {"hours": aggregate(batch, ["hour_start", "group"], **count_exprs)}
        )

    def fold(self, name: str, df: DataFrame) -> DataFrame:
        sum_exprs = {
            count_col: f"sum({quoted(count_col)})" for count_col in self.distinct
        }
        return aggregate(df, ["hour_start", "group"], **sum_exprs)


class MutualEdges(StreamConsumer):
    """Appends to ``pairs`` every pair of reciprocal edges that occur at most ``within`` apart.

    Edges have ``id``, ``src``, ``dst`` and ``time``, and may arrive late or more than once. A pair
    has ``first_id``, ``reply_id``, the first edge's ``src`` and ``dst``, and ``delay_micros``. It
    is emitted by the batch that completes it.

    Previous edges are stored in a table, from which each batch reads only the nearby time range.
    The join key is the endpoints plus a time bucket sized by ``within``, so an edge is compared
    only with edges close to it in time.
    """

    def __init__(self, spark: SparkSession, root: str, within: timedelta):
        super().__init__(spark, root)
        self.span = within // timedelta(microseconds=1)

    def initial(self, empty_batch: DataFrame) -> BatchOutput:
        return BatchOutput({"edges": _select_timestamped_edges(empty_batch)})

    def process(self, batch: DataFrame) -> BatchOutput:
        batch_edges, bounds = materialize_with_metrics(
            _select_timestamped_edges(batch),
            start="coalesce(min(micros), 0)",
            end="coalesce(max(micros), 0)",
        )
        time_filter = f"micros BETWEEN {bounds['start'] - self.span} AND {bounds['end'] + self.span}"
        stored_edges = (
            self.table("edges").filter(time_filter).selectExpr("*", "true AS stored")
        )
        edges = materialize(
            aggregate(
                union_all([batch_edges, stored_edges]),
                batch_edges.columns,
                new="count(stored) = 0",
            )
        )
        return BatchOutput(
            {"edges": edges.filter("new").drop("new"), "pairs": self._pairs(edges)}
        )

    def _pairs(self, edges: DataFrame) -> DataFrame:
        time_bucket = f"micros DIV {self.span + 1}"
        join_keys = f"array((src, dst, {time_bucket} AS period), (src, dst, {time_bucket} + 1 AS period))"
        first_edges = edges.selectExpr("*", f"explode({join_keys}) AS slot")
        reply_edges = edges.selectExpr(
            f"(dst AS src, src AS dst, {time_bucket} AS period) AS slot",
            "(id, micros, new) AS reply",
        )
        match_count_expr = "double(count(id)) * count(reply)"
        match_counts, metrics = materialize_with_metrics(
            aggregate(
                union_all([first_edges, reply_edges]), "slot", matches=match_count_expr
            ).filter("matches > 0"),
            matches="coalesce(sum(matches), 0)",
        )
        return (
            salted_join(
                first_edges, reply_edges, "slot", match_counts, metrics["matches"]
            )
            .filter("(new OR reply.new) AND (micros, id) < (reply.micros, reply.id)")
            .selectExpr("id", "reply.id", "src", "dst", "reply.micros - micros")
            .toDF("first_id", "reply_id", "src", "dst", "delay_micros")
            .filter(f"delay_micros <= {self.span}")
        )


class HeavyHitterTracker(StreamConsumer):
    """Counts the frequent ``src`` and ``dst`` values of a stream in a compact ``summary`` table.

    Uses lossy counting (Manku and Motwani, 2002). After ``N`` rows, a value is undercounted by at
    most ``error * N``, and is pruned once its true count cannot exceed that bound. The summary has
    on the order of ``log(N) / error`` rows, regardless of how the stream is batched.
    """

    def __init__(self, spark: SparkSession, root: str, error: float):
        super().__init__(spark, root)
        self.error = error

    def hubs(self, min_support: float) -> DataFrame:
        """Return ``side``, ``id`` and ``edges`` for every value that reaches ``min_support``.

        Support is a value's fraction of the rows on its side. Values with support below
        ``min_support - error`` are never returned.
        """
        heavy_hitters = self.table("summary").filter(
            f"edges + missed >= {_share_of(self._seen(), min_support)}"
        )
        return heavy_hitters.select("side", "id", "edges")

    def initial(self, empty_batch: DataFrame) -> BatchOutput:
        summary = _count_endpoints(empty_batch).selectExpr("*", "0L AS missed")
        return BatchOutput({"summary": summary}, dict.fromkeys(_SIDES, 0))

    def process(self, batch: DataFrame) -> BatchOutput:
        sum_exprs = {
            side: f"coalesce(sum(IF(side = '{side}', edges, 0)), 0)" for side in _SIDES
        }
        counts, batch_totals = materialize_with_metrics(
            _count_endpoints(batch), **sum_exprs
        )
        previous_totals = self._seen()
        updated_totals = {
            side: previous_totals[side] + batch_totals[side] for side in _SIDES
        }
        merged = aggregate(
            union_all([self.table("summary"), counts]),
            ["side", "id"],
            edges="sum(edges)",
            missed=f"coalesce(max(missed), {_share_of(previous_totals, self.error)})",
        )
        summary = merged.filter(
            f"edges + missed > {_share_of(updated_totals, self.error)}"
        )
        return BatchOutput({"summary": summary}, updated_totals, whole=True)

    def _seen(self) -> dict[str, int]:
        return {side: self.total(side) for side in _SIDES}


def _count_endpoints(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr("stack(2, 'src', src, 'dst', dst) AS (side, id)")
    return aggregate(
        endpoints.filter("id IS NOT NULL"), ["side", "id"], edges="count(*)"
    )


def _share_of(row_counts: Mapping[str, int], fraction: float) -> str:
    """Return a SQL expression for a fraction of the row count of each ``side``, rounded down."""
    return f"IF(side = 'src', {int(row_counts['src'] * fraction)}L, {int(row_counts['dst'] * fraction)}L)"


def _select_timestamped_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.filter("src <> dst AND time IS NOT NULL")
    return valid_edges.selectExpr(
        "id", "src", "dst", f"{epoch_micros('time')} AS micros"
    )
