"""Base class for stream consumers with exactly-once micro-batch processing.

Each batch's output is committed atomically as one bundle that records the batch ID. After a crash,
Spark replays the last batch: it is skipped if its bundle was committed, and otherwise none of its
output was visible to readers.

Processing cost scales with batch size, since a bundle holds only the rows that its batch added.
Tiered compaction rewrites each row a logarithmic number of times and never rewrites the initial
tables. Tables used for key lookups are hash-bucketed, so a batch reads only the buckets it needs.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from itertools import takewhile
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from edgeloom import files
from edgeloom.errors import DataNotFoundError
from edgeloom.functions.names import quoted
from edgeloom.plans.combine import fits_broadcast
from edgeloom.plans.scratch import materialize, materialize_with_metrics, scratch_scope
from edgeloom.sinks.bundles import Bundle, VersionedBundleStore

ROWS_PER_BUCKET = 100_000

_BEFORE_FIRST_BATCH = -1
_BUCKET = "key_bucket"
_MAX_BUCKETS = 2**18


class BatchOutput(NamedTuple):
    """Rows to append to each table, and the running totals to commit with them.

    If ``whole`` is true, the rows are a full snapshot that supersedes all earlier commits.
    """

    tables: dict[str, DataFrame]
    totals: dict[str, int] | None = None
    whole: bool = False


class StreamConsumer(ABC):
    """Maintains tables under ``root`` from a stream. Only one query may run per ``root``."""

    #: Number of same-tier bundles compacted into one of the next tier, to limit read amplification.
    compact_every = 16

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._commits = VersionedBundleStore(spark, f"{root}/commits")

    @abstractmethod
    def process(self, batch_df: DataFrame) -> BatchOutput:
        """Compute the output of one micro-batch."""

    def initial(self, empty_batch_df: DataFrame) -> BatchOutput | None:
        """Return the table contents to commit before the first batch, if any."""
        return None

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply any streaming transformations that run before ``process``."""
        return stream_df

    def keys(self) -> Mapping[str, str]:
        """Return the key column of each table that supports lookups through ``matching``."""
        return {}

    def fold(self, name: str, rows: DataFrame) -> DataFrame:
        """Merge some or all of a table's appended rows. The default returns them unchanged."""
        return rows

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the query. The default trigger processes available data and stops."""
        checkpoint_path = f"{self.root}/checkpoint"
        if self._last_batch() >= 0 and not files.exists(self.spark, checkpoint_path):
            raise DataNotFoundError(
                f"{checkpoint_path} is gone, so new batches would look like old ones"
            )
        if self.is_new():
            with scratch_scope(self.spark):
                initial_output = self.initial(
                    self.spark.createDataFrame([], stream_df.schema).limit(0)
                )
                if initial_output:
                    self._publish(initial_output, _BEFORE_FIRST_BATCH, tier=None)
        return (
            self.prepare(stream_df)
            .writeStream.foreachBatch(self.commit)
            .outputMode("update")
            .option("checkpointLocation", checkpoint_path)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process and commit a batch, unless it has already been committed."""
        if batch_id <= self._last_batch():
            # Stateful operators persist their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(self.spark):
            self._publish(self.process(batch_df), batch_id, tier=0)
            self._compact()

    def is_new(self) -> bool:
        """Return whether ``root`` has no commits yet."""
        return self._commits.is_empty()

    def table(self, name: str) -> DataFrame:
        """Return a table as of the last committed batch."""
        return self.fold(name, self.added(name))

    def added(self, name: str) -> DataFrame:
        """Return a table's stored rows without applying ``fold``."""
        return self._scan(self._live_commits(), name)

    def matching(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Materialize a table's rows whose key is in the single-column ``keys_df``.

        ``fold`` is not applied. The table is shuffled only if the keys are too many to broadcast.
        """
        key_col = self.keys()[name]
        table_df = self.added(name)
        keys_df = keys_df.toDF("key").select(
            F.col("key").cast(table_df.schema[key_col].dataType).alias(key_col)
        )
        hash_expr = f"xxhash64({quoted(key_col)})"
        bucket_expr = f"pmod(xxhash64({quoted(key_col)}), {_MAX_BUCKETS})"
        keys_df, metrics = materialize_with_metrics(
            keys_df.dropna().distinct(),
            size="count(*)",
            buckets=f"collect_set({bucket_expr})",
        )
        table_df = self._scan(self._live_commits(), name, metrics["buckets"])
        hashes_df = keys_df.selectExpr(f"{hash_expr} AS code")
        if fits_broadcast(hashes_df, metrics["size"]):
            table_df = table_df.join(
                F.broadcast(hashes_df), F.expr(hash_expr) == hashes_df.code, "semi"
            )
        return materialize(table_df.join(keys_df, key_col, "semi"))

    def initial_table(self, name: str) -> DataFrame:
        """Return a table as it was before the first batch."""
        return self._scan(self._commits.history()[:1], name)

    def total(self, name: str) -> int:
        """Return a running total as of the last committed batch."""
        return self._commits.latest().facts["totals"][name]

    def _live_commits(self) -> list[Bundle]:
        """Return the bundles that have not been superseded, newest first."""
        live_commits, before_version = [], None
        while commit := next(self._commits.newest_first(before_version), None):
            live_commits.append(commit)
            before_version = commit.facts["supersedes_from"] or commit.facts["version"]
        return live_commits

    def _scan(
        self,
        commits: Sequence[Bundle],
        name: str,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        table_commits = [commit for commit in commits if name in commit.schemas]
        paths = []
        if not table_commits:
            raise DataNotFoundError(f"no table {name} is stored")
        for commit in table_commits:
            table_path, num_buckets = f"{commit.path}/{name}", commit.facts[
                "buckets"
            ].get(name)
            if buckets is None or num_buckets is None:
                paths.append(table_path)
            else:
                bucket_paths = {
                    f"{table_path}/{_BUCKET}={bucket % num_buckets}"
                    for bucket in buckets
                }
                paths += [
                    path for path in bucket_paths if files.exists(self.spark, path)
                ]
        schema = StructType(
            [field for field in table_commits[0].schema(name) if field.name != _BUCKET]
        )
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", "true")
            .parquet(*paths)
        )

    def _compact(self) -> None:
        while True:
            live_commits = self._live_commits()
            metadata = live_commits[0].facts
            tier_commits = list(
                takewhile(
                    lambda commit: commit.facts["tier"] == metadata["tier"],
                    live_commits,
                )
            )
            if len(tier_commits) < max(self.compact_every, 2):
                return
            table_names = {name for commit in tier_commits for name in commit.schemas}
            tables = {
                name: self.fold(name, self._scan(tier_commits, name))
                for name in table_names
            }
            supersedes_from = (
                tier_commits[-1].facts["supersedes_from"]
                or tier_commits[-1].facts["version"]
            )
            compacted = BatchOutput(tables, metadata["totals"])
            self._publish(
                compacted, metadata["batch_id"], metadata["tier"] + 1, supersedes_from
            )

    def _last_batch(self) -> int:
        return (
            _BEFORE_FIRST_BATCH
            if self.is_new()
            else self._commits.latest().facts["batch_id"]
        )

    def _publish(
        self,
        output: BatchOutput,
        batch_id: int,
        tier: int | None,
        supersedes_from: int | None = None,
    ) -> None:
        """Commit ``output`` as a bundle, superseding any versions from ``supersedes_from`` onward.

        ``tier`` is None for the initial tables.
        """
        tables, bucket_counts = dict(output.tables), {}
        for name, key_col in self.keys().items():
            if (
                tier != 0
                and name in tables
                and (num_full_buckets := tables[name].count() // ROWS_PER_BUCKET)
            ):
                bucket_counts[name] = min(
                    2 ** num_full_buckets.bit_length(), _MAX_BUCKETS
                )
                bucket_expr = f"pmod(xxhash64({quoted(key_col)}), {bucket_counts[name]}) AS {_BUCKET}"
                tables[name] = (
                    tables[name].selectExpr("*", bucket_expr).repartition(_BUCKET)
                )
        self._commits.publish(
            tables,
            dict.fromkeys(bucket_counts, _BUCKET),
            batch_id=batch_id,
            totals=output.totals,
            tier=tier,
            supersedes_from=1 if output.whole else supersedes_from,
            buckets=bucket_counts,
        )
