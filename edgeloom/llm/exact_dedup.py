"""Exact deduplication with stateful streaming, using only DataFrame operations.

Keyed state is stored in RocksDB and never expires. For each digest, it holds the id and locator
(file path and row index) of the first row seen, but not its text. When a later row has the same
digest, both texts are looked up by locator and compared byte by byte, so a hash collision cannot
cause data loss.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgeloom.llm.columns import column, lower_ascii
from edgeloom.llm.session import apply_corpus_defaults
from edgeloom.llm.sieve import prefilter_by_key
from edgeloom.plans.combine import aggregate, prepare_for_skew_join, union_all
from edgeloom.plans.parallel import get_shuffle_partitions, choose_task_count
from edgeloom.plans.scratch import (
    materialize,
    materialize_and_clean_up,
    new_scratch_path,
)
from edgeloom.session import defaults_within
from edgeloom.streaming.consumer import BatchOutput, StreamConsumer

# Rows sharing a digest are salted into buckets of about this size to spread checks across tasks.
_HITS_PER_SALT_BUCKET = 100

_ROW_LOCATOR_EXPR = (
    "struct(_metadata.file_path AS file, _metadata.row_index AS row) AS locator"
)

_STATE_SETTINGS = {
    # Upload a changelog per micro-batch instead of a full state snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Each of the many state stores would otherwise preallocate megabytes of unused disk space.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # The query stops once it has caught up, so keeping state stores loaded only wastes memory.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def sha256_hex(text: Column) -> Column:
    """Return the hex-encoded SHA-256 of the text. This is the default digest function."""
    return F.sha2(text, 256)


class StreamingDeduplicator(StreamConsumer):
    """Groups duplicate rows from Parquet files arriving at ``source``, with state under ``root``.

    Text comparison ignores ASCII case and treats null as an empty string.
    Files at ``source`` must be immutable because the state references their rows by position.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        root: str,
        id_column: str = "doc_id",
        text_column: str = "text",
        digest: Callable[[Column], Column] = sha256_hex,
    ):
        super().__init__(apply_corpus_defaults(spark), root)
        self._source = source
        self._id = column(id_column)
        self._digest = digest
        self._text = F.coalesce(column(text_column).cast("string"), F.lit(""))

    def catch_up(self) -> StreamingDeduplicator:
        """Resume from the checkpoint, process all new files, and stop."""
        schema = self.spark.read.parquet(self._source).schema
        # File streams need a directory or glob, so turn the last path component into a glob.
        source_glob = re.sub(r"([^/]+)/*$", r"{\1}", self._source)
        with defaults_within(self.spark, _STATE_SETTINGS):
            self.start(
                self.spark.readStream.schema(schema).parquet(source_glob)
            ).awaitTermination()
        return self

    def verdicts(self) -> DataFrame:
        """Return ``id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` per processed row.

        Each duplicate group keeps exactly one row, the one with the largest id. Null ids sort
        lowest, and ties on id are broken by the largest locator.
        """
        rows_df = self.table("rows").selectExpr("*", "struct(digest, variant) AS class")
        groups_df = aggregate(
            rows_df, "class", keeper="max(struct(id, locator))", group_size="count(*)"
        )
        return rows_df.join(prepare_for_skew_join(groups_df), "class").selectExpr(
            "id",
            "keeper.id AS keep_id",
            "group_size",
            "locator = keeper.locator AS kept",
            "digest",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Union the incoming rows, without their text, with the state for each of their digests."""
        digest = self._digest(lower_ascii(self._text)).alias("digest")
        # Both branches reuse this shuffle, so each text is read and hashed only once.
        rows_df = stream_df.select(
            self._id.alias("id"), digest, F.expr(_ROW_LOCATOR_EXPR)
        ).repartition("locator")
        # Stored state is merged ahead of new rows, so a digest's first row never changes.
        state_df = aggregate(
            rows_df, "digest", original="first(struct(id, locator))", seen="count(*)"
        )
        return union_all(
            [rows_df.coalesce(self.spark.sparkContext.defaultParallelism), state_df]
        )

    def process(self, batch_df: DataFrame) -> BatchOutput:
        """Emit each row with a ``variant``: its normalised text on a hash collision, else null."""
        path = new_scratch_path(self.spark, "batch")
        batch_df.write.parquet(path)
        staged_df = self.spark.read.schema(batch_df.schema).parquet(path)
        rows_df = staged_df.filter("seen IS NULL").select("id", "digest", "locator")
        state_df = staged_df.filter("seen > 1").select("digest", "original", "seen")
        # These rows are narrow, so they need far fewer tasks and files than the texts do.
        num_tasks = choose_task_count(self.spark, staged_df.count())
        matches_df = (
            rows_df.join(state_df, "digest")
            .filter("locator <> original.locator")
            .coalesce(num_tasks)
        )
        verified_df = rows_df.join(
            self._false_hits(materialize(matches_df)), "locator", "left"
        )
        return BatchOutput({"rows": verified_df.coalesce(num_tasks)})

    def _false_hits(self, matches_df: DataFrame) -> DataFrame:
        num_buckets_expr = f"least(ceil(seen / {_HITS_PER_SALT_BUCKET}), {get_shuffle_partitions(self.spark)})"
        matches_df = matches_df.selectExpr(
            "*", f"pmod(xxhash64(locator), {num_buckets_expr}) AS lane"
        )
        originals_df = matches_df.selectExpr(
            "digest", "lane", "original.locator", "true AS is_original"
        )
        candidates_df = matches_df.selectExpr(
            "digest", "lane", "locator", "false AS is_original"
        )
        bucket_window = Window.partitionBy("digest", "lane").orderBy(
            F.desc("is_original")
        )
        original_text = F.first("text").over(
            bucket_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        pairs_df = self._with_texts(
            originals_df.distinct().union(candidates_df)
        ).withColumn("first", original_text)
        return pairs_df.filter("text <> first").selectExpr("locator", "text AS variant")

    def _with_texts(self, locators_df: DataFrame) -> DataFrame:
        """Look up the normalised ``text`` for each locator, scanning only the referenced files."""
        file_hashes = (
            locators_df.select(F.xxhash64("locator.file")).distinct().collect()
        )
        hash_literals = (
            ", ".join(f"{file_hash}L" for (file_hash,) in file_hashes) or "NULL"
        )
        texts_df = (
            self.spark.read.parquet(self._source)
            .filter(f"xxhash64(_metadata.file_path) IN ({hash_literals})")
            .select(F.expr(_ROW_LOCATOR_EXPR), self._text.alias("text"))
        )
        missing_row_error = F.raise_error(
            F.concat(F.lit("a source file has changed: "), "locator.file")
        )
        text = F.coalesce(lower_ascii(F.col("text")), missing_row_error)
        joined_df = locators_df.join(
            prefilter_by_key(texts_df, locators_df, "locator").suspects,
            "locator",
            "left",
        )
        return joined_df.withColumn("text", text)


def drop_exact_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Deduplicate by text with ``StreamingDeduplicator``, keeping one unchanged row per group.

    An arbitrary DataFrame has no row locators, so its texts are staged in scratch files for the run.
    """
    spark = documents.sparkSession
    # The text hash distinguishes rows with duplicate or null ids.
    row_key = F.struct(
        column(id_column).alias("id"), F.xxhash64(column(text_column)).alias("hash")
    )

    def compute_keep_flags() -> DataFrame:
        staging_path = new_scratch_path(spark, "spool")
        documents.select(
            row_key.alias("key"), column(text_column).alias("text")
        ).write.parquet(staging_path)
        deduplicator = StreamingDeduplicator(
            spark, staging_path, new_scratch_path(spark, "state"), "key"
        )
        return deduplicator.catch_up().verdicts().selectExpr("id AS key", "kept")

    flags_df = materialize_and_clean_up(spark, compute_keep_flags)
    keyed_df = documents.select(row_key.alias("key"), F.struct("*").alias("row"))
    candidates_df, passthrough_df = prefilter_by_key(
        keyed_df, flags_df.filter("NOT kept"), "key"
    )
    deduped_df = candidates_df.dropDuplicates(["key"]).join(
        flags_df.filter("kept"), "key", "semi"
    )
    return passthrough_df.union(deduped_df).select("row.*")
