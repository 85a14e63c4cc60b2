"""Backfill a stream consumer's tables by replaying a stored table as a stream."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

from edgeloom import files
from edgeloom.errors import TargetExistsError
from edgeloom.functions.names import make_unique_name
from edgeloom.plans.scratch import new_scratch_path
from edgeloom.streaming.consumer import StreamConsumer

SomeConsumer = TypeVar("SomeConsumer", bound=StreamConsumer)

DEFAULT_DELIVERIES = 3


def replay(
    df: DataFrame,
    consumer_factory: Callable[[], SomeConsumer],
    deliveries: int = DEFAULT_DELIVERIES,
) -> SomeConsumer:
    """Replay ``df`` through a file source in ``deliveries`` batches, with a new consumer for each.

    As in a scheduled streaming job, every run resumes from the stored checkpoint alone. Rows are
    distributed round-robin, so duplicates and late rows land in different batches.
    """
    if not consumer_factory().is_new():
        raise TargetExistsError(
            f"{consumer_factory().root} holds rows that a replay would repeat"
        )
    spark = df.sparkSession
    replay_dir = new_scratch_path(spark, "replay")
    partition_col = make_unique_name("delivery", df.columns)
    batched_df = df.selectExpr(
        "*", f"monotonically_increasing_id() % {deliveries} AS {partition_col}"
    )
    batched_df.write.partitionBy(partition_col).parquet(f"{replay_dir}/waiting")
    files.make_folder(spark, f"{replay_dir}/inbox")
    stream_reader = spark.readStream.schema(df.schema).option(
        "recursiveFileLookup", "true"
    )
    for batch_index in range(deliveries):
        staging_path = f"{replay_dir}/waiting/{partition_col}={batch_index}"
        inbox_path = f"{replay_dir}/inbox/{batch_index}"
        if files.exists(spark, staging_path):
            files.move(spark, staging_path, inbox_path)
        else:
            df.limit(0).write.parquet(inbox_path)
        consumer_factory().start(
            stream_reader.parquet(f"{replay_dir}/inbox")
        ).awaitTermination()
    return consumer_factory()
