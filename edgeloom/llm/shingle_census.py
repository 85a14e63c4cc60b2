"""Count the shingles in each document that occur nowhere else in the corpus.

This is the only step of the Jaccard join that shuffles every shingle, so shingles are packed: four
bytes each, with one row per batch and hash range. A shingle that repeats within a batch is sent
once and flagged so that it counts for no document, which keeps boilerplate from causing skew. Hash
collisions can only lower a count, which is safe for the join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from edgeloom.llm.ngrams import shingle_sets, is_run_start
from edgeloom.llm.workers import ship_package, slice_by_bytes
from edgeloom.plans.parallel import get_shuffle_partitions

# Tasks process one hash range or id partition at a time, so these bound memory at any corpus size.
_SHINGLES_PER_RANGE = 1_500_000
_SHINGLES_PER_ID_PARTITION = 3_000_000
# Pack the shingles of this much text together to avoid tiny shuffle rows.
_BYTES_PER_SHUFFLE_BATCH = 2 * 2**20

_PACKED_SCHEMA = "address int, ids binary, numbers binary"


def count_unshared_shingles(
    texts: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Count unshared shingles per document, given an integer ``id`` and a ``text`` column.

    Returns ``id`` and the count as ``private``. Documents with no unshared shingles are omitted.
    """
    spark = texts.sparkSession
    ship_package(spark)
    num_tasks = get_shuffle_partitions(spark)
    num_ranges, num_id_partitions = (
        num_tasks * max(1, ceil(total_shingles / (num_tasks * limit)))
        for limit in (_SHINGLES_PER_RANGE, _SHINGLES_PER_ID_PARTITION)
    )
    shingles_df = texts.mapInArrow(
        partial(_partition_shingles, width=width, ranges=num_ranges), _PACKED_SCHEMA
    )
    by_range = shingles_df.repartitionById(num_tasks, "address").groupBy("address")
    counts_df = by_range.applyInArrow(
        lambda parcels: _count_unshared_in_range(parcels, num_id_partitions),
        _PACKED_SCHEMA,
    )
    by_id_partition = counts_df.repartitionById(num_tasks, "address").groupBy("address")
    return by_id_partition.applyInArrow(_sum_counts_by_id, "id bigint, private bigint")


def _partition_shingles(
    batches: Iterable[pa.RecordBatch], width: int, ranges: int
) -> Iterator[pa.RecordBatch]:
    """Deduplicate shingle hashes per batch and range-partition them by their high 32 bits.

    Only the low 32 bits are emitted, with the least significant bit replaced by a duplicate flag.
    """
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _BYTES_PER_SHUFFLE_BATCH):
            shingles = shingle_sets(batch["text"][row_slice], width)
            hashes = shingles.values.to_numpy().view(np.uint64)
            order = np.argsort(hashes)
            is_first = is_run_start(hashes[order])
            emit_mask, is_duplicate = np.empty((2, len(hashes)), bool)
            emit_mask[order], is_duplicate[order] = is_first, ~np.roll(is_first, -1)
            ids = np.repeat(
                batch["id"][row_slice].to_numpy(), shingles.value_lengths().to_numpy()
            )[emit_mask]
            hashes = hashes[emit_mask]
            fingerprints = hashes.astype(np.uint32) >> 1 << 1 | is_duplicate[emit_mask]
            yield _pack((hashes >> 32) * ranges >> 32, ids, fingerprints)
        pa.default_memory_pool().release_unused()


def _count_unshared_in_range(parcels: pa.Table, num_id_partitions: int) -> pa.Table:
    ids, fingerprints = _unpack(parcels)
    order = np.argsort(fingerprints)
    fingerprints = fingerprints[order]
    is_first = is_run_start(fingerprints >> 1)
    doc_ids = ids[order[is_first & np.roll(is_first, -1) & (fingerprints & 1 == 0)]]
    doc_ids, counts = np.unique(doc_ids, return_counts=True)
    # Ids often share their low bits, so hash them before partitioning to avoid skew.
    id_hashes = doc_ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return pa.table(
        _pack(
            (id_hashes >> 32) * num_id_partitions >> 32,
            doc_ids,
            counts.astype(np.uint32),
        )
    )


def _sum_counts_by_id(parcels: pa.Table) -> pa.Table:
    counts = pa.table(list(_unpack(parcels)), ["id", "count"])
    sums = counts.group_by("id", use_threads=False).aggregate([("count", "sum")])
    return pa.table({"id": sums["id"], "private": sums["count_sum"].cast(pa.int64())})


def _pack(
    partitions: np.ndarray, ids: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Build one row per partition with its 32-bit values and compressed, delta-encoded ids."""
    downcast = partitions.astype(np.min_scalar_type(partitions.max(initial=0)))
    order = np.argsort(downcast, kind="stable")
    partitions, ids, values = downcast[order], ids[order], values[order]
    starts = np.flatnonzero(is_run_start(partitions))
    runs = [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(order)])]
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.record_batch(
        {
            "address": partitions[starts].astype(np.int32),
            "ids": pa.array(
                [compress(np.diff(ids[run], prepend=0)) for run in runs], pa.binary()
            ),
            "numbers": pa.array([values[run].tobytes() for run in runs], pa.binary()),
        }
    )


def _unpack(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    deltas = map(zstandard.ZstdDecompressor().decompress, parcels["ids"].to_pylist())
    ids = np.concatenate(
        [np.frombuffer(packed, np.int64).cumsum() for packed in deltas]
    )
    return ids, np.frombuffer(b"".join(parcels["numbers"].to_pylist()), np.uint32)
