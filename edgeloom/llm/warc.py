"""Read and write dictionary-compressed WARC archives of web pages.

Spark deduplicates payloads and resolves the references to them; each task trains the compression
dictionaries for its own files. Writes use Spark's commit protocol, so they work on any supported
file system and task retries leave no duplicate output.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from typing import Any
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom import files
from edgeloom.llm.columns import column
from edgeloom.llm.sieve import prefilter_by_key
from edgeloom.llm.warc_format import (
    format_record,
    pack_archive,
    build_skippable_header,
    unpack_archive,
)
from edgeloom.llm.workers import (
    BYTES_PER_SLICE,
    batch_by_size,
    ship_package,
    slice_by_bytes,
)
from edgeloom.plans.combine import aggregate, prepare_for_skew_join, union_all
from edgeloom.plans.parallel import map_concurrently
from edgeloom.plans.scratch import materialize, materialize_and_clean_up, scratch_scope

_SUFFIX = ".warc.zst"
_PAGE_ID_FIELD = "X-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# Maps each output column to the WARC header field it is read from.
_FIELD_COLUMNS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "page_id": _PAGE_ID_FIELD,
    "url": "WARC-Target-URI",
    "original_record_id": "WARC-Refers-To",
}


@dataclass(frozen=True)
class WarcWriter:
    """Writes one record per page, in files of about ``archive_bytes`` before compression.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest
    id becomes a response record and the rest become revisit records. Null HTML is written as an
    empty payload, and a null or empty URL as ``about:blank``. A page with a null id is always a
    response. Duplicate input rows produce duplicate records.
    """

    min_revisit_bytes: int = 100
    archive_bytes: int = 32 * 2**20
    level: int = 3
    id_column: str = "page_id"
    url_column: str = "url"
    html_column: str = "html"

    def write(
        self, pages: DataFrame, folder: str, captured_at: datetime | None = None
    ) -> None:
        """Write the archives to a new folder. ``captured_at`` defaults to the current time."""
        spark = pages.sparkSession
        ship_package(spark)
        date = (
            (captured_at or datetime.now()).astimezone(timezone.utc).strftime("%FT%TZ")
        )
        with scratch_scope(spark):
            records_df = self._with_originals(pages)
            archives_df = records_df.mapInArrow(
                partial(self._archives, date=date), "content binary"
            )
            lines_df = archives_df.select(F.col("content").cast("string"))
            lines_df.write.options(maxRecordsPerFile=1, compression="none").text(folder)

        def rename(name: str) -> None:
            files.move(
                spark,
                f"{folder}/{name}",
                f"{folder}/{name.removesuffix('.txt')}{_SUFFIX}",
            )

        map_concurrently(
            spark,
            rename,
            [n for n in files.list_names(spark, folder) if n.endswith(".txt")],
        )

    def _with_originals(self, pages: DataFrame) -> DataFrame:
        """Add an ``original`` column that links each revisit to the page it duplicates.

        Only Bloom filter candidates have their payloads shuffled. The join key is the whole page
        struct, so a frequent digest cannot skew that shuffle.
        """
        html = F.coalesce(column(self.html_column).cast("string"), F.lit(""))
        url = F.coalesce(
            F.nullif(column(self.url_column), F.lit("")), F.lit("about:blank")
        )
        normalized_df = pages.select(
            column(self.id_column).cast("bigint").alias("id"),
            F.make_valid_utf8(url).alias("url"),
            html.cast("binary").alias("payload"),
        )
        page_expr = "struct(id, url, sha2(payload, 256) AS digest) AS page"
        eligible_df = normalized_df.filter(
            f"id IS NOT NULL AND length(payload) >= {self.min_revisit_bytes}"
        )
        digests_df = materialize(eligible_df.selectExpr(page_expr)).select(
            "page", "page.digest"
        )
        originals_df = aggregate(
            digests_df, "digest", original="min(page)", copies="count(*)"
        )
        revisits_df = materialize(
            digests_df.join(
                prepare_for_skew_join(originals_df.filter("copies > 1")), "digest"
            )
            .filter("page <> original")
            .select("page", "original")
            .distinct()
        )
        prefiltered = prefilter_by_key(
            normalized_df, revisits_df.select("page.id"), "id"
        )
        candidates_df, unmatched_df = (
            df.selectExpr(page_expr, "payload") for df in prefiltered
        )
        return union_all(
            [candidates_df.join(revisits_df, "page", "left"), unmatched_df]
        )

    def _archives(
        self, batches: Iterable[pa.RecordBatch], date: str
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            r
            for b in batches
            for row_slice in slice_by_bytes(b["payload"])
            for r in b[row_slice].to_pylist()
        )
        records = (_format_page(**row, date=date) for row in rows)
        for group in batch_by_size(records, len, self.archive_bytes):
            # Spark's text writer appends a newline to each row; a skippable frame absorbs it.
            content = pack_archive(group, self.level) + build_skippable_header(1)
            yield pa.record_batch({"content": [content]})


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per record, with its main headers, HTTP ``payload``, ``file`` and ``offset``."""
    ship_package(spark)
    archives_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{_SUFFIX}")
        .load(folder)
    )
    fields = ", ".join(f"{name} string" for name in _FIELD_COLUMNS)
    schema = f"{fields}, payload binary, file string, offset bigint, length bigint"
    records_df = archives_df.select("path", "content").mapInArrow(_read_records, schema)
    return records_df.withColumn("page_id", F.col("page_id").cast("bigint"))


def index_payloads(records: DataFrame) -> DataFrame:
    """Replace each payload with ``payload_bytes`` and ``payload_digest``, computed from its content.

    Revisit records inherit both from the response they reference, and ``refers_to`` holds that
    response's page id. All three are null if the response is missing.
    """
    payload_exprs = (
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    )

    def resolve_revisits() -> DataFrame:
        index_df = materialize(records.selectExpr("*", *payload_exprs).drop("payload"))
        responses_df = index_df.filter("record_type <> 'revisit'")
        originals_df = responses_df.selectExpr(
            "record_id AS original_record_id",
            "page_id AS refers_to",
            "payload_bytes",
            "payload_digest",
        )
        revisits_df = index_df.filter("record_type = 'revisit'").drop(
            "payload_bytes", "payload_digest"
        )
        revisits_df = revisits_df.join(
            prepare_for_skew_join(originals_df.distinct()), "original_record_id", "left"
        )
        return responses_df.unionByName(revisits_df, allowMissingColumns=True)

    return materialize_and_clean_up(records.sparkSession, resolve_revisits)


def _format_page(
    page: dict[str, Any], payload: bytes, original: dict[str, Any] | None, date: str
) -> bytes:
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        _PAGE_ID_FIELD: page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return format_record(fields, _HTTP_HEADER % len(payload) + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, date),
        "WARC-Refers-To-Target-URI": _encode_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return format_record(fields | revisit_fields, _HTTP_HEADER % len(payload))


def _record_id(page: dict[str, Any], date: str) -> str:
    name = f"{page['url']} {page['id']} {page['digest']} {date}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _encode_uri(page: dict[str, Any]) -> str:
    """Percent-encode the URL as printable ASCII to prevent header injection through line breaks."""
    return quote(page["url"], safe=string.punctuation)


def _read_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for archive in (row for batch in batches for row in batch.to_pylist()):
        records = unpack_archive(archive["content"])
        for group in batch_by_size(
            records, lambda record: len(record.block), BYTES_PER_SLICE
        ):
            fields = {
                name: pa.array(
                    [record.fields.get(field) for record in group], pa.string()
                )
                for name, field in _FIELD_COLUMNS.items()
            }
            yield pa.record_batch(
                {
                    **fields,
                    "payload": [
                        record.block.partition(b"\r\n\r\n")[2] for record in group
                    ],
                    "file": [archive["path"]] * len(group),
                    "offset": [record.offset for record in group],
                    "length": [record.length for record in group],
                }
            )
