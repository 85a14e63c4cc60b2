"""Round-trip tests for WARC archives, using the library reader and a plain Zstandard decoder."""

from __future__ import annotations

import hashlib
import io
import struct
from datetime import datetime, timezone

import pytest
import zstandard

from edgeloom.llm.warc import WarcWriter, index_payloads, read_warc
from edgeloom.llm.warc_format import format_record, pack_archive, unpack_archive
from edgeloom.sources.frames import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words, with_clashing_columns
from tests.support import rows_of


def create_pages_df(spark, rows):
    return with_clashing_columns(
        create_small_df(spark, rows, "page_id bigint, url string, html string")
    )


def generate_site_pages(count: int) -> list[tuple]:
    template = (
        "<html><nav>" + " ".join(generate_words(0, 150)) + "</nav><p>{}</p></html>"
    )
    return [
        (n, f"https://example.com/{n}", template.format(generate_words(n + 1, 15)))
        for n in range(count)
    ]


def test_edge_case_pages_round_trip_and_large_duplicates_become_revisits(
    spark, as_on_a_cluster, tmp_path
):
    large_html = "é" * 50
    small_html = "é" * 49 + "x"
    # A payload and a URL crafted to look like WARC record headers.
    forged = (
        "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        "http://x/\r\nWARC-Type: revisit",
    )
    rows = [
        (n, f"http://example.com/é{n}", text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (-5, None, large_html),
        (20, "", small_html),
        (21, "u", small_html),
        (22, forged[1], forged[0]),
    ]
    rows += [(n, "u", large_html) for n in range(100, 400)] + [
        (100, "u", large_html),
        (-5, None, large_html),
    ]
    rows += [(None, "u", large_html)]
    WarcWriter().write(create_pages_df(spark, rows), f"{tmp_path}/out")
    index_df = index_payloads(read_warc(spark, f"{tmp_path}/out"))

    def build_expected_row(page_id: int | None, html: str | None) -> tuple:
        payload = (html or "").encode()
        is_revisit = (page_id or 0) >= 100
        record_fields = ("revisit", -5) if is_revisit else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *record_fields,
        )

    actual = rows_of(
        index_df,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert sorted(actual, key=str) == sorted(
        (build_expected_row(page_id, html) for page_id, _, html in rows), key=str
    )


def test_records_support_random_access_with_embedded_dictionary(spark, tmp_path):
    rows = generate_site_pages(2000)
    date = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)
    WarcWriter(archive_bytes=250_000).write(
        create_pages_df(spark, rows), f"{tmp_path}/out", date
    )
    archives = list(tmp_path.glob("out/*.warc.zst"))
    assert len(archives) > 8
    archive = max(archives, key=lambda path: path.stat().st_size)
    content = archive.read_bytes()
    magic, size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    decoder = zstandard.ZstdDecompressor(dictionary)
    assert magic == 0x184D2A5D
    entries = [
        r
        for r in read_warc(spark, f"{tmp_path}/out").collect()
        if archive.name in r.file
    ]
    for entry in entries:
        frame = content[entry.offset : entry.offset + entry.length]
        record = decoder.decompress(frame)
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2024-05-06T07:08:09Z" in record
        )
        assert record.endswith(rows[entry.page_id][2].encode() + b"\r\n\r\n")
        assert len(frame) < len(zstandard.compress(record)) / 2
    decompressed = decoder.stream_reader(
        io.BytesIO(content), read_across_frames=True
    ).read()
    assert decompressed.count(b"WARC/1.1\r\n") == len(entries)


def test_rejects_truncated_or_corrupt_archive():
    content = pack_archive(
        [format_record({"WARC-Type": "response"}, b"block")], level=3
    )
    assert [record.block for record in unpack_archive(content)] == [b"block"]
    # Deliberately damage the archive, first by truncating it and then by flipping a bit.
    with pytest.raises(ValueError, match="ends within"):
        list(unpack_archive(content[:-2]))
    with pytest.raises(zstandard.ZstdError):
        list(unpack_archive(content[:-1] + bytes([content[-1] ^ 1])))
