"""Serialization for ``.warc.zst`` files: WARC 1.1 records, one Zstandard frame per record.

The file starts with a skippable frame containing a dictionary trained on its records. This allows
random access to any record by offset, while markup shared between records is stored only once.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Mapping, Sequence
from math import ceil
from typing import NamedTuple

import zstandard

# Skippable frame header layout, its magic number range, and the dictionary frame's magic number.
_SKIPPABLE = struct.Struct("<II")
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D

_MAX_DICTIONARY_BYTES = 112_640
_MAX_TRAINING_BYTES = 4 * 2**20
_TRAINING_PIECE_BYTES = 16_384
_MIN_TRAINING_PIECES = 16
_READ_CHUNK_BYTES = 8192
_BLANK_LINE = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """A record's header fields and content block, with the byte offset and length of its frame."""

    fields: dict[str, str]
    block: bytes
    offset: int
    length: int


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    field_lines = (
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    header = "\r\n".join(["WARC/1.1", *field_lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def pack_archive(records: Sequence[bytes], level: int) -> bytes:
    """Compress one or more serialized records into a complete archive."""
    dictionary = _train_dictionary(records, level)
    compressed_dict = zstandard.compress(dictionary.as_bytes())
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    header = _SKIPPABLE.pack(_DICTIONARY_MAGIC, len(compressed_dict))
    return b"".join([header, compressed_dict, *map(compressor.compress, records)])


def build_skippable_header(num_bytes: int) -> bytes:
    """Build a frame header that tells readers to skip the next ``num_bytes`` bytes."""
    return _SKIPPABLE.pack(_SKIPPABLE_MAGICS[0], num_bytes)


def unpack_archive(content: bytes) -> Iterator[WarcRecord]:
    """Yield the records of an archive, raising on a truncated frame or a checksum mismatch."""
    decompressor = zstandard.ZstdDecompressor()
    position = 0
    while position < len(content):
        magic, size = _SKIPPABLE.unpack_from(content, position)
        start = position
        if magic in _SKIPPABLE_MAGICS:
            position += _SKIPPABLE.size + size
            if magic == _DICTIONARY_MAGIC:
                decompressor = _create_decompressor(content[position - size : position])
            continue
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            chunk = content[position : position + _READ_CHUNK_BYTES]
            if not chunk:
                raise ValueError(f"the archive ends within the record at byte {start}")
            parts.append(frame.decompress(chunk))
            position += len(chunk) - len(frame.unused_data)
        header, _, body = b"".join(parts).partition(_BLANK_LINE)
        lines = (line.partition(":") for line in header.decode().split("\r\n")[1:])
        fields = {name: value.strip() for name, _, value in lines}
        yield WarcRecord(
            fields, body[: int(fields["Content-Length"])], start, position - start
        )


def _train_dictionary(
    records: Sequence[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    """Train a dictionary on evenly sampled chunks, repeating them if there are too few."""
    total_bytes = sum(map(len, records))
    chunk_starts = [
        (r, i) for r in records for i in range(0, len(r), _TRAINING_PIECE_BYTES)
    ]
    sampled_starts = chunk_starts[:: ceil(total_bytes / _MAX_TRAINING_BYTES)]
    samples = [record[i : i + _TRAINING_PIECE_BYTES] for record, i in sampled_starts]
    samples *= ceil(_MIN_TRAINING_PIECES / len(samples))
    dict_size = min(max(total_bytes // 100, 1024), _MAX_DICTIONARY_BYTES)
    return zstandard.train_dictionary(
        dict_size, samples, k=256, d=8, split_point=1.0, level=level
    )


def _create_decompressor(dict_bytes: bytes) -> zstandard.ZstdDecompressor:
    if dict_bytes.startswith(zstandard.FRAME_HEADER):
        dict_bytes = zstandard.decompress(dict_bytes)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dict_bytes))
