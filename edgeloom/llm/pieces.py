"""Pre-tokenize texts into the pieces that byte-level BPE encodes separately."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import regex

# GPT-2's pre-tokenization pattern and the contraction suffixes it splits off after an apostrophe.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_SYMBOL, _LETTER, _NUMBER, _WHITE_SPACE = range(4)


def split_by_pattern(texts: pa.Array, pattern: str) -> pa.ListArray:
    """Return all matches of an arbitrary pattern in each non-null text, as UTF-8 bytes."""
    matches = [regex.findall(pattern, text) for text in texts.to_pylist()]
    return pa.array(matches, pa.list_(pa.binary()))


def split_standard(texts: pa.Array) -> pa.ListArray:
    """Split texts by ``SPLIT_PATTERN``; a vectorized equivalent of ``split_by_pattern``.

    The pattern splits wherever the character class changes, with two exceptions: contractions, and
    the last whitespace character before a non-whitespace character.
    """
    text_offsets, data = flatten_bytes(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    byte_offsets = np.append(np.flatnonzero(data >> 6 != 0b10), len(data))
    classes = _classes()[code_points]
    is_text_start = np.zeros(len(byte_offsets), bool)
    is_text_start[np.searchsorted(byte_offsets, text_offsets)] = True

    is_boundary = is_text_start.copy()
    is_space = classes == _WHITE_SPACE
    is_boundary[1:-1] |= classes[1:] != classes[:-1]
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1])
    is_boundary[last_spaces], is_boundary[last_spaces + 1] = True, code_points[
        last_spaces
    ] != ord(" ")

    apostrophes = np.flatnonzero(is_boundary[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True

    piece_offsets = byte_offsets[is_boundary].astype(np.int32)
    list_offsets = np.searchsorted(piece_offsets, text_offsets).astype(np.int32)
    return pa.ListArray.from_arrays(list_offsets, unflatten_bytes(piece_offsets, data))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``n + 1`` offsets and concatenated bytes of non-null string or binary values."""
    values = values.cast(pa.binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1, 4 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def unflatten_bytes(
    offsets: np.ndarray, data: np.ndarray | bytearray
) -> pa.BinaryArray:
    """Build a zero-copy binary array from offsets and bytes; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


@cache
def _classes() -> np.ndarray:
    """Build a lookup table from Unicode code point to character class."""
    all_chars = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    classes = np.full(len(all_chars), _SYMBOL, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_WHITE_SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            classes[match.start() : match.end()] = char_class
    return classes
