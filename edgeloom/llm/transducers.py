"""State machines for byte-level BPE: a streaming encoder and an incremental UTF-8 decoder."""

from __future__ import annotations

import struct
from array import array
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from edgeloom.llm.pieces import unflatten_bytes, flatten_bytes
from edgeloom.llm.workers import slice_by_bytes

# Token ids are stored in the format that trainers memory-map: little-endian uint32.
ID_TYPE = np.dtype("<u4")

_SINGLE_BYTES = [bytes([value]) for value in range(256)]
# The input alphabet is the 256 byte values plus this end-of-piece marker.
_END_SYMBOL = 256
_ALPHABET_SIZE = 257

_VECTORIZED_BATCH_BYTES = 2**18
_MAX_VECTORIZED_PIECE_BYTES = 256


class MergeTransducer:
    """Applies BPE merges with a deterministic finite-state transducer whose arcs are built lazily.

    A left-to-right encoder does not know where the current token starts: any suffix of the input
    so far that is a prefix of some token is a candidate. No merge crosses a token boundary, so each
    candidate determines all preceding tokens. A state of the transducer represents the set of
    remaining candidates and is keyed by the pending bytes whose tokenization is still ambiguous.
    An arc emits the longest token prefix common to all candidates.

    A later byte can change earlier tokens only through a chain of merges of increasing rank, so the
    lookahead is bounded by the vocabulary, not by the text (Berglund and van der Merwe,
    "Formalizing BPE Tokenization", 2023). The arc cache is reset once it exceeds ``max_arcs``.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = 600_000):
        if not all(byte in ranks for byte in _SINGLE_BYTES):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks, self._max_arcs = ranks, max_arcs
        self._lengths = {rank: len(token) for token, rank in ranks.items()}
        self._token_starts = {
            token[: end + 1] for token in ranks for end in range(len(token))
        }
        self._start_afresh()

    def run(self, data: Iterable[int]) -> Iterator[int]:
        """Encode a byte stream, yielding each token id as soon as no later byte can change it."""
        pending = b""
        for symbol in chain(data, [_END_SYMBOL]):
            if len(self._keys) > self._max_arcs:
                self._start_afresh()
            arc = self._arc(self._state(pending) * _ALPHABET_SIZE + symbol)
            pending = self._disputed[self._targets[arc]]
            output = self._outputs[
                self._output_bounds[arc] : self._output_bounds[arc + 1]
            ]
            yield from chain.from_iterable(struct.iter_unpack("<I", output))

    def run_each(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """Encode each piece as packed token ids, vectorizing short pieces and streaming long ones."""
        is_long = pc.greater(pc.binary_length(pieces), _MAX_VECTORIZED_PIECE_BYTES)
        short_pieces = pc.if_else(is_long, b"", pieces)
        long_pieces = pieces.filter(is_long).to_pylist()
        packed = [
            self._run_in_step(short_pieces[row_slice])
            for row_slice in slice_by_bytes(short_pieces, _VECTORIZED_BATCH_BYTES)
        ]
        streamed = [
            np.fromiter(self.run(piece), ID_TYPE).tobytes() for piece in long_pieces
        ]
        return pc.replace_with_mask(
            pa.concat_arrays(packed or [short_pieces]),
            is_long,
            pa.array(streamed, pa.binary()),
        )

    def _run_in_step(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """Encode pieces in lockstep, consuming one symbol from each active piece per iteration."""
        if len(self._keys) > self._max_arcs:
            self._start_afresh()
        offsets, data = flatten_bytes(pieces)
        symbols = np.insert(data.astype(np.int16), offsets[1:], _END_SYMBOL)
        offsets = offsets + np.arange(len(offsets))
        arc_path = np.empty(len(symbols), np.int32)
        positions = offsets[:-1]
        states = np.zeros(len(pieces), np.int64)
        while len(positions):
            current_symbols = symbols[positions]
            arc_path[positions] = arcs = self._arcs(
                states * _ALPHABET_SIZE + current_symbols
            )
            is_active = current_symbols != _END_SYMBOL
            positions = positions[is_active] + 1
            states = np.asarray(self._targets)[arcs[is_active]]
        outputs = unflatten_bytes(np.asarray(self._output_bounds), self._outputs).take(
            arc_path
        )
        output_offsets, packed = flatten_bytes(outputs)
        return unflatten_bytes(output_offsets[offsets], packed)

    def _start_afresh(self) -> None:
        """Reset the cached states and arcs.

        State 0 has no pending bytes. Arcs are numbered from 1, so 0 marks an empty hash table slot.
        """
        self._states, self._disputed, self._final_outputs = {b"": 0}, [b""], [()]
        self._keys, self._targets = array("q", [-1]), array("q", [0])
        self._outputs, self._output_bounds = bytearray(), array("i", [0, 0])
        # An arc hash table that NumPy can probe, with headroom for all arcs one more call may add.
        self._slots = array("i", [0]) * (
            2 * self._max_arcs + 4 * _VECTORIZED_BATCH_BYTES
        )

    def _home(self, keys: np.ndarray | int) -> np.ndarray | int:
        return (keys * 0x9E3779B1 & 0xFFFFFFFF) * len(self._slots) >> 32

    def _arcs(self, keys: np.ndarray) -> np.ndarray:
        arcs = np.asarray(self._slots)[self._home(keys)]
        misses = np.flatnonzero(np.asarray(self._keys)[arcs] != keys)
        missed_keys, inverse = np.unique(keys[misses], return_inverse=True)
        arcs[misses] = np.fromiter(map(self._arc, missed_keys.tolist()), np.int32)[
            inverse
        ]
        return arcs

    def _arc(self, key: int) -> int:
        slots, slot = self._slots, self._home(key)
        while slots[slot] and self._keys[slots[slot]] != key:
            slot = (slot + 1) % len(slots)
        if not slots[slot]:
            slots[slot] = self._determinise(key)
        return slots[slot]

    def _state(self, pending: bytes) -> int:
        state = self._states.setdefault(pending, len(self._disputed))
        if state == len(self._disputed):
            self._disputed.append(pending)
            self._final_outputs.append(self._merge(pending))
        return state

    def _determinise(self, key: int) -> int:
        """Build the arc for a state and a symbol."""
        state, symbol = divmod(key, _ALPHABET_SIZE)
        if symbol == _END_SYMBOL:
            emitted, pending = self._final_outputs[state], b""
        else:
            emitted, pending = self._settle(
                self._disputed[state] + _SINGLE_BYTES[symbol]
            )
        self._keys.append(key)
        self._targets.append(self._state(pending))
        self._outputs += struct.pack(f"<{len(emitted)}I", *emitted)
        self._output_bounds.append(len(self._outputs))
        return len(self._keys) - 1

    def _settle(self, data: bytes) -> tuple[tuple[int, ...], bytes]:
        """Return the common prefix of all candidate tokenizations, and the remaining bytes."""
        starts = [pos for pos in range(len(data)) if data[pos:] in self._token_starts]
        candidates = [self._final_outputs[self._state(data[:pos])] for pos in starts]
        # The common prefix of the lexicographic min and max is common to all candidates.
        num_tokens = num_bytes = 0
        for low, high in zip(min(candidates), max(candidates)):
            if low != high:
                break
            num_tokens = num_tokens + 1
            num_bytes = num_bytes + self._lengths[low]
        return candidates[0][:num_tokens], data[num_bytes:]

    def _merge(self, data: bytes) -> tuple[int, ...]:
        """Apply BPE merges to a short, complete input: lowest rank first, leftmost on a tie."""
        get_rank = self._ranks.get
        parts = [_SINGLE_BYTES[byte] for byte in data]
        pair_ranks = [get_rank(left + right, inf) for left, right in pairwise(parts)]
        while (min_rank := min(pair_ranks, default=inf)) != inf:
            pos = pair_ranks.index(min_rank)
            parts[pos] += parts.pop(pos + 1)
            del pair_ranks[pos]
            if pos:
                pair_ranks[pos - 1] = get_rank(parts[pos - 1] + parts[pos], inf)
            if pos < len(pair_ranks):
                pair_ranks[pos] = get_rank(parts[pos] + parts[pos + 1], inf)
        return tuple(map(get_rank, parts))


class Utf8Assembler:
    """Incremental UTF-8 decoder that buffers a partial character until its last byte arrives.

    The state is the number of continuation bytes still expected, plus the buffered bytes. UTF-8
    resynchronizes at every lead byte, so the last three bytes determine the next state.
    Invalid sequences become U+FFFD, exactly as if the whole input had been decoded at once.
    """

    def __init__(self) -> None:
        self._unfinished = b""

    def feed(self, chunk: bytes) -> str:
        """Decode a chunk and return the characters it completes."""
        data = self._unfinished + chunk
        remaining = buffered = 0
        for byte in data[-3:]:
            if remaining and byte >> 6 == 0b10:
                remaining, buffered = remaining - 1, buffered + 1
            else:
                remaining = (byte >= 0xC0) + (byte >= 0xE0) + (byte >= 0xF0)
                buffered = 1
        boundary = len(data) - (buffered if remaining else 0)
        self._unfinished = data[boundary:]
        return data[:boundary].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer at the end of the stream; an incomplete character becomes U+FFFD."""
        pending, self._unfinished = self._unfinished, b""
        return pending.decode(errors="replace")
