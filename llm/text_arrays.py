"""Word splitting and hashing of whole Arrow text columns with numpy.

Texts stay UTF-8 bytes.  Every separator used by the callers is an ASCII character, so
splitting bytes and splitting characters give the same words.  A column is worked through in
chunks of a few megabytes of text, which bounds memory by the chunk (or by the longest single
text, when that is larger).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21
CHUNK_ROWS = 1 << 14
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)  # digits, ASCII letters and every non-ASCII character
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

AS_IS = np.arange(256, dtype=np.uint8)
ASCII_LOWER = AS_IS.copy()
ASCII_LOWER[0x41:0x5B] += 0x20


@dataclass
class Chunk:
    """Neighbouring texts of a column: ``data[offsets[i]:offsets[i + 1]]`` is text ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a chunk in reading order: byte span and 64-bit hash of each, and for every text
    the index of its first word (``first[i]:first[i + 1]`` are the words of text ``i``)."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS) -> Iterator[Chunk]:
    """Cut a text column into chunks of whole texts; a null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), row + max_rows, len(column))
        part = offsets[row:stop + 1]
        yield Chunk(row, data[part[0]:part[-1]], part - part[0])
        row = stop


def cut_after(chunk: Chunk, ends: np.ndarray, max_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a chunk that holds one very long text into shorter ones, each ending with one of the bytes
    ``ends`` or with the text.  Other chunks stay whole."""
    if chunk.rows > 1 or len(chunk.data) <= 2 * max_bytes:
        yield chunk
        return
    cuts, at = np.flatnonzero(ends[chunk.data]) + 1, 0
    while at < len(chunk.data):
        after = int(np.searchsorted(cuts, at + max_bytes))
        stop = int(cuts[after]) if after < len(cuts) else len(chunk.data)
        yield Chunk(chunk.first, chunk.data[at:stop], np.array([0, stop - at]))
        at = stop


def powers(base: int, count: int) -> np.ndarray:
    """``base ** 0 .. base ** (count - 1)`` modulo 2 ** 64."""
    out = np.full(max(count, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)[:count]


_POWERS: dict[int, np.ndarray] = {}


def _cached_powers(base: int, count: int) -> np.ndarray:
    if count > CHUNK_BYTES + 1:  # a text longer than a chunk: nothing of that size stays in memory
        return powers(base, count)
    have = _POWERS.get(base)
    if have is None or len(have) < count:
        have = _POWERS[base] = powers(base, CHUNK_BYTES + 1)
    return have[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one map)."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


def span_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Order-sensitive 64-bit hash of ``codes[start:end]`` for many spans at once."""
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _cached_powers(BASE, len(codes)), out=total[1:])
    return mix((total[end] - total[start]) * _cached_powers(BASE_INVERSE, len(codes) + 1)[start]
               + (end - start).astype(np.uint64))


def words(chunk: Chunk, word_bytes: np.ndarray = NOT_SPACE, fold: np.ndarray = AS_IS) -> Words:
    """Split every text of the chunk into maximal runs of ``word_bytes`` and hash each run after
    mapping its bytes through ``fold``."""
    inside = word_bytes[chunk.data]
    before = np.zeros(len(inside), dtype=bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(inside), dtype=bool)
    after[:-1] = inside[1:]
    cuts = chunk.offsets[1:-1]
    before[cuts[cuts < len(inside)]] = False
    after[cuts[cuts > 0] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    hashed = span_hashes(BYTE_CODES[fold][chunk.data], start, end)
    return Words(start, end, hashed, np.searchsorted(start, chunk.offsets))


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` consecutive words inside one text."""
    counts = np.maximum(np.diff(found.first) - size + 1, 0)
    begin = np.arange(counts.sum()) + np.repeat(found.first[:-1] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
    return begin, span_hashes(found.hash, begin, begin + size)
