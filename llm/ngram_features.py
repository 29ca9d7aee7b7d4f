"""Hashed n-gram features of whole texts, as numpy arrays.

Texts are lower-cased (ASCII letters) and every run of white space acts as one word boundary.  A
feature is an n-gram of bytes inside a word, boundary marks included, a whole word, or the mark that
a word follows itself.  Each feature is named by a number below ``2 ** bits``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from llm.text_arrays import ASCII_LOWER, NOT_SPACE, Chunk, chunks, words

_FOLD = np.where(NOT_SPACE, ASCII_LOWER, 0x20).astype(np.uint8)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class FeatureSet:
    """Which features a model sees: byte n-grams of these sizes and, if asked, whole words with a
    mark for each that stands directly before itself."""

    ngrams: tuple[int, ...]
    whole_words: bool
    bits: int


def features(chunk: Chunk, wanted: FeatureSet) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature: all its occurrences in reading order, and where each text's begin
    (``bounds[i]:bounds[i + 1]`` belong to text ``i``)."""
    shift = np.uint64(64 - wanted.bits)
    data = _FOLD[chunk.data]
    inner = data != 0x20
    wide = data.astype(np.uint64)
    packed, size = wide, 1
    for n in sorted(wanted.ngrams):
        while size < n:  # the packed bytes of the next longer n-gram
            packed = (packed[:-1] << np.uint64(8)) | wide[size:]
            size += 1
        count = len(packed) if len(data) >= n else 0
        ok = np.ones(count, dtype=bool)
        for middle in range(1, n - 1) if n > 2 else ():
            ok &= inner[middle:middle + count]
        if n == 2:
            ok &= inner[:count] | inner[1:1 + count]
        for cut in chunk.offsets[1:-1]:  # no n-gram crosses from one text into the next
            ok[max(cut - n + 1, 0):cut] = False
        at = np.flatnonzero(ok)
        yield (((packed[at] + np.uint64(n << 58)) * _SPREAD) >> shift).astype(np.int32), np.searchsorted(at, chunk.offsets)
    if wanted.whole_words:
        found = words(chunk, fold=ASCII_LOWER)
        yield (found.hash >> shift).astype(np.int32), found.first
        text = found.text_of()
        twice = np.flatnonzero((found.hash[1:] == found.hash[:-1]) & (text[1:] == text[:-1]))
        yield np.zeros(len(twice), dtype=np.int32), np.searchsorted(twice, found.first)


def feature_shares(texts: pa.Array, wanted: FeatureSet) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct features and their shares of all its features: (bounds, feature, share)."""
    ids, shares, counts = [], [], []
    for chunk in chunks(texts):
        kinds = list(features(chunk, wanted))
        for row in range(chunk.rows):
            own = np.concatenate([ids_[bounds[row]:bounds[row + 1]] for ids_, bounds in kinds])
            distinct, times = np.unique(own, return_counts=True)
            ids.append(distinct)
            shares.append((times / max(len(own), 1)).astype(np.float32))
            counts.append(len(distinct))
    none = np.empty(0, dtype=np.int32)
    return (np.concatenate(([0], np.cumsum(counts))).astype(np.int64), np.concatenate(ids or [none]),
            np.concatenate(shares or [none.astype(np.float32)]))


def mean_weights(texts: pa.Array, wanted: FeatureSet, weights: np.ndarray) -> np.ndarray:
    """Mean of ``weights[:, feature]`` over all features of each text: text x output.  Texts without
    features get zeros."""
    out = np.zeros((len(texts), len(weights)))
    for chunk in chunks(texts):
        total = np.zeros((chunk.rows, len(weights)))
        count = np.zeros(chunk.rows)
        for ids, bounds in features(chunk, wanted):
            count += np.diff(bounds)
            for output, weight in enumerate(weights):
                sums = np.concatenate(([0.0], np.cumsum(weight[ids], dtype=np.float64)))
                total[:, output] += sums[bounds[1:]] - sums[bounds[:-1]]
        out[chunk.first:chunk.first + chunk.rows] = total / np.maximum(count, 1)[:, None]
    return out
