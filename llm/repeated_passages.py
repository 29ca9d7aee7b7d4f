"""Remove passages that occur more than once, by suffix trees over words.

A passage of ``window`` words repeats when its word sequence starts at another place too, in the same
document or any other.  In a suffix tree over all texts these are the inner nodes that lie at least
``window`` words deep.  The tree is never built whole:

1. Of every window one short run of words, its least by hash, serves as prefix.  Equal windows choose
   equal prefixes, so a window whose prefix occurs once in the corpus cannot repeat.  Only about one
   word in fourteen begins such a prefix, and these are all that is counted.
2. Neighbouring windows with a common prefix stay together as one stretch of text.  Stretches are
   grouped by prefix into groups that fit a task, and each task grows the subtrees of its group,
   twice as deep at every step, dropping each branch that is down to a single leaf.
3. A prefix with more stretches than fit is lengthened to the whole window.  At that depth there is no
   subtree left to grow: a node repeats when it has two leaves, and Spark counts them.

Texts that occur more than once, told by a 128-bit hash, go as a whole; one of each stays in the search
for the sake of other texts.

Words are runs of characters other than white space, taken as they are.  Null and empty texts have
none.  Rows repeated in the input repeat each other's passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.tables import share_code, stored
from llm.text_arrays import Chunk, Words, chunks, span_hashes, windows, words

PLACE_BITS = np.uint64(28)  # of a word's number within a chunk, beside the hash that ranks prefixes


@dataclass(frozen=True)
class PassageSettings:
    window: int = 35
    prefix: int = 8
    #: Stretches in a group; each has one to two windows' worth of text.
    group_stretches: int = 12_000
    #: A prefix with more stretches than this is lengthened.
    prefix_stretches: int = 25_000


@dataclass
class Stretches:
    """Runs of neighbouring windows with one prefix: number of the prefix's first word, and of the
    first words of the first and last window, all within the chunk."""

    prefix: np.ndarray
    first: np.ndarray
    last: np.ndarray


def stretches(found: Words, settings: PassageSettings) -> Stretches:
    begin, _ = windows(found, settings.window)
    if not len(begin):
        return Stretches(begin, begin, begin)
    at = np.arange(len(found.hash) - settings.prefix + 1)
    least = ((span_hashes(found.hash, at, at + settings.prefix) >> PLACE_BITS) << PLACE_BITS) | at.astype(np.uint64)
    choices, span = settings.window - settings.prefix + 1, 1
    while 2 * span <= choices:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[begin], least[begin + choices - span])
    prefix = (least & np.uint64((1 << 28) - 1)).astype(np.int64)
    new = np.flatnonzero(np.concatenate(([True], prefix[1:] != prefix[:-1])))
    return Stretches(prefix[new], begin[new], begin[np.append(new[1:], len(begin)) - 1])


def repeated_windows(codes: np.ndarray, bounds: np.ndarray, window: int) -> np.ndarray:
    """First words of all windows that occur twice or more in texts of words ``codes``.

    Grows the suffix tree from the root: ``node`` names the node that each suffix has reached at the
    current depth, and suffixes alone in their node are given up.
    """
    stop = np.repeat(bounds[1:], np.diff(bounds))
    node = np.full(len(codes) + window, -1, dtype=np.int64)
    node[:len(codes)] = np.unique(codes, return_inverse=True)[1]
    alive, depth = np.arange(len(codes)), 1
    while depth < window:
        step = min(depth, window - depth)
        alive = alive[(alive + depth + step <= stop[alive]) & (node[alive + step] >= 0)]
        _, reached, leaves = np.unique((node[alive] << 32) | node[alive + step], return_inverse=True, return_counts=True)
        shared = leaves[reached] > 1
        alive, reached = alive[shared], reached[shared]
        node[:] = -1
        node[alive] = reached
        depth += step
    return alive


def _ranges(row: np.ndarray, first: np.ndarray, window: int) -> pa.Table:
    """Word ranges that the given windows cover, one for each run of neighbours."""
    new = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (first[1:] != first[:-1] + 1)))) if len(row) else np.empty(0, int)
    last = np.append(new[1:], len(row)) - 1 if len(row) else new
    return pa.table({"row": pa.array(row[new], pa.int64()), "start": pa.array(first[new], pa.int64()), "end": pa.array(first[last] + window, pa.int64())})


def without_repeats(docs: DataFrame, settings: PassageSettings = PassageSettings(), id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_removed`` and ``text``, the words left, joined by
    one space each.  A word goes when any repeated window covers it."""
    share_code(docs.sparkSession)
    window = settings.window
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                        F.xxhash64(F.col(id_column), F.col(text_column)).alias("row"))
    id_type = texts.dtypes[0][1]

    def find_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                found = words(chunk)
                at = np.unique(stretches(found, settings).prefix)
                text = np.searchsorted(found.first, at, side="right") - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array(span_hashes(found.hash, at, at + settings.prefix).view(np.int64)),
                    batch.column(2).take(pa.array(text + chunk.first)), pa.array(at - found.first[text])], names=["prefix", "row", "at"])

    named = texts.select("row", F.xxhash64("text").alias("low"), F.xxhash64(F.lit(1), "text").alias("high")).where("text is not null")
    repeats = named.groupBy("low", "high").agg(F.min("row").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copied = stored(named.join(repeats, ["low", "high"]).select("row", (F.col("row") != F.col("first")).alias("spare")).distinct(), "copied-texts")
    prefixes = stored(texts.mapInArrow(find_prefixes, "prefix long, row long, at long")
                      .join(copied.where("spare"), "row", "left_anti").select("prefix", "row", "at"), "prefixes")
    counts = prefixes.groupBy("prefix").count().where("count > 1")
    common = F.col("count") > settings.prefix_stretches
    sites = stored(prefixes.join(counts, "prefix").groupBy("row").agg(
        F.collect_set(F.when(~common, F.col("at"))).alias("short"), F.collect_set(F.when(common, F.col("at"))).alias("long")), "sites")
    held = sites.agg(F.sum(F.size("short")), F.sum(F.size("long"))).first()

    def cut(batch: pa.RecordBatch, places: int) -> Iterator[tuple[Chunk, Words, np.ndarray, np.ndarray, Stretches]]:
        """Stretches whose prefix is among the places listed in a column of the batch."""
        for chunk in chunks(batch.column(1)):
            found = words(chunk)
            own = stretches(found, settings)
            listed = batch.column(places).slice(chunk.first, chunk.rows)
            wanted = np.zeros(len(found.hash) + 1, dtype=bool)
            wanted[np.repeat(found.first[:-1], listed.value_lengths().to_numpy()) + listed.flatten().to_numpy()] = True
            kept = wanted[own.prefix]
            own = Stretches(own.prefix[kept], own.first[kept], own.last[kept])
            text = np.searchsorted(found.first, own.first, side="right") - 1
            yield chunk, found, text, batch.column(2).take(pa.array(text + chunk.first)).to_numpy(), own

    def cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, found, text, row, own in cut(batch, 3):
                data = chunk.data.tobytes()
                pieces = [data[a:b] for a, b in zip(found.start[own.first].tolist(), found.end[own.last + window - 1].tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array(span_hashes(found.hash, own.prefix, own.prefix + settings.prefix).view(np.int64)), pa.array(row),
                    pa.array(own.first - found.first[text]), pa.array(pieces, pa.binary())], names=["prefix", "row", "first", "words"])

    def cut_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, found, text, row, own in cut(batch, 4):
                count = own.last - own.first + 1
                begin = np.repeat(own.first - np.cumsum(count) + count, count) + np.arange(count.sum())
                yield pa.RecordBatch.from_arrays([
                    pa.array(span_hashes(found.hash, begin, begin + window).view(np.int64)), pa.array(np.repeat(row, count)),
                    pa.array(begin - np.repeat(found.first[text], count))], names=["path", "row", "start"])

    def grow_subtrees(table: pa.Table) -> pa.Table:
        hashes, counts = [], [np.zeros(1, dtype=np.int64)]
        for chunk in chunks(table["words"]):
            found = words(chunk)
            hashes.append(found.hash)
            counts.append(np.diff(found.first))
        bounds = np.cumsum(np.concatenate(counts))
        first = repeated_windows(np.concatenate(hashes), bounds, window)
        text = np.searchsorted(bounds, first, side="right") - 1
        return _ranges(table["row"].to_numpy()[text], table["first"].to_numpy()[text] + first - bounds[text], window)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts, removed = [], [], []
            for text, starts, ends in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                own = (text or b"").split()  # bytes split at the same white space as everywhere here
                counts.append(len(own))
                if None in (ends or ()):  # the whole text occurs again
                    starts, ends = [0], [len(own) if len(own) >= window else 0]
                at, left = 0, []
                for start, end in sorted(zip(starts or (), ends or ())):
                    left += own[at:start]
                    at = max(at, end)
                left += own[at:]
                removed.append(len(own) - len(left))
                kept.append(b" ".join(left))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.binary()).cast(pa.string())], names=["id", "n_words", "n_removed", "text"])

    sited = texts.join(sites, "row").select("id", "text", "row", "short", "long")
    groups = (held[0] or 0) // settings.group_stretches + 1
    ranges = (sited.mapInArrow(cut_stretches, "prefix long, row long, first long, words binary")
              .groupBy(F.pmod("prefix", F.lit(groups)).alias("group")).applyInArrow(grow_subtrees, "row long, start long, end long"))
    if held[1]:
        leaves = sited.mapInArrow(cut_windows, "path long, row long, start long")
        paths = leaves.groupBy("path").count().where("count > 1")
        ranges = ranges.union(leaves.join(paths, "path").select("row", "start", (F.col("start") + window).alias("end")))
    ranges = ranges.union(copied.select("row", F.lit(0).cast("long"), F.lit(None).cast("long")))
    covered = ranges.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    return (texts.join(covered, "row", "left").select("id", "text", "ranges.start", "ranges.end")
            .mapInArrow(keep, f"id {id_type}, n_words long, n_removed long, text string").withColumnRenamed("id", id_column))
