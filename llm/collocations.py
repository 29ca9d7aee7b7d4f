"""Phrases of two to four words that occur together more often than their parts would suggest.

Every run of one to four words gets a 64-bit Rabin-Karp fingerprint, computed for whole chunks of text
at once from prefix sums of a polynomial.  Spark adds up the fingerprints' counts, which travel as sorted
arrays, a few bytes a run; only those that are frequent are followed back to the text:

1. Words are counted first, then pairs of frequent words, then runs of three and four whose pairs are
   all frequent, since no run is more frequent than its parts.  What is frequent so far is known to the
   tasks as a bitmap of fixed size, which can let a rare run through but never holds back a frequent one.
2. A last pass meets the frequent fingerprints again in the texts.  Each chunk keeps where a fingerprint
   first occurs and how often, and turns that place into the phrase itself.
3. Spark adds up these counts by phrase.  Runs that only shared a fingerprint part there, so collisions
   change no count.

Texts are lower-cased (A-Z) and split into pieces at punctuation and line ends; phrases never cross
pieces.  Languages are counted apart; a null language counts as ``und``.  Null and empty texts have no
words.  Rows repeated in the input count each time.  Very long texts are cut between pieces.  Other
columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from llm.tables import share_code, stored
from llm.text_arrays import ASCII_LOWER, Chunk, Words, chunks, cut_after, mix, span_hashes, words

BETWEEN_PIECES = np.zeros(256, dtype=bool)
BETWEEN_PIECES[[*b".,;:!?\n\x0b\x0c\r"]] = True
IN_WORD = ~BETWEEN_PIECES
IN_WORD[[*b" \t"]] = False

FILTER_BITS = 26  # the bitmap of frequent fingerprints takes 8 MB
BLOCK_BITS = 15  # of the bitmap that one row of its table holds
REST_BITS = 32  # of a fingerprint that are counted apart within a block; the bits after them are dropped
RUNS_HELD = 1 << 21  # counts that a task gathers before it passes them on
UNKNOWN = "und"


@dataclass(frozen=True)
class CollocationSettings:
    max_words: int = 4
    min_count: int = 30
    #: A phrase goes when a longer one has at least this share of its count.
    absorbed_percent: int = 80
    top: int = 2000


@dataclass
class Runs:
    """Runs of ``size`` words inside a piece: number of the first word, and fingerprint."""

    size: int
    begin: np.ndarray
    print: np.ndarray


def _is_frequent(prints: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    bit = prints >> np.uint64(64 - FILTER_BITS)
    return (bitmap[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _runs(found: Words, piece: np.ndarray, language: np.ndarray, size: int, candidate: np.ndarray) -> Runs:
    """Runs of ``size`` words of which every part of the size last tested is a candidate."""
    begin = np.flatnonzero(piece[:max(len(piece) - size + 1, 0)] == piece[size - 1:])
    tested = len(piece) - len(candidate) + 1  # words in each run that ``candidate`` speaks of
    for k in range(size - tested + 1):
        begin = begin[candidate[begin + k]]
    return Runs(size, begin, mix(span_hashes(found.hash, begin, begin + size) ^ language[begin]))


def _language_codes(column: pa.Array) -> np.ndarray:
    coded = column.dictionary_encode()
    codes = [int.from_bytes(hashlib.blake2b(str(name).encode(), digest_size=8).digest(), "big") for name in coded.dictionary.to_pylist()]
    return np.array(codes, dtype=np.uint64)[coded.indices.to_numpy()]


def chunk_runs(chunk: Chunk, languages: np.ndarray, sizes: tuple[int, ...], frequent: list[np.ndarray]) -> tuple[Words, list[Runs]]:
    """Words of a chunk and their runs of the given sizes.  ``frequent`` has the bitmap of words, then
    that of pairs; runs with a rare word or pair are left out."""
    found = words(chunk, IN_WORD, ASCII_LOWER)
    text = found.text_of()
    piece = np.cumsum(BETWEEN_PIECES[chunk.data])[found.start] + (text << 32) if len(text) else text
    language = languages[chunk.first + text]
    candidate = np.ones(len(piece), dtype=bool)
    for size, bitmap in enumerate(frequent[:max(sizes) - 1], 1):
        own = _runs(found, piece, language, size, candidate)
        candidate = np.zeros(max(len(piece) - size + 1, 0), dtype=bool)
        candidate[own.begin[_is_frequent(own.print, bitmap)]] = True
    everything = np.ones(len(piece), dtype=bool)
    return found, [_runs(found, piece, language, size, candidate if size > 1 else everything) for size in sizes]


def _summed(value: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, with the sum of their counts."""
    order = np.argsort(value, kind="stable")
    value = value[order]
    first = np.flatnonzero(np.concatenate(([True], value[1:] != value[:-1])))
    return value[first], np.add.reduceat(count[order], first)


def counts_by_block(prints: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
    """Counted fingerprints as one row for each ``block`` of the bitmap: the ``rest`` of each, and its ``count``."""
    value, count = _summed(np.concatenate(prints) >> np.uint64(64 - FILTER_BITS + BLOCK_BITS - REST_BITS), np.concatenate(counts))
    block, first = np.unique((value >> np.uint64(REST_BITS)).astype(np.int32), return_index=True)
    offsets = pa.array(np.append(first, len(value)).astype(np.int32))
    return pa.RecordBatch.from_arrays([
        pa.array(block), pa.ListArray.from_arrays(offsets, pa.array(value.astype(np.uint32).view(np.int32))),
        pa.ListArray.from_arrays(offsets, pa.array(count.astype(np.int32)))], names=["block", "rest", "count"])


def frequent_bits(block: pa.Table, min_count: int) -> pa.Table:
    """The part of the bitmap that one block's fingerprints set, from all its rows."""
    rest, count = (np.concatenate([part.flatten().to_numpy() for part in block.column(name).chunks]) for name in ("rest", "count"))
    value, total = _summed(rest.view(np.uint32), count.astype(np.int64))
    bits = np.zeros(1 << BLOCK_BITS, dtype=bool)
    bits[value[total >= min_count] >> np.uint32(REST_BITS - BLOCK_BITS)] = True
    return pa.table({"block": block.column("block")[:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})


def phrase_texts(chunk: Chunk, found: Words, begin: np.ndarray, size: int) -> pa.Array:
    """The runs of ``size`` words from ``begin``, lower-cased and with one space between words."""
    each = (begin[:, None] + np.arange(size)).ravel()
    start, end = found.start[each], found.end[each]
    inner = np.tile(np.arange(size) > 0, len(begin))
    length = end - start + inner
    stop = np.cumsum(length)
    source = np.arange(stop[-1] if len(stop) else 0) + np.repeat(start - inner - stop + length, length)
    data = ASCII_LOWER[chunk.data[source]]
    data[(stop - length)[inner]] = 0x20
    offsets = np.concatenate(([0], stop[size - 1::size])).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.binary())


def frequent_phrases(docs: DataFrame, settings: CollocationSettings = CollocationSettings(), text_column: str = "text",
                     language_column: str = "lang") -> DataFrame:
    """``lang``, ``phrase``, ``size`` in words and ``count`` of all runs of up to ``max_words`` words that
    occur ``min_count`` times or more.  A row of size 0 has each language's number of words."""
    spark = docs.sparkSession
    share_code(spark)
    texts = docs.select(F.col(text_column).cast("binary").alias("text"),
                        F.coalesce(F.col(language_column).cast("string"), F.lit(UNKNOWN)).alias("lang"))
    frequent: list = []

    def bitmaps() -> list[np.ndarray]:
        return [np.frombuffer(one.value, dtype=np.uint8) for one in frequent]

    def text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, Chunk]]:
        for batch in batches:
            languages = _language_codes(batch.column(1))
            for chunk in chunks(batch.column(0)):
                for short in cut_after(chunk, BETWEEN_PIECES):
                    yield batch, languages, short

    def count_runs(*sizes: int) -> None:
        """Add the bitmap of the frequent runs of these sizes to ``frequent``."""

        def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = bitmaps()
            held: list[tuple[np.ndarray, np.ndarray]] = []
            for _, languages, chunk in text_chunks(batches):
                held += [np.unique(runs.print, return_counts=True) for runs in chunk_runs(chunk, languages, sizes, known)[1] if len(runs.print)]
                if sum(len(value) for value, _ in held) >= RUNS_HELD:
                    yield counts_by_block(*zip(*held))
                    held = []
            if held:
                yield counts_by_block(*zip(*held))

        def bits(block: pa.Table) -> pa.Table:
            return frequent_bits(block, settings.min_count)

        blocks = texts.mapInArrow(counts, "block int, rest array<int>, count array<int>").groupBy("block").applyInArrow(bits, "block int, bits binary")
        bitmap = np.zeros((1 << FILTER_BITS - BLOCK_BITS, 1 << BLOCK_BITS - 3), dtype=np.uint8)
        for row in blocks.collect():  # at most 8 MB in all
            bitmap[row.block] = np.frombuffer(row.bits, dtype=np.uint8)
        frequent.append(spark.sparkContext.broadcast(bitmap.tobytes()))

    count_runs(1)
    count_runs(2)
    count_runs(*range(3, settings.max_words + 1))

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = bitmaps()
        for batch, languages, chunk in text_chunks(batches):
            found, all_runs = chunk_runs(chunk, languages, tuple(range(1, settings.max_words + 1)), known[:2])
            lang, texts_of_words = batch.column(1), np.diff(found.first)
            yield pa.RecordBatch.from_arrays([
                lang.slice(chunk.first, chunk.rows), pa.nulls(chunk.rows, pa.binary()), pa.array(np.zeros(chunk.rows, dtype=np.int32)),
                pa.array(texts_of_words)], names=["lang", "phrase", "size", "count"])
            for runs in all_runs:
                value, first, count = np.unique(runs.print, return_index=True, return_counts=True)
                kept = _is_frequent(value, known[min(runs.size, 3) - 1])
                begin = runs.begin[first[kept]]
                text = np.searchsorted(found.first, begin, side="right") - 1
                yield pa.RecordBatch.from_arrays([
                    lang.take(pa.array(text + chunk.first)), phrase_texts(chunk, found, begin, runs.size),
                    pa.array(np.full(len(begin), runs.size, dtype=np.int32)), pa.array(count[kept])], names=["lang", "phrase", "size", "count"])

    counted = (texts.mapInArrow(phrases, "lang string, phrase binary, size int, count long")
               .groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "size").agg(F.sum("count").alias("count")))
    return counted.where((F.col("count") >= settings.min_count) | (F.col("size") == 0))


def collocations(docs: DataFrame, settings: CollocationSettings = CollocationSettings(), text_column: str = "text",
                 language_column: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases: ``lang``, ``rank`` from 1, ``phrase``, its count ``a``, the counts
    ``l`` and ``r`` of its two parts, the language's number of words ``n`` and ``score``.

    A phrase is as strong as its weakest cut: the score is two million times ``a`` by ``l + r``, rounded
    down, at the cut where that is least (the first such).  Phrases that mostly occur inside one longer
    phrase are left out.  Ties in score go to the more frequent phrase, then in byte order.
    """
    counts = stored(frequent_phrases(docs, settings, text_column, language_column), "phrase-counts")
    totals = counts.where("size = 0").select("lang", F.col("count").alias("n"))
    known = counts.where("size > 0")
    parts = F.split("phrase", " ")

    def joined(first: Column, length: Column) -> Column:
        return F.array_join(F.slice("parts", first, length), " ")

    long = known.where("size > 1").withColumn("parts", parts)
    cuts = long.withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).select(
        "lang", "phrase", "size", "k", F.col("count").alias("a"), joined(F.lit(1), F.col("k")).alias("left_part"),
        joined(F.col("k") + 1, F.col("size") - F.col("k")).alias("right_part"))
    cuts = (cuts.join(known.select("lang", F.col("phrase").alias("left_part"), F.col("count").alias("l")), ["lang", "left_part"])
            .join(known.select("lang", F.col("phrase").alias("right_part"), F.col("count").alias("r")), ["lang", "right_part"]))
    score = F.expr("(cast(2000000 as decimal(18, 0)) * cast(a as decimal(19, 0))) div (cast(l as decimal(19, 0)) + cast(r as decimal(19, 0)))")
    weakest = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
               .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    inner = (long.where("size > 2")
             .withColumn("length", F.explode(F.expr("sequence(2, size - 1)")))
             .withColumn("first", F.explode(F.expr("sequence(1, size - length + 1)")))
             .groupBy("lang", joined(F.col("first"), F.col("length")).alias("phrase")).agg(F.max("count").alias("longer")))
    absorbed = F.coalesce(F.col("longer"), F.lit(0)).cast("decimal(19,0)") * 100 >= F.col("a").cast("decimal(19,0)") * settings.absorbed_percent
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.join(inner, ["lang", "phrase"], "left").where(~absorbed)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= settings.top)
            .join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
