"""Find benchmark passages in documents by multi-pattern search over words.

Every window of ``WINDOW_WORDS`` consecutive words of a benchmark item is a pattern; a shorter item
is one pattern.  The search is Wu and Manber's: a table says, for the last few words under the
reading position, how far it may jump without missing a pattern.  Where no jump is allowed, the
patterns that end in those words are looked up and compared word by word.  Texts are cut into short
lanes whose reading positions advance together, so each step is one numpy operation.

Benchmark items come in blocks of at most ``block_bytes`` of text, whatever their number, and each
block is searched in all documents.  Null and empty texts have no words; items with such a text, no
patterns.  Passages of items with a null id count as hits, but there is no id to list.  Rows repeated
under one id are judged each for themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.tables import share_code
from llm.text_arrays import ALPHANUMERIC, ASCII_LOWER, chunks, mix, words

WINDOW_WORDS = 13
BLOCK_BYTES = 16 << 20
SUFFIX_WORDS = 3  # words that the jump table looks at
TABLE_BITS = 20
LANE_WORDS = 256


def _suffix_slots(codes: np.ndarray, end: np.ndarray, count: int) -> np.ndarray:
    """Table slot of the ``count`` words that end at each position of ``end``."""
    slot = codes[end]
    for back in range(1, count):
        slot = mix(slot) + codes[end - back]
    return (mix(slot) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


@dataclass
class PatternTable:
    """Patterns of one length, sorted by the slot of their last words."""

    patterns: np.ndarray  # pattern x word hashes
    suffix: int
    jump: np.ndarray
    bucket: np.ndarray  # patterns[bucket[s]:bucket[s + 1]] end in slot s

    @classmethod
    def build(cls, patterns: np.ndarray) -> tuple[PatternTable, np.ndarray]:
        """The table, and the order in which it holds the given patterns."""
        length = patterns.shape[1]
        suffix = min(SUFFIX_WORDS, length)
        flat, first = patterns.ravel(), np.arange(len(patterns)) * length
        jump = np.full(1 << TABLE_BITS, length - suffix + 1, dtype=np.int16)
        for end in range(suffix - 1, length):
            slots = _suffix_slots(flat, first + end, suffix)
            jump[slots] = np.minimum(jump[slots], length - 1 - end)
        last = _suffix_slots(flat, first + length - 1, suffix)
        order = np.argsort(last, kind="stable")
        return cls(patterns[order], suffix, jump, np.searchsorted(last[order], np.arange((1 << TABLE_BITS) + 1))), order

    def search(self, codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first word, pattern) of every occurrence in texts of words ``first[i]:first[i + 1]``."""
        length = self.patterns.shape[1]
        begin, stop = first[:-1] + length - 1, first[1:]
        lanes = np.maximum(-(-(stop - begin) // LANE_WORDS), 0)
        nth = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = np.repeat(begin, lanes) + nth * LANE_WORDS
        stop = np.minimum(at + LANE_WORDS, np.repeat(stop, lanes))
        ends = []
        while len(at):
            jump = self.jump[_suffix_slots(codes, at, self.suffix)]
            ends.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        end = np.concatenate(ends) if ends else np.empty(0, dtype=np.int64)
        slots = _suffix_slots(codes, end, self.suffix)
        low, count = self.bucket[slots], self.bucket[slots + 1] - self.bucket[slots]
        pattern = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        start = np.repeat(end - length + 1, count)
        for word in range(length):
            same = codes[start + word] == self.patterns[pattern, word]
            start, pattern = start[same], pattern[same]
        return start, pattern


@dataclass
class PatternBlock:
    """Tables by pattern length, with the items of every pattern."""

    tables: list[tuple[PatternTable, list[list[str]]]]

    @classmethod
    def build(cls, items: list[tuple[str | None, str]], window: int) -> PatternBlock:
        owners: dict[bytes, set[str]] = {}
        for (item, _), codes in zip(items, _item_words([text for _, text in items])):
            for start in range(max(len(codes) - window + 1, min(len(codes), 1))):
                owners.setdefault(codes[start:start + window].tobytes(), set()).update(() if item is None else (item,))
        tables = []
        for length in sorted({len(p) // 8 for p in owners}):
            own = [p for p in owners if len(p) // 8 == length]
            table, order = PatternTable.build(np.frombuffer(b"".join(own), dtype=np.uint64).reshape(-1, length))
            tables.append((table, [sorted(owners[own[i]]) for i in order]))
        return cls(tables)


def _item_words(texts: list[str]) -> Iterator[np.ndarray]:
    for chunk in chunks(pa.array(texts, pa.string())):
        found = words(chunk, ALPHANUMERIC, ASCII_LOWER)
        for i in range(chunk.rows):
            yield found.hash[found.first[i]:found.first[i + 1]]


def pattern_blocks(items: DataFrame, window: int, block_bytes: int, id_column: str, text_column: str) -> Iterator[PatternBlock]:
    """Read the items a partition at a time and build a table for every ``block_bytes`` of text."""
    block, held = [], 0
    rows = items.select(F.col(id_column).cast("string").alias("i"), F.col(text_column).alias("t")).where("t is not null")
    for row in rows.toLocalIterator():
        block.append((row.i, row.t))
        held += len(row.t)
        if held >= block_bytes:
            yield PatternBlock.build(block, window)
            block, held = [], 0
    if block:
        yield PatternBlock.build(block, window)


def overlaps(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES,
             id_column: str = "doc_id", text_column: str = "text", item_id_column: str = "item_id",
             item_text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_hit`` (words inside any occurrence) and
    ``items`` (sorted ids, as text, of the items with an occurrence)."""
    spark = docs.sparkSession
    share_code(spark)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.lit(0).cast("long").alias("n_words"),
                       F.array().cast("array<long>").alias("starts"), F.array().cast("array<long>").alias("ends"),
                       F.array().cast("array<string>").alias("items"))
    schema = rows.schema
    blocks = pattern_blocks(items, window, block_bytes, item_id_column, item_text_column)
    block = next(blocks, PatternBlock([]))
    while block is not None:
        following = next(blocks, None)
        rows = rows.mapInArrow(_searcher(spark.sparkContext.broadcast(block), keep_text=following is not None), schema)
        block = following
    spans = F.array_sort(F.arrays_zip("starts", "ends"))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    covered = F.aggregate(spans, start, lambda s, x: F.struct(
        (s["n"] + F.greatest(x["ends"] - F.greatest(x["starts"], s["end"]), F.lit(0))).alias("n"),
        F.greatest(s["end"], x["ends"]).alias("end")), lambda s: s["n"])
    return rows.select(F.col("id").alias(id_column), "n_words", covered.alias("n_hit"),
                       F.array_sort(F.array_distinct("items")).alias("items"))


def _searcher(block, keep_text: bool):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros(len(batch), dtype=np.int64)
            starts, ends, items = (batch.column(i).to_pylist() for i in (3, 4, 5))
            for chunk in chunks(batch.column(1)):
                found = words(chunk, ALPHANUMERIC, ASCII_LOWER)
                counts[chunk.first:chunk.first + chunk.rows] = np.diff(found.first)
                for table, owners in block.value.tables:
                    start, pattern = table.search(found.hash, found.first)
                    text = np.searchsorted(found.first, start, side="right") - 1
                    for row, at, p in zip((text + chunk.first).tolist(), (start - found.first[text]).tolist(), pattern.tolist()):
                        starts[row].append(at)
                        ends[row].append(at + table.patterns.shape[1])
                        items[row].extend(owners[p])
            text = batch.column(1) if keep_text else pa.nulls(len(batch), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), text, pa.array(counts), pa.array(starts, pa.list_(pa.int64())),
                 pa.array(ends, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))],
                names=["id", "text", "n_words", "starts", "ends", "items"])

    return search
