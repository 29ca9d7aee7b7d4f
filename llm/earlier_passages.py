"""Remove byte strings that occurred earlier in the corpus, with a family of suffix arrays.

Every string of ``length`` bytes that also starts earlier (in a document with a smaller id, or before in
the same document) is removed; its first occurrence stays.  Matches never cross documents.

1. Of every string of that length one short run of bytes, its least by hash, serves as *key*.  Equal
   strings have equal keys at equal places, so a string whose key occurs once in the corpus is new.
   About one byte in 35 begins a key, and these are all that is counted.
2. Where a key repeats, the strings around it are cut out as one *stretch* of text.  Stretches are dealt
   out by key and sorted by place in the corpus, so that a task meets each key's strings in order.
3. The task indexes them in a family of suffix arrays (:class:`SuffixLevels`): each new batch is sorted,
   scanned against the levels already there, and what is new in it becomes a level of its own; levels of
   about equal size merge.  Strings found in a level, or earlier in the batch, are removed.

Whole copies of earlier documents are told by a 128-bit hash and leave first.  Copies of a stretch within
one chunk of text collapse before they are dealt out.  A key with very many
stretches is lengthened to the whole string, which spreads it over tasks.  The index holds one key's new
strings at a time.

Null and empty texts have no bytes.  Documents with null ids come last.  Of different texts under one id
the order is fixed by their hashes; of rows that repeat id and text, the first one counts as the
original and the others as later copies.  Very long texts are worked through in parts.  Other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from llm.arrow_rows import batches_of, rows_of
from llm.tables import share_code, stored
from llm.text_arrays import BYTE_CODES, chunks, mix, span_hashes

PLACE_BITS = np.uint64(28)  # of a byte's number within a part, beside the hash that ranks keys
PART_BYTES = 1 << 20


@dataclass(frozen=True)
class EarlierSettings:
    length: int = 100
    #: Bytes of a key, a multiple of eight.
    key: int = 32
    #: A key that occurs more often is lengthened to the whole string.
    common: int = 20_000


@dataclass
class Part:
    """Neighbouring texts, or a part of one: ``row[i]`` is the number of text ``i`` in its column and
    ``base[i]`` the number of bytes of it that lie before this part."""

    data: np.ndarray
    offsets: np.ndarray
    row: np.ndarray
    base: np.ndarray


@dataclass
class Stretches:
    """Neighbouring strings with one key: hash of the key, text of the part, and first bytes of the
    first and last string, all within the part."""

    key: np.ndarray
    text: np.ndarray
    first: np.ndarray
    last: np.ndarray


def parts(column: pa.Array, overlap: int, max_bytes: int = PART_BYTES) -> Iterator[Part]:
    """A text column in parts of bounded size.  Parts of one text overlap by ``overlap`` bytes."""
    for chunk in chunks(column, max_bytes):
        if len(chunk.data) <= max_bytes:
            yield Part(chunk.data, chunk.offsets, chunk.first + np.arange(chunk.rows), np.zeros(chunk.rows, dtype=np.int64))
            continue
        for at in range(0, len(chunk.data) - overlap, max_bytes):
            data = chunk.data[at:at + max_bytes + overlap]
            yield Part(data, np.array([0, len(data)]), np.array([chunk.first]), np.array([at]))


def key_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of every run of ``size`` bytes."""
    count = len(data) - size + 1
    eight = np.empty(len(data) - 7, dtype=np.uint64)  # the eight bytes from each place on, as a number
    for shift in range(min(8, len(eight))):
        whole = (len(data) - shift) // 8
        eight[shift::8] = np.frombuffer(data[shift:shift + 8 * whole].tobytes(), dtype=np.uint64)
    eight *= BYTE_CODES[0]
    eight ^= eight >> np.uint64(31)
    total = eight[:count] * BYTE_CODES[1]
    for at in range(8, size, 8):
        total += eight[at:at + count] * BYTE_CODES[at]
    return mix(total)


def stretches(part: Part, settings: EarlierSettings) -> Stretches:
    long = np.flatnonzero(np.diff(part.offsets) >= settings.length)
    if not len(long):
        return Stretches(np.empty(0, np.uint64), long, long, long)
    hashes = key_hashes(part.data, settings.key)
    least = ((hashes >> PLACE_BITS) << PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    choices, span = settings.length - settings.key + 1, 1
    while 2 * span <= choices:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    count = len(part.data) - settings.length + 1
    chosen = np.minimum(least[:count], least[choices - span:choices - span + count])
    new = np.ones(count, dtype=bool)
    new[1:] = chosen[1:] != chosen[:-1]
    new[part.offsets[long]] = True
    first = np.flatnonzero(new)
    text = long[np.searchsorted(part.offsets[long], first, side="right") - 1]
    final = part.offsets[text + 1] - settings.length  # the last string of the text; those after it cross its end
    last = np.minimum(np.append(first[1:], count) - 1, final)
    inside = (first >= part.offsets[text]) & (first <= final)
    first, place = first[inside], (chosen[first[inside]] & np.uint64((1 << 28) - 1)).astype(np.int64)
    return Stretches(hashes[place], text[inside], first, last[inside])


class SuffixLevels:
    """Strings of one length that were seen so far, as sorted arrays of geometrically growing size."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def holds(self, strings: np.ndarray) -> np.ndarray:
        """Which of the sorted ``strings`` stand in any level."""
        found = np.zeros(len(strings), dtype=bool)
        for level in self.levels:
            at = np.minimum(np.searchsorted(level, strings), len(level) - 1)
            found |= level[at] == strings
        return found

    def add(self, strings: np.ndarray) -> None:
        """Take in new strings, sorted and without repeats."""
        if len(strings):
            self.levels.append(strings)
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            merged = np.concatenate([self.levels.pop(), self.levels.pop()])
            merged.sort(kind="stable")  # merges the two runs
            self.levels.append(merged)


def strings_at(data: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """The strings of ``length`` bytes from the given places, comparable as a whole."""
    if not len(first):
        return np.empty(0, dtype=f"S{length}")
    return np.lib.stride_tricks.sliding_window_view(data, length)[first].view(f"S{length}").ravel()


class KeyedScan:
    """Scans stretches that come sorted by key and place, batch by batch, for strings seen before."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.key: int | None = None  # whose strings the levels hold
        self.seen = SuffixLevels()

    def repeated(self, key: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(stretch, string within it) of all strings that occurred before."""
        sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
        [chunk] = chunks(texts, 1 << 62, 1 << 62)
        # Stretches that are equal as a whole need no look at their strings.
        whole = mix(span_hashes(BYTE_CODES[chunk.data], chunk.offsets[:-1], chunk.offsets[1:]) ^ mix(key.view(np.uint64)))
        original = np.zeros(len(key), dtype=bool)
        original[np.unique(whole, return_index=True)[1]] = True
        _, group, members = np.unique(key[original], return_inverse=True, return_counts=True)
        known, last = key[original] == self.key, key[original] == key[-1]
        rivals = np.flatnonzero(original)[(members[group] > 1) | known | last]

        counts = sizes[rivals] - self.length + 1
        stretch = np.repeat(rivals, counts)
        string = np.arange(len(stretch)) - np.repeat(np.cumsum(counts) - counts, counts)
        strings = strings_at(chunk.data, chunk.offsets[stretch] + string, self.length)
        order = np.argsort(strings, kind="stable")
        ordered, own = strings[order], key[stretch[order]]
        again = np.zeros(len(order), dtype=bool)
        again[1:] = ordered[1:] == ordered[:-1]
        again |= (own == self.key) & self.seen.holds(ordered)
        if key[-1] != self.key:
            self.key, self.seen = int(key[-1]), SuffixLevels()
        self.seen.add(ordered[~again & (own == self.key)])

        copies = np.flatnonzero(~original)
        counts = sizes[copies] - self.length + 1
        copied = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        found = np.concatenate([stretch[order[again]], np.repeat(copies, counts)])
        place = np.concatenate([string[order[again]], copied])
        order = np.lexsort((place, found))
        return found[order], place[order]


def covered(row: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of the bytes that strings cover, one range for each run of neighbours."""
    if not len(row):
        return row, first, first
    new = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (first[1:] != first[:-1] + 1))))
    return row[new], first[new], first[np.append(new[1:], len(row)) - 1] + length


def without_earlier(docs: DataFrame, settings: EarlierSettings = EarlierSettings(), id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept``,
    the bytes left."""
    share_code(docs.sparkSession)
    length = settings.length
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"),
                        F.xxhash64(id_column, text_column).alias("row"))
    id_type = texts.schema["id"].dataType.simpleString()

    def find_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).to_numpy()
            for part in parts(batch.column(0), length - 1):
                found = stretches(part, settings)
                yield pa.RecordBatch.from_arrays([pa.array(found.key.view(np.int64)), pa.array(rows[part.row[found.text]])], names=["key", "row"])

    keys = texts.select("text", "row").mapInArrow(find_keys, "key long, row long")
    repeated = keys.groupBy("key").count().where("count > 1")
    common = F.col("count") > settings.common
    sites = stored(keys.join(repeated, "key").groupBy("row").agg(
        F.collect_set(F.when(~common, F.col("key"))).alias("keys"), F.collect_set(F.when(common, F.col("key"))).alias("common_keys")), "repeated-keys")

    # Documents with the whole text of an earlier one go as a whole, and need no look at their strings.
    same_text = [F.xxhash64("text").alias("low"), F.xxhash64(F.lit(1), "text").alias("high")]
    place = F.struct(F.col("id").isNull().alias("last"), "id", "row")
    named = texts.select(*same_text, place.alias("place"), F.octet_length("text").cast("long").alias("end")).where(F.col("end") >= length)
    firsts = named.groupBy("low", "high").agg(F.min("place").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    later = stored(named.join(firsts, ["low", "high"]).where(~F.col("place").eqNullSafe(F.col("first"))).select("place.row", "end").distinct(), "later-copies")
    sites = sites.join(later, "row", "left_anti")

    # Rows that repeat id and text are numbered; the numbers above 1 are copies as a whole.
    numbered = texts.withColumn("copy", F.row_number().over(Window.partitionBy("row").orderBy("row")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.equal(batch.column("copy"), 1))
            order = pc.sort_indices(batch.select(["id", "row"]), sort_keys=[("id", "ascending"), ("row", "ascending")]).to_numpy()
            rank = np.empty(len(order), dtype=np.int64)
            rank[order] = np.arange(len(order))
            rows = batch.column("row").to_numpy()
            for part in parts(batch.column("text"), length - 1):
                found = stretches(part, settings)
                wanted = [_among(found, part, batch.column(name)) for name in ("keys", "common_keys")]
                first, last, key = found.first, found.last, found.key
                for own, single in zip(wanted, (False, True)):
                    text, begin, end, keyed = found.text[own], first[own], last[own], key[own]
                    if single:  # every string for itself, keyed by all its bytes
                        counts = end - begin + 1
                        text, begin = np.repeat(text, counts), np.repeat(begin - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                        end = begin
                    whole = span_hashes(BYTE_CODES[part.data], begin, end + length) if len(begin) else keyed
                    keyed = whole if single else keyed
                    place = begin - part.offsets[text] + part.base[text]
                    source = part.row[text]
                    order = np.lexsort((place, rank[source]))
                    original = np.zeros(len(order), dtype=bool)
                    original[order[np.unique(mix(whole[order]) ^ keyed[order], return_index=True)[1]]] = True
                    yield from _stretch_batches(part, batch, rows, source, place, begin, end, keyed, original, length)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanned = KeyedScan(length)
        for batch in batches:
            done = batch.filter(pc.is_null(batch.column("text")))
            yield pa.RecordBatch.from_arrays([done.column(name) for name in ("row", "start", "end")], names=["row", "start", "end"])
            batch = batch.filter(pc.is_valid(batch.column("text")))
            if batch.num_rows:
                stretch, string = scanned.repeated(batch.column("key").to_numpy(), batch.column("text"))
                found = covered(stretch, batch.column("start").to_numpy()[stretch] + string, length)
                yield pa.RecordBatch.from_arrays([pa.array(batch.column("row").to_numpy()[found[0]]), pa.array(found[1]), pa.array(found[2])],
                                                 names=["row", "start", "end"])

    held = (numbered.join(sites, "row").select("id", "row", "copy", "text", "keys", "common_keys")
            .mapInArrow(cut, f"key long, id {id_type}, row long, start long, end long, text binary"))
    ranges = (held.repartition("key").sortWithinPartitions("key", F.col("id").asc_nulls_last(), "row", "start")
              .mapInArrow(scan, "row long, start long, end long"))
    ranges = ranges.unionByName(later.select("row", F.lit(0).cast("long").alias("start"), "end"))
    ranges = ranges.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([batch.schema.field("id"), *((name, pa.int64()) for name in ("n_bytes", "n_removed", "n_spans")), ("kept", pa.binary())])

            def documents() -> Iterator[tuple]:
                for own_id, text, copy, starts, ends in rows_of([batch], "id", "text", "copy", "start", "end"):
                    text = text or b""
                    if copy > 1 and len(text) >= length:
                        starts, ends = [0], [len(text)]
                    left, at, spans = [], 0, 0
                    for start, end in sorted(zip(starts or (), ends or ())):
                        if start > at or spans == 0:
                            left.append(text[at:start])
                            spans += 1
                        at = max(at, end)
                    left.append(text[at:])
                    kept = b"".join(left)
                    yield own_id, len(text), len(text) - len(kept), spans, kept

            yield from batches_of(documents(), schema, sized=4)

    return (numbered.join(ranges, "row", "left").select("id", "text", "copy", "ranges.start", "ranges.end")
            .mapInArrow(keep, f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_column))


def _among(found: Stretches, part: Part, listed: pa.Array) -> np.ndarray:
    """Which stretches have their key in the list of their text's row."""
    lists = listed.take(pa.array(part.row))
    text = np.repeat(np.arange(len(part.row)), lists.value_lengths().to_numpy()).astype(np.uint64)
    wanted = mix(lists.flatten().to_numpy().astype(np.int64).view(np.uint64)) + text
    return np.flatnonzero(np.isin(mix(found.key) + found.text.astype(np.uint64), wanted))


def _stretch_batches(part: Part, batch: pa.RecordBatch, rows: np.ndarray, source: np.ndarray, place: np.ndarray, begin: np.ndarray,
                     end: np.ndarray, key: np.ndarray, original: np.ndarray, length: int) -> Iterator[pa.RecordBatch]:
    """Originals with their text; of copies only the bytes they cover, keyed by row."""
    names = ["key", "id", "row", "start", "end", "text"]
    counts = np.where(original, 0, end - begin + 1)
    each = np.repeat(np.arange(len(counts)), counts)
    string = place[each] + np.arange(len(each)) - np.repeat(np.cumsum(counts) - counts, counts)
    order = np.lexsort((string, source[each]))
    copied, start, stop = covered(source[each][order], string[order], length)
    row = pa.array(rows[copied])
    yield pa.RecordBatch.from_arrays([row, batch.column("id").take(pa.array(copied)), row, pa.array(start), pa.array(stop),
                                      pa.nulls(len(copied), pa.binary())], names=names)
    data = part.data.tobytes()
    kept = np.flatnonzero(original)
    for at in range(0, len(kept), 10_000):
        own = kept[at:at + 10_000]
        texts = [data[a:b] for a, b in zip(begin[own].tolist(), (end[own] + length).tolist())]
        yield pa.RecordBatch.from_arrays([
            pa.array(key[own].view(np.int64)), batch.column("id").take(pa.array(source[own])), pa.array(rows[source[own]]),
            pa.array(place[own]), pa.array(place[own] + end[own] - begin[own] + length), pa.array(texts, pa.binary())], names=names)
