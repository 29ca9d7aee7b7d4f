"""Join documents whose sets of word n-grams have a Jaccard similarity of at least a threshold.

Candidates come from partition signatures (PartEnum).  Sets are put in bands by size, so that similar
sets share a band or lie in neighbouring ones.  Within a band two similar sets differ in at most
``k`` n-grams.  The n-grams' domain is cut into ``n > k`` parts: at least ``n - k`` parts hold the
same n-grams in both sets, and each such part gives both sets the same signature.  Of its parts a set
signs only the ``k + 1`` fullest.  That loses nothing: the fullest of the equal parts is among them
in both sets, and it spares signatures that rest on one or two common n-grams.

The least set of those that share a signature is their hub, so two similar sets always have a hub in
common.  Around each hub similar sets are found exactly, by comparing those that share one of their
rarest n-grams.  Large groups are compared block by block.  Equal sets count as one throughout, so
copies cost nothing more.  No task holds more than two blocks, and nothing but counts reaches Spark's
driver.

Texts are lower-cased (A-Z).  A text with fewer words than an n-gram has one n-gram, all of it.  Null
and empty texts have none and are linked with nothing.  Rows repeated under one id are linked with
each other; rows with a null id are judged, but never name a component unless all its ids are null.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from llm.components import connected_components
from llm.tables import share_code, stored
from llm.text_arrays import ASCII_LOWER, Chunk, chunks, mix, span_hashes, windows, words

HASH_BITS = 50  # of an n-gram; the rest of a number names its text within a chunk
REMEMBERED_SETS = 1 << 20


@dataclass(frozen=True)
class SimilaritySettings:
    ngram_words: int = 5
    percent: int = 80
    #: N-grams that one comparison task holds at most from each of two blocks.
    block_ngrams: int = 1_000_000


def ngram_sets(chunk: Chunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of every text, sorted, and the bounds of each text's own."""
    found = words(chunk, fold=ASCII_LOWER)
    begin, codes = windows(found, size)
    short = np.flatnonzero((np.diff(found.first) > 0) & (np.diff(found.first) < size))
    text = np.concatenate((np.searchsorted(found.first, begin, side="right") - 1, short)).astype(np.uint64)
    codes = np.concatenate((codes, span_hashes(found.hash, found.first[short], found.first[short + 1])))
    keys = np.sort((text << np.uint64(HASH_BITS)) | (codes >> np.uint64(64 - HASH_BITS)))
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
    bounds = np.searchsorted(keys, np.arange(chunk.rows + 1, dtype=np.uint64) << np.uint64(HASH_BITS))
    return keys & np.uint64((1 << HASH_BITS) - 1), bounds


def set_names(ngrams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit name for every set, equal for equal sets."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(ngrams + np.uint64(1)), dtype=np.uint64)))
    return mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def size_bands(largest: int, percent: int) -> np.ndarray:
    """Least size of every band up to ``largest``, and the first two beyond it."""
    begin = [1]
    while begin[-1] <= largest or len(begin) < 3:
        begin.append(begin[-1] * 100 // percent + 1)
    return np.array([*begin, begin[-1] * 100 // percent + 1])


def signatures(ngrams: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(signature, set) of sets given by their n-grams."""
    sizes = np.diff(bounds)
    begin = size_bands(int(sizes.max(initial=1)), percent)
    differ = (100 - percent) * 2 * (begin[1:] - 1) // (100 + percent)
    parts_of = -(-3 * (differ + 1) // 2)
    spread = mix(ngrams + np.uint64(77))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    out, sets = [], []
    for further in (0, 1):
        band = np.searchsorted(begin, sizes, side="right") - 1 + further
        parts = np.where(sizes > 0, parts_of[np.minimum(band, len(parts_of) - 1)], 0)
        first = np.concatenate(([0], np.cumsum(parts)))
        cell = first[owner] + (((spread >> np.uint64(32)) * parts[owner].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        total = np.zeros(first[-1], dtype=np.uint64)
        np.add.at(total, cell, spread)
        held = np.bincount(cell, minlength=first[-1])
        own = np.repeat(np.arange(len(sizes)), parts)
        part = np.arange(first[-1]) - first[own]
        fullest = np.lexsort((mix(total), -held, own))
        kept = fullest[part <= differ[np.minimum(band, len(differ) - 1)][own]]
        place = mix((band[own[kept]].astype(np.uint64) << np.uint64(40)) + part[kept].astype(np.uint64) + np.uint64(1))
        out.append(mix(mix(total[kept]) + place))
        sets.append(own[kept])
    return np.concatenate(out).view(np.int64), np.concatenate(sets)


def similar_sets(ngrams: np.ndarray, bounds: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join similar sets into their components, found exactly.

    Two similar sets share one of their rarest n-grams: the first ``size - ceil(size * percent) + 1``
    when all are ordered by how many sets hold them.  Sets already joined are not compared again.
    """
    sizes = np.diff(bounds)
    count = len(sizes)
    _, token, held = np.unique(ngrams, return_inverse=True, return_counts=True)
    rank = np.empty(len(held), dtype=np.int64)
    rank[np.argsort(held, kind="stable")] = np.arange(len(held))
    owner = np.repeat(np.arange(count), sizes)
    order = np.lexsort((rank[token], owner))
    token = token[order]
    prefix = sizes + (-sizes * percent // 100) + 1
    rare = np.flatnonzero((np.arange(len(token)) - bounds[owner] < prefix[owner]) & (held[token] > 1))
    by_token = rare[np.lexsort((owner[rare], token[rare]))]
    posted = owner[by_token]
    post_first = np.searchsorted(token[by_token], np.arange(len(held) + 1))
    rare_first = np.searchsorted(owner[rare], np.arange(count + 1))
    component, links = np.arange(count), []
    marked = np.zeros(len(held), dtype=bool)
    for one in range(count):
        own = token[rare[rare_first[one]:rare_first[one + 1]]]
        if not len(own):
            continue
        others = np.unique(np.concatenate([posted[post_first[t]:post_first[t + 1]] for t in own]))
        others = others[(others < one) & (100 * np.minimum(sizes[others], sizes[one]) >= percent * np.maximum(sizes[others], sizes[one]))]
        others = others[component[others] != component[one]]
        if not len(others):
            continue
        marked[token[bounds[one]:bounds[one + 1]]] = True
        while len(others):
            part, others = others[:32], others[32:]
            common = np.array([np.count_nonzero(marked[token[bounds[o]:bounds[o + 1]]]) for o in part])
            for other in part[100 * common >= percent * (sizes[part] + sizes[one] - common)]:
                if component[other] != component[one]:
                    component[component == component[other]] = component[one]
                    links.append((one, int(other)))
            others = others[component[others] != component[one]]
        marked[token[bounds[one]:bounds[one + 1]]] = False
    return links


def similar_groups(docs: DataFrame, settings: SimilaritySettings = SimilaritySettings(), id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` (size of its set) and ``component_id``, the least
    id that it reaches over links between similar documents, its own included."""
    own = _components(docs, settings, id_column, text_column)
    least = own.where("size > 0").groupBy("component").agg(F.min("id").alias("least_id"))
    return own.join(least, "component", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("least_id")).otherwise(F.col("id")).alias("component_id"))


def _components(docs: DataFrame, settings: SimilaritySettings, id_column: str, text_column: str) -> DataFrame:
    """One row per document: id, hash of its text, name and size of its set, and its component."""
    share_code(docs.sparkSession)
    size, percent = settings.ngram_words, settings.percent
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.dtypes[0][1]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sizes = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for chunk in chunks(batch.column(1)):
                ngrams, bounds = ngram_sets(chunk, size)
                names.append(set_names(ngrams, bounds))
                sizes.append(np.diff(bounds))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(np.concatenate(names)), pa.array(np.concatenate(sizes))],
                                             names=["id", "text_hash", "node", "size"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies sign once in a task; forgetting some only repeats rows
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                ngrams, bounds = ngram_sets(chunk, size)
                names = set_names(ngrams, bounds)
                new = np.array([not (n in seen or seen.add(n)) for n in names.tolist()], dtype=bool)
                if len(seen) > REMEMBERED_SETS:
                    seen.clear()
                kept = np.repeat(new, np.diff(bounds))
                ngrams, bounds = ngrams[kept], np.concatenate(([0], np.cumsum(np.diff(bounds)[new])))
                found, owner = signatures(ngrams, bounds, percent)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(names[new][owner])], names=["signature", "node"])

    hashed = texts.select("id", "text", F.xxhash64("text").alias("text_hash"))
    sets = stored(hashed.mapInArrow(describe, f"id {id_type}, text_hash long, node long, size long"), "sets")
    signed = texts.select("id", "text").mapInArrow(sign, "signature long, node long")
    hub = F.min("node").over(Window.partitionBy("signature"))
    edges = stored(signed.withColumn("hub", hub).where("node <> hub").select("node", "hub").distinct(), "shared-signatures")
    joined = connected_components(_similar_around_hubs(texts, sets, edges, settings))

    return sets.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _similar_around_hubs(texts: DataFrame, sets: DataFrame, edges: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Similar sets among those that ``edges`` tie to one hub, as links that join them."""
    percent, room = settings.percent, settings.block_ngrams
    # One document stands for all with the same set.
    members = (sets.groupBy("node").agg(F.min("size").alias("size"), F.min(F.struct("id", "text_hash")).alias("first"))
               .select("node", "size", F.col("first.id").alias("member"), F.col("first.text_hash").alias("text_hash")))
    around = edges.select("node", "hub").union(edges.select("hub", "hub")).distinct().join(members, "node")
    weights = stored(around.groupBy("hub").agg(F.sum("size").alias("weight")), "hubs")
    total = weights.agg(F.sum("weight")).first()[0] or 0
    blocks = F.ceil(F.col("weight") / room)
    members = around.join(weights, "hub").groupBy("node", "member", "text_hash").agg(F.collect_list(F.struct(
        "hub", blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).alias("block"))).alias("hubs"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("hub", "ascending"), ("node", "ascending")])
        hub, node = table["hub"].to_numpy(), table["node"].to_numpy()
        found = [ngram_sets(chunk, settings.ngram_words) for chunk in chunks(table["text"])]
        ngrams = np.concatenate([own for own, _ in found])
        sizes = np.concatenate([np.diff(bounds) for _, bounds in found])
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        cuts = np.concatenate(([0], np.flatnonzero(hub[1:] != hub[:-1]) + 1, [len(node)]))
        pairs = [(node[low + a], node[low + b]) for low, high in zip(cuts[:-1], cuts[1:])
                 for a, b in similar_sets(ngrams[bounds[low]:bounds[high]], bounds[low:high + 1] - bounds[low], percent)]
        a, b = zip(*pairs) if pairs else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    # Texts travel rather than their n-grams: they take less than half the room.  Another text under
    # the same id has another set and drops out.
    held = (texts.join(members, F.col("id").eqNullSafe(F.col("member")) & (F.xxhash64("text") == F.col("text_hash")))
            .select("text", "node", F.inline("hubs")))
    # Small groups share tasks; a group of several blocks gets a task for each pair of them.
    placed = held.select("node", "text", "hub", "blocks", "block", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("other"))
    shared = F.pmod(F.xxhash64("hub"), F.lit(total // room + 1))
    task = F.when(F.col("blocks") == 1, F.struct(shared.alias("group"), F.lit(-1).cast("long").alias("low"), F.lit(-1).cast("long").alias("high"))) \
        .otherwise(F.struct(F.col("hub").alias("group"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    return placed.select(task.alias("task"), "node", "hub", "text").groupBy("task").applyInArrow(compare, "a long, b long")


def without_similar(docs: DataFrame, settings: SimilaritySettings = SimilaritySettings(), id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row of each component, the one with the least id, with all its columns; null ids come last.
    Texts without words all stay, but rows with the same id and text count as one."""
    own = _components(docs, settings, id_column, text_column)
    key = F.struct("id", "text_hash").alias("_key")
    first = F.min(F.struct(F.col("id").isNull(), key)).alias("first")
    kept = (own.where("size > 0").groupBy("component").agg(first).select("first._key")
            .union(own.where("size = 0").select(key).distinct()))
    # Repeated rows collapse before the shuffle that the join needs anyway.
    rows = (docs.groupBy(F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")).alias("_key"))
            .agg(F.min(F.struct(*docs.columns)).alias("_row")))
    return rows.join(kept, "_key", "left_semi").select("_row.*")
