"""Mix sources to target weights in fixed-length blocks of words.

The words of each source form one long stream, cut into blocks of equal length (the last one of a
source is shorter).  Every output shard draws how many blocks it takes from each source from a
multinomial distribution over what the targets still ask for.  The n-th draw of a source maps
through a pseudorandom permutation of its block numbers to a block, so a source is used up evenly
before any block comes again, and no index of blocks is ever sorted or sent around.

Null and empty texts have no words and are never taken.  A null source is a source of its own, last
in order.  Repeated rows are documents of their own, whatever their ids.  The result depends on the rows and the seed
alone, not on partitions.  Sources are few: one row for each passes through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
BEFORE_WORD = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"
STREAM_PARTS = 1024  # parts of a source whose words are counted off side by side
PERMUTATION_ROUNDS = 24


@dataclass(frozen=True)
class MixSettings:
    """``weights`` go to the sources in code point order, repeating; ``share`` is the size of the
    mix against all words; no source gives more than ``max_repeats`` times its words."""

    weights: tuple[float, ...] = (5, 2, 1)
    share: float = 1.5
    max_repeats: int = 2
    block_words: int = 2048
    shard_blocks: int = 4096
    seed: int = 17


def target_words(sizes: list[int], settings: MixSettings) -> list[float]:
    """Words to take from each source: shares by weight, cut at ``max_repeats`` times its size, the
    excess shared out again among the others."""
    limits = [settings.max_repeats * size for size in sizes]
    weights = [settings.weights[i % len(settings.weights)] for i in range(len(sizes))]
    targets = [0.0] * len(sizes)
    open_sources = set(range(len(sizes)))
    left = settings.share * sum(sizes)
    while open_sources:
        total = sum(weights[i] for i in open_sources)
        full = {i for i in open_sources if left * weights[i] / total > limits[i]}
        if not full:
            for i in open_sources:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = float(limits[i])
        left -= sum(limits[i] for i in full)
        open_sources -= full
    return targets


def shard_draws(blocks: list[int], shard_blocks: int, seed: int) -> list[tuple[int, int, int, int]]:
    """(shard, source, first draw, draws): how many blocks each shard takes from each source, so
    that source ``i`` gives ``blocks[i]`` in all."""
    rng = np.random.default_rng(seed)
    left = np.array(blocks, dtype=np.int64)
    drawn = np.zeros_like(left)
    out, shard = [], 0
    while left.sum() > 0:
        room = min(shard_blocks, int(left.sum()))
        counts = np.zeros_like(left)
        while counts.sum() < room:  # draws beyond what a source still owes are drawn again
            still = left - counts
            counts += np.minimum(rng.multinomial(room - counts.sum(), still / still.sum()), still)
        out += [(shard, i, int(drawn[i]), int(n)) for i, n in enumerate(counts) if n]
        drawn += counts
        left -= counts
        shard += 1
    return out


def row_key(id_column: str, text_column: str) -> Column:
    """128 bits that tell rows apart by id and text, also where ids are null or repeated."""
    return F.struct(F.xxhash64(id_column, text_column).alias("low"), F.xxhash64(F.lit(1), id_column, text_column).alias("high"))


def permuted(index: Column, size: Column, seed: int, *keys: Column) -> Column:
    """A keyed pseudorandom permutation of ``0 .. size - 1`` (swap-or-not shuffle)."""

    def swap(x: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(F.lit(seed), *keys, r), size) - x, size)
        coin = F.xxhash64(F.lit(seed + 1), *keys, r, F.greatest(x, partner))
        return F.when(coin.bitwiseAND(F.lit(1)) == 1, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(0), F.lit(PERMUTATION_ROUNDS - 1)), index, swap)


@dataclass(frozen=True)
class Mix:
    """``documents``: one row per document with its place in its source's stream and the source's
    target.  ``pieces``: which words of which document stand in which block of which shard."""

    documents: DataFrame
    pieces: DataFrame


def mix_sources(docs: DataFrame, settings: MixSettings = MixSettings(), id_column: str = "doc_id",
                text_column: str = "text", source_column: str = "source") -> Mix:
    """Plan the mix of all documents.

    ``documents`` has id, row, source, size, source_number, source_size, target and begin; ``pieces``
    has shard, position (order within the shard), source_number, block, begin, id, row, first_word,
    n_words.  ``row`` stands for id and text together.
    """
    spark = docs.sparkSession
    length = settings.block_words
    size = F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long")
    row = row_key(id_column, text_column)
    sized = stored(docs.select(F.col(id_column).alias("id"), row.alias("row"), F.col(source_column).cast("string").alias("source"),
                               size.alias("size"), F.pmod(row["low"], F.lit(STREAM_PARTS)).alias("part")), "mix-sizes")

    totals = sorted(((r.source, r.size) for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()),
                    key=lambda x: (x[0] is None, x[0] or ""))
    targets = target_words([n for _, n in totals], settings)
    blocks_taken, rows = [], []
    for number, ((source, words), target) in enumerate(zip(totals, targets)):
        full, rest = divmod(words, length)
        per_pass = full + (rest > 0)
        passes, remainder = divmod(int(target), words) if words else (0, 0)
        taken = passes * per_pass + min(-(-remainder // length), per_pass)
        # The last block is cut so that the source meets its target to the word.
        cut = remainder - (taken - 1 - passes * per_pass) * length if remainder else length
        blocks_taken.append(taken)
        rows.append((number, source, words, target, full, per_pass, taken, cut))
    sources = spark.createDataFrame(rows, "source_number int, source string, source_size long, target double,"
                                          " full_blocks long, pass_blocks long, taken_blocks long, last_cut long")

    # Where each document's words begin in the stream of its source.
    numbered = sized.join(F.broadcast(sources.select("source_number", "source", "source_size", "target").withColumnRenamed("source", "_s")),
                          F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    parts = numbered.groupBy("source_number", "part").agg(F.sum("size").alias("part_size"))
    before = Window.partitionBy("source_number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source_number", "part", F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("part_begin"))
    within = Window.partitionBy("source_number", "part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    documents = (numbered.withColumn("_offset", F.coalesce(F.sum("size").over(within), F.lit(0)))
                 .join(parts, ["source_number", "part"])
                 .withColumn("begin", F.col("part_begin") + F.col("_offset"))
                 .drop("part", "part_begin", "_offset"))

    end = F.col("begin") + F.col("size")
    packed = (documents.where("size > 0")
              .select("source_number", "id", "row", "begin", end.alias("end"),
                      F.explode(F.sequence(F.floor(F.col("begin") / length), F.floor((end - 1) / length))).alias("block")))
    draws = spark.createDataFrame(shard_draws(blocks_taken, settings.shard_blocks, settings.seed),
                                  "shard int, source_number int, first_draw long, draws long")
    drawn = draws.select("shard", "source_number", F.explode(F.expr("sequence(first_draw, first_draw + draws - 1)")).alias("draw"))
    drawn = drawn.join(F.broadcast(sources.drop("source", "source_size", "target")), "source_number")
    turn, place = F.floor(F.col("draw") / F.col("pass_blocks")), F.col("draw") % F.col("pass_blocks")
    slots = drawn.select(
        "shard", "source_number", F.xxhash64(F.lit(settings.seed), "shard", "source_number", "draw").alias("position"),
        F.when(place < F.col("full_blocks"), permuted(place, F.col("full_blocks"), settings.seed, F.col("source_number"), turn))
        .otherwise(F.col("full_blocks")).alias("block"),
        F.when(F.col("draw") == F.col("taken_blocks") - 1, F.col("last_cut")).otherwise(F.lit(length)).alias("cut"))
    start = F.greatest(F.col("begin"), F.col("block") * length)
    stop = F.least(F.col("end"), F.col("block") * length + F.col("cut"))
    pieces = (slots.join(packed, ["source_number", "block"]).where(stop > start)
              .select("shard", "position", "source_number", "block", "begin", "id", "row",
                      (start - F.col("begin")).alias("first_word"), (stop - start).alias("n_words")))
    return Mix(documents, pieces)


def words_taken(mix: Mix) -> DataFrame:
    """One row per document: id, size, source_size, target and ``taken``, the words that the mix
    takes from it, repeats counted."""
    taken = mix.pieces.groupBy("source_number", "begin").agg(F.sum("n_words").alias("taken"))
    # Documents without words share their place with the next one and take nothing.
    return (mix.documents.join(taken, ["source_number", "begin"], "left")
            .select("id", "size", "source_size", "target",
                    F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("taken")))


def block_texts(mix: Mix, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                between: str = "\n\n") -> DataFrame:
    """The blocks themselves: shard, position, source, n_words, ids and text, with ``between``
    between documents."""
    place = F.struct("shard", "position", "source_number", "begin", "id", "first_word", "n_words")
    wanted = mix.pieces.groupBy(F.col("row").alias("_row")).agg(F.collect_list(place).alias("_places"))
    tokens = F.split(F.regexp_replace(text_column, r"^[\x20\x09-\x0D]+", ""), BEFORE_WORD, -1)
    # Every place has a document of its own, so one text serves all rows that repeat it.
    cut = (docs.select(row_key(id_column, text_column).alias("_row"), F.col(text_column)).dropDuplicates(["_row"])
           .join(wanted, "_row")
           .select(tokens.alias("_tokens"), "_places")
           .select(F.explode(F.transform("_places", lambda p: F.struct(
               p.alias("p"), F.array_join(F.slice(F.col("_tokens"), (p["first_word"] + 1).cast("int"), p["n_words"].cast("int")), "").alias("text")))).alias("_x")))
    names = mix.documents.select("source_number", "source").distinct()
    piece = F.struct(F.col("_x.p.begin").alias("begin"), F.col("_x.p.id").alias("id"), F.col("_x.text").alias("text"), F.col("_x.p.n_words").alias("n_words"))
    blocks = cut.groupBy("_x.p.shard", "_x.p.position", "_x.p.source_number").agg(F.sort_array(F.collect_list(piece)).alias("_pieces"))
    return blocks.join(F.broadcast(names), "source_number").select(
        "shard", "position", "source", F.expr("aggregate(_pieces, 0L, (n, p) -> n + p.n_words)").alias("n_words"),
        F.col("_pieces.id").alias("doc_ids"), F.array_join(F.col("_pieces.text"), between).alias("text"))
