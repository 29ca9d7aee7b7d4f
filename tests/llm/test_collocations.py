"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from llm import collocations, text_arrays
from llm.collocations import CollocationSettings


def expected(rows, settings):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            own = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(own)
            for size in range(1, settings.max_words + 1):
                counts[lang or "und"].update(tuple(own[at:at + size]) for at in range(len(own) - size + 1))
    out = []
    for lang, found in counts.items():
        kept = {p: c for p, c in found.items() if len(p) > 1 and c >= settings.min_count}
        ranked = []
        for phrase, a in kept.items():
            inside = (c for p, c in kept.items() if len(p) > len(phrase)
                      and any(p[i:i + len(phrase)] == phrase for i in range(len(p) - len(phrase) + 1)))
            if any(100 * c >= settings.absorbed_percent * a for c in inside):
                continue
            cuts = [(2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:settings.top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("settings", [CollocationSettings(min_count=4, top=40), CollocationSettings(min_count=9, absorbed_percent=50)])
def test_collocations(spark, settings):
    rng = random.Random(5)
    plain = ["The", "the", "of", "é漢", "new", "york", "stock", "exchange", "a-b", "x\x00y", "ÀB", "zz"]
    rows = [(0, None, "en"), (1, "", "en"), (2, " .,;\n\t", "de"), (3, "the " * 70, None), (4, None, None), (5, "ABC", "und")]
    for i in range(220):
        own = rng.choices(plain, weights=range(12, 0, -1), k=rng.choice([1, 5, 40]))
        own += rng.choice([["New", "York", "Stock", "Exchange"], ["new", "york"], []])
        rows.append((i, "".join(word + rng.choice([" ", "  ", "\t", " ", ", ", ".", "\r\n"]) for word in own), rng.choice(["en", "de", None])))
    rows += rows[-3:]
    table = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, lang string, phrase string").repartition(3)
    assert sorted(tuple(r) for r in collocations.collocations(table, settings).collect()) == expected(rows, settings)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_long_texts_are_cut_between_pieces():
    text = "one two, three\nfour " * 1000
    [chunk] = text_arrays.chunks(pa.array([text]))
    parts = [bytes(part.data).decode() for part in text_arrays.cut_after(chunk, collocations.BETWEEN_PIECES, 100)]
    assert "".join(parts) == text and all(part[-1] in ",\n" for part in parts[:-1]) and max(map(len, parts)) < 130


def test_counts_travel_in_few_bytes():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 1 << 64, 300_000, dtype=np.uint64)
    often = prints[:500]
    tasks = [collocations.counts_by_block([part, often], [np.ones(len(part), dtype=np.int64), np.full(500, 2)]) for part in np.split(prints, 2)]
    assert sum(task.nbytes for task in tasks) < 9 * len(prints)
    table = pa.Table.from_batches(tasks)
    found = set()
    for block in range(1 << collocations.FILTER_BITS - collocations.BLOCK_BITS):
        [bits] = collocations.frequent_bits(table.filter(pc.equal(table["block"], block)), 4)["bits"].to_pylist()
        found |= {(block << collocations.BLOCK_BITS) + int(bit) for bit in np.flatnonzero(np.unpackbits(np.frombuffer(bits, dtype=np.uint8), bitorder="little"))}
    assert found == {int(value) >> 64 - collocations.FILTER_BITS for value in often}
