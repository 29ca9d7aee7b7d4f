"""Removal of byte strings that occurred earlier, against a plain scan of all strings."""

from __future__ import annotations

import random

import numpy as np
import pytest

from llm import earlier_passages
from llm.earlier_passages import EarlierSettings, SuffixLevels, strings_at


def expected(rows, length):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        data, gone = (text or "").encode(), set()
        for at in range(len(data) - length + 1):
            string = data[at:at + length]
            if string in seen:
                gone.update(range(at, at + length))
            seen.add(string)
        spans = sum(1 for k in gone if k - 1 not in gone)
        out.append((doc_id, len(data), len(gone), spans, bytes(b for k, b in enumerate(data) if k not in gone)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)

    def noise(size):
        return "".join(rng.choices("abcdefg hijk\né漢", k=size))

    shared = [noise(400) for _ in range(4)]
    texts = [None, "", "short", "x" * 450, "ab" * 150, noise(99), shared[0] * 3]
    for _ in range(90):
        passage = rng.choice(shared)
        at = rng.randrange(300)
        texts.append(noise(rng.randrange(400)) + passage[at:at + rng.randrange(20, 400)] + noise(rng.randrange(200)))
    texts += rng.sample(texts, 25)
    rng.shuffle(texts)
    return [*enumerate(texts), (None, shared[1]), (7, texts[7]), (7, texts[7]), (None, shared[1])]


@pytest.mark.parametrize("settings", [EarlierSettings(), EarlierSettings(common=1), EarlierSettings(length=40, key=8, common=6)])
def test_removed_bytes(spark, rows, settings):
    docs = spark.createDataFrame([(*row, "clash", "clash") for row in rows], "doc_id long, text string, id string, row string").repartition(4)
    got = sorted((tuple(r) for r in earlier_passages.without_earlier(docs, settings).collect()), key=str)
    assert [(a, b, c, d, bytes(e)) for a, b, c, d, e in got] == expected(rows, settings.length)


def test_empty_table(spark):
    assert earlier_passages.without_earlier(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_texts_in_parts(spark):
    rng = random.Random(3)
    passage = "".join(rng.choices("abcdefgh", k=700_000))
    docs = spark.createDataFrame([(1, passage + "." + passage), (2, "-" + passage[5:])], "doc_id long, text string")
    got = {r.doc_id: (r.n_removed, r.n_spans) for r in earlier_passages.without_earlier(docs).collect()}
    assert got == {1: (700_000, 1), 2: (699_995, 1)}


def test_levels_grow_geometrically():
    data, levels = np.frombuffer(random.Random(1).randbytes(5000), dtype=np.uint8), SuffixLevels()
    for at in range(0, 4000, 100):
        strings = np.sort(strings_at(data, np.arange(at, at + 100), 20))
        assert not levels.holds(strings).any()
        levels.add(strings)
        assert levels.holds(strings).all() and len(levels.levels) <= 7
    assert sum(map(len, levels.levels)) == 4000
