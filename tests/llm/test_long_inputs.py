"""Texts and conversations with very many parts, and rows repeated very often; all rows are made up for the test."""

from __future__ import annotations

import itertools
import re

import pytest
from pyspark.sql import functions as F

from llm import chat, repeated_passages, secrets
from llm.running_sums import BLOCK, running_sums


@pytest.mark.parametrize("count", [0, 1, BLOCK, BLOCK + 1, 5 * BLOCK + 7])
def test_running_sums(spark, count):
    numbers = [(7 * i) % 11 for i in range(count)]
    row = spark.createDataFrame([(numbers,)], "n array<int>").select(running_sums(F.col("n")).alias("sums")).first()
    assert row.sums == list(itertools.accumulate(numbers))


def test_many_secrets_in_one_text(spark):
    text = "".join(f"é password = {'k' * (8 + i % 9)}{i:04d} AKIA{'Z' * 14} {'ab' * 8}; " for i in range(8_000))  # not real keys
    spans = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().spans
    want = sorted((m.start(), kind, m.end()) for kind, rule in enumerate(secrets.DEFAULT_RULES)
                  for m in re.finditer(rule.pattern, text) if len(m[rule.group]) >= rule.min_length)
    assert [tuple(s) for s in spans] == want


def test_many_turns_in_one_conversation(spark):
    turns = spark.range(20_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user")
                                       .otherwise("assistant").alias("role"), F.concat(F.lit("<|é "), "id").alias("text"))
    back = chat.parse_conversations(chat.format_conversations(turns)).first()
    assert [t.text for t in back.turns] == [f"<|é {i}" for i in range(20_000)]
    assert back.learned == [f"<|é {i}" for i in range(1, 20_000, 2)]


def test_texts_repeated_as_a_whole_go(spark):
    long, short, other = (" ".join(f"{name}{i}" for i in range(size)) for name, size in (("a", 80), ("b", 20), ("c", 80)))
    shared = f"{other} {' '.join(long.split()[10:60])}"
    rows = [(1, long), (2, long), (2, long), (None, long), (3, short), (4, short), (5, shared), (6, None), (7, None), (8, "")]
    got = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    left = sorted((r.doc_id or 0, r.n_words, r.n_removed, r.text) for r in got.collect())
    assert left == [(0, 80, 80, ""), (1, 80, 80, ""), (2, 80, 80, ""), (2, 80, 80, ""), (3, 20, 0, short), (4, 20, 0, short),
                    (5, 130, 50, other), (6, 0, 0, ""), (7, 0, 0, ""), (8, 0, 0, "")]
