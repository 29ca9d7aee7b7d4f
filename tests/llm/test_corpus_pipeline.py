"""The way from documents to training blocks, with repeated rows and null ids."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from llm import exact_copies, mixing, similar_documents

DOCS = "doc_id long, text string, lang string, source string"


def made_up_text(rng, letters="abcdefgh", words=60):
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    return [made_up_text(rng) for _ in range(12)]


@pytest.fixture(scope="module")
def repeated(texts):
    """Every text once under an id of its own, a repeated id or a null id; some rows come again."""
    ids = [1, 2, 3, 3, 3, None, None, None, None, 4, 5, 6]
    rows = [(i, text, "x", f"s{n % 2}") for n, (i, text) in enumerate(zip(ids, texts))]
    return rows + [rows[0]] * 3 + [rows[2]] * 2 + [rows[5]] * 4


def test_one_row_of_each_group_stays(spark, texts, repeated):
    rng = random.Random(7)
    near = [(i, text.replace(text[:5], "other", 1), "x", "s0") for i, text in ((None, texts[5]), (3, texts[2]), (9, texts[6]))]
    spaced = [(3, texts[3].replace(" ", "\n"), "x", "s0"), (None, texts[0] + " ", "x", "s1")]
    docs = spark.createDataFrame(rng.sample(repeated + spaced, len(repeated + spaced)), DOCS).repartition(3)
    left = exact_copies.without_copies(docs)
    assert left.columns == docs.columns
    assert Counter("".join(r.text.split()) for r in left.collect()) == Counter("".join(t.split()) for t in texts)

    docs = spark.createDataFrame(repeated + near, DOCS).repartition(3)
    left = similar_documents.without_similar(docs)
    assert left.columns == docs.columns
    kept = Counter(r.text.split(" ", 1)[1] for r in left.collect())
    assert kept == Counter(t.split(" ", 1)[1] for t in texts)
    assert [r.doc_id for r in left.collect() if r.text.endswith(texts[6][5:])] == [9]


def test_blocks_hold_each_row_once(spark, repeated):
    docs = spark.createDataFrame([(i, text, lang, "s") for i, text, lang, _ in repeated], DOCS).repartition(3)
    mix = mixing.mix_sources(docs, mixing.MixSettings(share=1, max_repeats=1, block_words=50))
    blocks = mixing.block_texts(mix, docs).collect()
    assert all(len(b.text.split()) == b.n_words <= 50 for b in blocks)
    assert Counter(w for b in blocks for w in b.text.split()) == Counter(w for _, text, *_ in repeated for w in text.split())


def test_rejected_rows_take_no_others_along(spark, texts, tmp_path):
    rng = random.Random(8)
    clean = [(i, made_up_text(rng, letters), lang, "s") for i in [None, 7, *range(10, 40)] for letters, lang in (("abcdefgh", "x"), ("qrstuvwz", "y"))]
    docs = spark.createDataFrame([*clean, (None, "12 !", "x", "s"), (7, None, "y", "s")], DOCS).repartition(3)
    left = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert left.columns == docs.columns and Counter(map(tuple, left.collect())) == Counter(clean)

    spark.createDataFrame([("q", texts[0])], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([*clean, (None, texts[0], "x", "s"), (7, texts[0], "x", "s")], DOCS).repartition(3)
    left = corpus_pipeline.drop_benchmark_text(spark, docs, str(tmp_path))
    assert left.columns == docs.columns and Counter(map(tuple, left.collect())) == Counter(clean)


def test_texts_stay_when_no_language_is_known(spark, texts, tmp_path):
    rows = [(i, text, None, "s") for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (50, "12 !", None, "s"), (51, None, None, "s")], DOCS)
    assert sorted(map(tuple, corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).collect())) == rows
