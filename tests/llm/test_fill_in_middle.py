"""Fill-in-the-middle text against a plain computation, and back to the first text."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from llm import fill_in_middle
from llm.fill_in_middle import FillSettings


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(doc_id, text):
    text = text or ""
    digest = sha(f"1:{'' if doc_id is None else doc_id}")
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    n = len(text)
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if h[3] % 100 < 20:
        return doc_id, n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return doc_id, n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.mark.parametrize("piece_chars", [1, 3, 1 << 16])
def test_outputs_and_restored_texts(spark, piece_chars):
    texts = [None, "", "a", "é漢字 <", "<<<<PP", "has <M> mark", "<P", "S><", "x" * 500, "漢" * 77 + "<S", "\n \t"]
    rows = [(i, texts[i % len(texts)], "clash") for i in range(150)]
    rows += [(None, "no id", "clash"), (None, None, "clash"), (None, "no id", "clash"), rows[8], rows[8]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string").repartition(3)
    settings = FillSettings(piece_chars=piece_chars)
    pieces = fill_in_middle.arrange(docs, settings)
    want = [expected(i, text) for i, text, _ in rows]
    got = Counter((r.id, r.n_chars, r.form, r.prefix_chars, r.middle_chars, r.output_sha256, r.restored_sha256)
                  for r in fill_in_middle.digests(pieces, settings).collect())
    assert got == Counter((*w[:5], sha(w[5]), sha(text or "")) for w, (_, text, _) in zip(want, rows))
    assert Counter((r.id, r.form, r.text) for r in fill_in_middle.training_texts(pieces).collect()) == Counter((w[0], w[2], w[5]) for w in want)


def test_empty_table(spark):
    pieces = fill_in_middle.arrange(spark.createDataFrame([], "doc_id long, text string"))
    assert fill_in_middle.digests(pieces).count() == fill_in_middle.training_texts(pieces).count() == 0


def test_long_text(spark):
    docs = spark.createDataFrame([("long", "0123456789abcdé " * 300_000)], "doc_id string, text string")
    [found] = fill_in_middle.digests(fill_in_middle.arrange(docs)).collect()
    assert found.n_chars == 4_800_000 and found.restored_sha256 == sha("0123456789abcdé " * 300_000)
