"""Each document operator against a brute-force version, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from llm import (benchmark_overlap, chat, exact_copies, language_id, mixing, repeated_passages, secrets,
                 similar_documents, subword_classifier)
from llm.components import connected_components
from llm.ngram_features import FeatureSet, mean_weights

DOCS = "doc_id long, text string, lang string, source string, sha256 string, id string"
SPACE = "\x20\x09-\x0d"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def split(text):
    return re.findall(f"[^{SPACE}]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Random texts with copies, near copies, shared passages, periodic text, nulls and blanks."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abdeéßñ漢", k=rng.randint(1, 5))) for _ in range(300)]
    passage = rng.choices(vocabulary, k=60)
    texts = [None, "", " \n\t", "one", "One", "a b", "x " * 90, "ab cd " * 60, "\x0b lead", "trail \r\n"]
    for _ in range(120):
        words = rng.choices(vocabulary, k=rng.choice([3, 30, 150, 700]))
        if rng.random() < 0.3:
            at = rng.randint(0, len(words))
            words[at:at] = passage[rng.randint(0, 20):]
        texts.append(" ".join(words))
        for _ in range(rng.choice([0, 0, 0, 1, 6])):
            changed = list(words)
            for _ in range(rng.randint(0, 4)):
                changed[rng.randrange(len(changed))] = rng.choice(vocabulary).upper()
            texts.append(rng.choice([" ", "\n", "  "]).join(changed))
    return [(i, t, None if i % 9 == 0 else "xy"[i % 2], None if i % 11 == 0 else f"s{i % 4}", "clash", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_copies(docs, rows, none):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub(f"[{SPACE}]", "", text or "")].append((-len(text or ""), i))
    want = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(content.encode()).hexdigest()) for content, g in groups.items() for _, i in g}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_copies.copy_groups(docs).collect()}
    assert got == want
    left = exact_copies.without_copies(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {min(g)[1] for g in groups.values()}
    assert exact_copies.copy_groups(none).count() == 0


def test_exact_copies_match_sql(docs):
    documents = docs.select("doc_id", "text").toPandas()
    want = duckdb.sql(exact_copies.EXACT_COPIES_SQL).fetchall()
    assert Counter(map(tuple, want)) == Counter(tuple(r) for r in exact_copies.copy_groups(docs).collect())
    assert len(documents) == len(want)


def test_copies_with_null_and_extreme_ids(spark):
    rows = [(None, "a b"), (None, "ab"), (-(2**63), "q"), (2**63 - 1, "q"), (None, "z"), (-5, "a  b")]
    got = exact_copies.copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in got} == {(None, -5, 3), (-5, -5, 3), (-(2**63), -(2**63), 2), (2**63 - 1, -(2**63), 2), (None, None, 1)}


def test_trigram_queries():
    assert secrets.required_trigrams("AKIA[A-Z0-9]+") == [[frozenset({"aki", "kia"})]]
    assert secrets.required_trigrams("[0-9a-f]+") == []
    assert secrets.required_trigrams("ab(cd|e)?.*xyz") == [[frozenset({"xyz"})]]
    assert secrets.required_trigrams("(abc|xyz)") == [[frozenset({"abc"}), frozenset({"xyz"})]]


def test_secrets(spark, none):
    # Credentials made up for the test.
    key = "AKIA" + "Z9" * 9
    texts = [None, "", f"é漢 token = 'abcdefghijkl.9' {key} {'0f' * 9}x", "token: secret: abcdefghijklmnop", "PassWd=short password=\"longenough_12345\"",
             f"api_key:{'a1' * 10} AKIASHORT AKIAAKIA{'B' * 13}", "apikey=" + "deadbeef" * 4, "tok en=abcdefghijklmnop", ("secret=" + "k" * 12 + " ") * 50]
    wanted = []
    assign = re.compile(secrets.DEFAULT_RULES[0].pattern, re.ASCII)
    for i, text in enumerate(texts):
        found = [(m.start(), 0, m.end()) for m in assign.finditer(text or "") if len(m[2]) >= 12]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 18]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 16]
        wanted.append((i, sorted(found)))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted((r.doc_id, [tuple(s) for s in r.spans]) for r in secrets.find_secrets(table).collect()) == wanted
    assert secrets.find_secrets(none).count() == 0


def test_chat_round_trip(spark):
    # Turns made up for the test: texts and roles that hold the template's own marks.
    odd = [None, "", "\\", "<|", "<\\|", "\\\\<|+|>", "<|end|>", "<|:user|>hi", "a\n<", "|>", ">x"]
    roles = ["user", "assistant", "assistant", None, "a|>b", "<|:x|", "system\\"]
    rng = random.Random(2)
    turns = [(c, t, rng.choice(roles), rng.choice(odd) if t % 3 else "".join(map(str, rng.choices(odd, k=3)))) for c in range(40) for t in range(rng.randint(1, 9))]
    turns += [(None, None, None, None), turns[0]]
    want = defaultdict(list)
    for conv, turn, role, text in turns:
        want[conv].append((-1 if turn is None else turn, role or "", text or ""))
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chat.parse_conversations(formatted).collect()}
    assert got.keys() == want.keys()
    for conv, spoken in want.items():
        spoken.sort()
        assert [(t.role, t.text) for t in got[conv].turns] == [(role, text) for _, role, text in spoken]
        assert got[conv].learned == [text for _, role, text in spoken if role == "assistant"]


def test_neighbouring_turns_share_a_header(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")], "conv_id long, turn long, role string, text string")
    assert chat.format_conversations(turns).first().formatted == "<|:user|>a<|+|>b<|:assistant|>c<|end|>"


def test_targets_and_draws():
    assert mixing.target_words([100, 100, 100], mixing.MixSettings()) == [200.0, pytest.approx(500 / 3), pytest.approx(250 / 3)]
    assert mixing.target_words([], mixing.MixSettings()) == []
    draws = mixing.shard_draws([500, 3, 0, 90], 100, 1)
    assert [sum(n for _, s, _, n in draws if s == i) for i in range(4)] == [500, 3, 0, 90]
    assert all(sum(n for shard, _, _, n in draws if shard == k) <= 100 for k in range(6))


def test_shards_differ_by_default():
    wanted = [8000, 3000, 1500]  # blocks of about 0.1 GB of text
    draws = mixing.shard_draws(wanted, mixing.MixSettings().shard_blocks, mixing.MixSettings().seed)
    assert [sum(n for _, s, _, n in draws if s == i) for i in range(3)] == wanted
    assert len({n for _, s, _, n in draws if s == 0}) > 2


def test_mixing(docs, rows, none):
    settings = mixing.MixSettings(block_words=64, shard_blocks=50)
    mix = mixing.mix_sources(docs, settings)
    got = mixing.words_taken(mix).collect()
    sizes = {i: len(split(text)) for i, text, *_ in rows}
    assert {r.id: r["size"] for r in got} == sizes and all(r.taken <= 2 * r["size"] for r in got)
    source = {row[0]: row[3] for row in rows}
    taken, targets = Counter(), {}
    for r in got:
        taken[source[r.id]] += r.taken
        targets[source[r.id]] = r.target
    assert all(taken[s] == int(targets[s]) for s in targets)
    assert sorted(got) == sorted(mixing.words_taken(mixing.mix_sources(docs.repartition(3), settings)).collect())
    blocks = mixing.block_texts(mix, docs).collect()
    assert sum(r.n_words for r in blocks) == sum(taken.values()) and all(len(split(r.text)) == r.n_words <= 64 for r in blocks)
    assert mixing.words_taken(mixing.mix_sources(none, settings)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 7, 100])
def test_permutation_is_one_to_one(spark, size):
    moved = spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size).cast("long"), 3, F.lit(1))).collect()
    assert sorted(r[0] for r in moved) == list(range(size))


@pytest.mark.parametrize("block_bytes", [1, 1 << 24])
def test_benchmark_overlap(spark, docs, rows, none, block_bytes):
    def tokens(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))

    items = [("b", rows[20][1]), ("a", rows[40][1]), ("short", "x x x"), ("one", "one"), ("null", None), ("none", "!?"), ("a2", rows[40][1])]
    patterns = defaultdict(set)
    for item, text in items:
        own = tokens(text)
        for at in range(max(len(own) - 12, min(len(own), 1))):
            patterns[tuple(own[at:at + 13])].add(item)
    want = {}
    for i, text, *_ in rows:
        own, hit, found = tokens(text), set(), set()
        for length in {len(p) for p in patterns}:
            for at in range(len(own) - length + 1):
                if own_items := patterns.get(tuple(own[at:at + length])):
                    hit.update(range(at, at + length))
                    found |= own_items
        want[i] = (len(own), len(hit), sorted(found))
    table = spark.createDataFrame(items, "item_id string, text string")
    got = benchmark_overlap.overlaps(docs, table, block_bytes=block_bytes)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got.collect()} == want
    assert benchmark_overlap.overlaps(none, table).count() == 0
    assert {r.n_hit for r in benchmark_overlap.overlaps(docs, table.limit(0)).collect()} == {0}


def test_benchmark_items_without_id_count(spark):
    items = spark.createDataFrame([(None, "a b c"), ("d", "d e")], "item_id string, text string")
    docs = spark.createDataFrame([(1, "x a b c d e"), (2, "a b c"), (3, "x")], "doc_id long, text string")
    got = benchmark_overlap.overlaps(docs, items).collect()
    assert {r.doc_id: (r.n_hit, r["items"]) for r in got} == {1: (5, ["d"]), 2: (3, []), 3: (0, [])}


@pytest.mark.parametrize("settings", [repeated_passages.PassageSettings(), repeated_passages.PassageSettings(20, 5, 40, 10),
                                      repeated_passages.PassageSettings(prefix_stretches=1)])
def test_repeated_passages(docs, rows, none, settings):
    size, starts = settings.window, Counter()
    for _, text, *_ in rows:
        own = split(text)
        starts.update(tuple(own[at:at + size]) for at in range(len(own) - size + 1))
    want = {}
    for i, text, *_ in rows:
        own = split(text)
        gone = {at + k for at in range(len(own) - size + 1) if starts[tuple(own[at:at + size])] > 1 for k in range(size)}
        want[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    got = repeated_passages.without_repeats(docs, settings)
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got.collect()} == want
    assert repeated_passages.without_repeats(none, settings).count() == 0


@pytest.mark.parametrize("settings", [similar_documents.SimilaritySettings(), similar_documents.SimilaritySettings(4, 85, 300)])
def test_similar_documents(docs, rows, none, settings):
    size, sets = settings.ngram_words, {}
    for i, text, *_ in rows:
        own = split(lower(text or ""))
        sets[i] = {tuple(own[at:at + size]) for at in range(max(len(own) - size + 1, min(len(own), 1)))}
    least = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            common = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * common >= settings.percent * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((least[a], least[b]))
                least = {i: low if c == high else c for i, c in least.items()}
    got = similar_documents.similar_groups(docs, settings).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), least[i]) for i, s in sets.items()}
    assert similar_documents.similar_groups(none, settings).count() == 0


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 90), (95, 90), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(31)}, 90: 90, 95: 90, 100: 90}


def test_subword_classifier_learns_stems(spark):
    rng = random.Random(8)
    plain = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(200)]
    texts = [(i, " ".join(rng.choices(plain, k=40) + (["grumpf" + rng.choice(plain)] * 2 if i % 4 == 0 else []))) for i in range(600)]
    table = spark.createDataFrame([*texts, (-1, None), (-2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    settings = subword_classifier.TrainingSettings(FeatureSet((3, 4, 5), False, 16), epochs=10, batch=8)
    scores = {r.doc_id: r.score for r in subword_classifier.scores(table, subword_classifier.fit(table, labels, "toxic", settings)).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 602
    assert np.mean([(scores[i] >= 0.5) == (i % 4 == 0) for i in range(400, 600)]) > 0.95
    untaught = subword_classifier.fit(table, labels.limit(0), "toxic", settings)
    assert subword_classifier.scores(table, untaught).count() == 602


def test_a_text_scores_the_same_beside_any_other():
    texts = ["red blue", "blue sky", "sky", "", "red red blue", "BLUE  blue", "x"]
    wanted = FeatureSet((2, 3), True, 12)
    weights = np.random.default_rng(3).normal(size=(2, 1 << 12))
    alone = {text: mean_weights(pa.array([text]), wanted, weights)[0] for text in texts}
    for order in (texts, texts[::-1], texts[3:] + texts[:3]):
        together = mean_weights(pa.array(order), wanted, weights)
        assert all(np.allclose(row, alone[text], rtol=0, atol=1e-12) for text, row in zip(order, together))


def test_language_id(spark, none):
    letters = {"p": "abcd", "q": "efgh", "r": "ijkl", "s": "éßñü", "t": "mnop", "u": "xyzw"}
    rng = random.Random(1)
    texts = [(i, " ".join("".join(rng.choices(letters[lang], k=4)) for _ in range(20)), lang) for i, lang in enumerate("pqrstu" * 40)]
    table = spark.createDataFrame([*texts, (-1, None, "p"), (-2, "12 !", "q"), (-3, "", None)], "doc_id long, text string, lang string")
    model = language_id.fit(table.where("doc_id % 5 > 0"))
    got = {r.doc_id: r.lang_pred for r in language_id.identify(table, model).collect()}
    assert {got[-1], got[-2], got[-3]} == {"und"}
    assert np.mean([got[i] == lang for i, _, lang in texts]) > 0.97
    assert language_id.identify(none, language_id.fit(none)).count() == 0
    assert {r.lang_pred for r in language_id.identify(table, language_id.fit(none)).collect()} == {"und"}


def test_codewords_stay_apart():
    for languages in (2, 4, 5, 9, 30):
        codes = language_id.codewords(languages, 1)
        assert len({tuple(c) for c in codes}) == languages and (abs(codes.sum(0)) < languages).all()
