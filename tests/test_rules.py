"""Post rules: whole-token mention, hashtag and keyword matching, against a brute force."""

from __future__ import annotations

import regex
from pyspark.sql import functions as F

from railpulse.operators import rules as R

# Made-up posts for the test, with the near misses the rules must reject.
POSTS = [
    (1, "Thanks @MarrowickRail for the update"),
    (2, "@marrowickrail!!! where is my train"),
    (3, "follow @MarrowickRailAlerts for news"),
    (4, "mail ops@marrowickrail.example please"),
    (5, "full width ＠MarrowickRail does not count"),
    (6, "#MarrowickRail again"),
    (7, "#MarrowickRailFail is not the tag"),
    (8, "MRR's delay is awful"),
    (9, "delays on MRRx today"),
    (10, None),
    (11, "  DELAY   for  mrr \n twice  "),
    (12, "x@MarrowickRail glued to a letter"),
    (13, "_@MarrowickRail after underscore"),
    (14, "marrowickrail delay without signs"),
    (15, ""),
    (16, "ÉMILE says #marrowickrail délai DELAY mrr"),
]

TOKEN = regex.compile(R.TOKEN_PATTERN)


def brute_tokens(text):
    if text is None:
        return set()
    toks = TOKEN.findall(text.lower())
    return set(toks) | {t[1:] for t in toks if t[:1] in "@#"}


def brute_rules(text, rules=R.DEFAULT_RULES):
    toks = brute_tokens(text)
    return [r.number for r in rules if set(r.terms) <= toks and text is not None]


def test_rules_match_brute_force(spark):
    df = spark.createDataFrame(POSTS, "id long, text string")
    got = {r.id: list(r.rules) for r in df.select("id", R.matched_rules(F.col("text")).alias("rules")).collect()}
    want = {i: brute_rules(t) for i, t in POSTS}
    assert got == want


def test_mention_laws(spark):
    df = spark.createDataFrame(POSTS, "id long, text string")
    hits = {r.id for r in df.where(R.mentions(F.col("text"))).collect()}
    assert hits == {1, 2}
    # The handle's case does not matter.
    assert hits == {r.id for r in df.where(R.mentions(F.col("text"), "MARROWICKRAIL")).collect()}


def test_hashtag_and_keywords(spark):
    df = spark.createDataFrame(POSTS, "id long, text string")
    assert {r.id for r in df.where(R.has_hashtag(F.col("text"))).collect()} == {6, 16}
    assert {r.id for r in df.where(R.has_keywords(F.col("text"))).collect()} == {8, 11, 16}
    assert {r.id for r in df.where(R.has_keywords(F.col("text"), ("marrowickrail", "delay"))).collect()} \
        == {14, 16}


def test_null_text_matches_nothing(spark):
    df = spark.createDataFrame([(1, None)], "id long, text string")
    row = df.select(R.any_rule(F.col("text")).alias("a"), R.matched_rules(F.col("text")).alias("m")).first()
    assert row.a is False and row.m == []


def test_no_rules_match_nothing(spark):
    df = spark.createDataFrame(POSTS, "id long, text string")
    assert df.where(R.any_rule(F.col("text"), ())).count() == 0
