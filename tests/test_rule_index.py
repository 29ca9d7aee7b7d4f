"""Rules as a table: routing posts equals testing every rule on every post."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
import regex

from railpulse.operators.rule_index import filed_rules, index_rules, route_posts
from railpulse.plans import post_reports

RULES = "rule_id long, value string, added_at timestamp, deleted_at timestamp"


def tokens_of(text):
    found = set(regex.findall(r"(?:(?<![\p{L}\p{N}_])[@#])?[\p{L}\p{N}_]+", (text or "").lower()))
    return found | {token[1:] for token in found if token[0] in "@#"}


def expected(posts, rules):
    terms = {rule_id: set(re.split(r"\s+", (value or "").lower())) - {""} for rule_id, value, _, _ in rules}
    out = set()
    for post_id, text, received in posts:
        own = tokens_of(text)
        out |= {(post_id, rule_id, received) for rule_id, _, added, deleted in rules
                if terms[rule_id] and terms[rule_id] <= own and added <= received and (deleted is None or received < deleted)}
    return sorted(out)


def test_many_rules_equal_testing_each(spark):
    rng = random.Random(6)
    hour = lambda n: dt.datetime(2024, 3, 4) + dt.timedelta(hours=n)
    words = ["late", "Train", "délai", "漢字", "@Rail", "#Rail", "rail", "a_b", "7", "STRASSE", "İst", "on-time", "@", "#x", "ops@rail", "Harbour"]
    posts = [(i, rng.choice([" ", "  ", "\n", ", ", "."]).join(rng.choices(words, k=rng.randint(0, 9))), hour(rng.randint(0, 9))) for i in range(400)]
    posts += [(900, None, hour(3)), (901, "", hour(3))]
    rules = [(i, rng.choice([" ", "  ", " ", "\t"]).join(rng.choices(words, k=rng.randint(1, 3))), hour(rng.randint(0, 4)),
              rng.choice([None, hour(rng.randint(4, 9))])) for i in range(500)]
    rules += [(900, None, hour(0), None), (901, "  ", hour(0), None), (902, "late", hour(2), hour(2)), (903, "LATE late", hour(0), None)]
    index = index_rules(spark.createDataFrame(rules, RULES))
    routed = route_posts(spark.createDataFrame(posts, "id long, text string, received_at timestamp"), index)
    assert sorted(tuple(r) for r in routed.collect()) == expected(posts, rules)
    none = index_rules(spark.createDataFrame([], RULES))
    assert route_posts(spark.createDataFrame(posts, "id long, text string, received_at timestamp"), none).count() == 0


def test_posts_meet_few_rules_that_share_a_term(spark):
    start = dt.datetime(2024, 3, 4)
    rules = [(30 * i + j, f"place{i} event{j} late", start, None) for i in range(30) for j in range(30)]
    posts = [(i, [f"place{i}", "late", "again", "event7"] if i == 3 else [f"place{i}", "late", "again"]) for i in range(30)]
    met = filed_rules(spark.createDataFrame(posts, "id long, _tokens array<string>"), index_rules(spark.createDataFrame(rules, RULES)))
    assert [(r.id, r.rule_id) for r in met.collect()] == [(3, 97)]


@pytest.mark.parametrize("name", ["sf0.001"])
def test_streamed_archive(spark, data_root, name):
    read = lambda table: spark.read.parquet(f"{data_root}/{name}/{table}.parquet")
    posts = {tuple(r) for r in read("post_archive").select("id", "text", "received_at").collect()}
    rules = [tuple(r) for r in read("post_rules").select("rule_id", "value", "added_at", "deleted_at").collect()]
    got = sorted(tuple(r) for r in post_reports.post_rule_routing(spark, f"{data_root}/{name}").collect())
    assert got == expected(posts, rules) and got
