"""Outages, disruptions, replies, timetables and restated windows against direct computations on made-up rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from railpulse.operators import windows
from railpulse.operators.runs import with_latest_before
from railpulse.plans import line_delays

NOON = datetime(2024, 3, 5, 12, tzinfo=timezone.utc)


def at(seconds):
    return NOON + timedelta(seconds=seconds)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_latest_before_with_null_keys_and_equal_times(spark):
    told = [(None, at(0), 1, "a"), (None, at(0), 2, None), (None, at(90000), 1, None), (None, at(90000), 2, "b"), (None, at(180000), 1, "c"),
            ("k", at(0), 1, None), ("k", at(90000), 1, "d"), ("k", at(90000), 1, "d")]
    table = spark.createDataFrame(told, "key string, time timestamp, place int, word string")
    got = with_latest_before(table, ["key"], ["time", "place"], F.col("word"), "before").select("key", "word", "before")
    assert rows(got) == sorted([(None, "a", None), (None, None, "a"), (None, None, "a"), (None, "b", "a"), (None, "c", "b"),
                                ("k", None, None), ("k", "d", None), ("k", "d", "d")], key=repr)


def test_restated_windows_replace_stored_ones(spark, scratch_dir):
    """A third of the polls land hours late; once restated, the stored table equals the one over all polls."""
    rng, table = random.Random(5), f"{scratch_dir}/line-delays"
    polls = [(at(600 * i), at(600 * i + (rng.choice([4_000, 20_000]) if rng.random() < 0.3 else 5))) for i in range(200)]
    snaps = spark.createDataFrame([(*poll, False) for poll in polls], "event_time timestamp, modification_time timestamp, is_retry boolean")
    obs = spark.createDataFrame([(line, *poll, rng.randint(-60, 600)) for poll in polls for line in ("N", "", None) if rng.random() < 0.6],
                                "headsign string, event_time timestamp, modification_time timestamp, delay bigint")
    published = line_delays.line_delays_with_grace(obs, snaps)
    untouched = published.limit(1).withColumn("window_start", F.lit(datetime(1999, 1, 1)))
    columns = ["headsign", "window_start", "window_end", "delay", "window_emit"]
    line_delays.write_backfill(published.unionByName(untouched), table)
    want = rows(windows.windowed_line_delays(obs).select(columns))
    missed = line_delays.incomplete_windows(obs, snaps)
    for _ in range(2):
        line_delays.restate_line_delays(missed, table)
        stored = spark.read.parquet(table).select(columns)
        assert rows(stored.where("window_start > '2000-01-01'")) == want
        assert stored.where("window_start < '2000-01-01'").count() == 1
    before = {(r.headsign, r.window_start): r.delay for r in published.collect()}
    listed = missed.collect()
    assert listed and any(r.published_delay is None for r in listed)
    assert all(r.published_delay == before.get((r.headsign, r.window_start)) for r in listed)
    assert all((r.published_delay is None) == (r.missed == r.observations) for r in listed)
