"""Hopping windows, the grace rule, change logs, current state and retention,
each checked against a direct computation over a small, made-up set of records."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from railpulse.operators import windows as win

BASE = dt.datetime(2024, 3, 4, 0, 0)
HOUR = dt.timedelta(hours=1)
STEP = dt.timedelta(minutes=15)


def windows_of(t):
    """Start times of the four 1-hour windows every 15 minutes that hold ``t``."""
    epoch = dt.datetime(1970, 1, 1)
    last = epoch + STEP * ((t - epoch) // STEP)
    return [last - STEP * k for k in range(4)]


def records(seed=7, n=400):
    rng = random.Random(seed)
    rows = []
    for offset in range(n):
        t = BASE + dt.timedelta(seconds=rng.randrange(0, 6 * 3600))
        if rng.random() < 0.1:  # sent late: arrives after newer records
            t -= dt.timedelta(minutes=rng.randrange(5, 150))
        delay = rng.choice([None, -30, 0, 45, 300, 1800])
        line = rng.choice(["North", "North", "North", "South", ""])
        rows.append((rng.randrange(0, 2), offset, t, line, delay))
    return rows


def brute_accepted(rows, grace=dt.timedelta(minutes=30)):
    out = []
    by_part = defaultdict(list)
    for r in rows:
        by_part[r[0]].append(r)
    for part, items in by_part.items():
        stream = None
        for p, off, t, line, delay in sorted(items, key=lambda r: r[1]):
            stream = t if stream is None else max(stream, t)
            for start in windows_of(t):
                if stream < start + HOUR + grace:
                    out.append((line, start, delay, t, p, off))
    return out


def test_each_time_lies_in_four_windows(spark):
    df = spark.createDataFrame([(BASE + dt.timedelta(minutes=20),), (BASE,)], "event_time timestamp")
    got = sorted((r.event_time, r.window_start) for r in win.with_windows(df).collect())
    want = sorted((t, s) for t in (BASE + dt.timedelta(minutes=20), BASE) for s in windows_of(t))
    assert got == want


def grace_table(spark, rows):
    df = spark.createDataFrame(rows, "partition int, offset long, event_time timestamp, headsign string, delay long")
    cutoffs = win.arrival_cutoffs(df, "offset", "event_time", ["partition"])
    return win.with_grace(df, cutoffs, "offset", ["partition"])


def test_grace_rule_and_line_delays_match_direct_computation(spark):
    rows = records()
    table = win.line_delays(grace_table(spark, rows).where("accepted"))
    got = {(r.headsign, r.window_start): (r.delay, r.window_emit, tuple(r.headsign_col)) for r in table.collect()}
    groups = defaultdict(list)
    for line, start, delay, t, _, _ in brute_accepted(rows):
        groups[(line, start)].append((delay, t))
    want = {}
    for key, items in groups.items():
        delays = [d for d, _ in items if d is not None]
        want[key] = (sum(delays) / len(delays) if delays else None, max(t for _, t in items), (key[0],))
    assert got.keys() == want.keys()
    for key in want:
        g, w = got[key], want[key]
        assert g[1:] == w[1:]
        assert (g[0] is None and w[0] is None) or abs(g[0] - w[0]) < 1e-9


def test_every_pair_is_judged_like_the_running_maximum(spark):
    # Arrivals tied in time, records sent hours late and a quiet gap between bursts.
    rows = records(seed=11, n=300) + [(0, 1000 + k, BASE + dt.timedelta(hours=12 + k), "North", 1)
                                      for k in range(3)]
    got = {(r.partition, r.offset, r.window_start): r.accepted for r in grace_table(spark, rows).collect()}
    accepted = {(p, off, start) for _, start, _, _, p, off in brute_accepted(rows)}
    assert len(got) == 4 * len(rows)
    assert {k for k, ok in got.items() if ok} == accepted


def test_cutoffs_need_whole_advances(spark):
    df = spark.createDataFrame([(0, BASE)], "offset long, event_time timestamp")
    try:
        win.arrival_cutoffs(df, "offset", "event_time", grace_seconds=600)
    except ValueError:
        pass
    else:
        raise AssertionError("a grace that is not a whole number of advances must be refused")


def test_change_log_and_current_state(spark):
    rows = [("North", BASE, 1, 10, BASE), ("North", BASE, 2, None, BASE + STEP),
            ("North", BASE, 3, 40, BASE + 2 * STEP), ("South", BASE, 1, 5, BASE)]
    df = spark.createDataFrame(rows, "headsign string, window_start timestamp, seq int, delay long, event_time timestamp") \
        .withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
    log = sorted((r.headsign, r.version, r.delay, r.window_emit) for r in win.change_log(df, ["seq"]).collect())
    assert log == [("North", 1, 10.0, BASE), ("North", 2, 10.0, BASE + STEP),
                   ("North", 3, 25.0, BASE + 2 * STEP), ("South", 1, 5.0, BASE)]
    changes = win.change_log(df, ["seq"]).withColumnRenamed("version", "batch_id")
    state = win.current_state(changes.unionByName(changes))
    assert sorted((r.headsign, r.delay) for r in state.collect()) == [("North", 25.0), ("South", 5.0)]


def test_retention_and_closed_windows(spark):
    rows = [("North", BASE + k * STEP, BASE + k * STEP + HOUR, 1.0, BASE + k * STEP + dt.timedelta(minutes=5))
            for k in range(0, 4 * 30)]
    table = spark.createDataFrame(rows, "headsign string, window_start timestamp, window_end timestamp, "
                                        "delay double, window_emit timestamp")
    newest = max(r[4] for r in rows)
    kept = {r.window_start for r in win.retained(table, 24 * 3600).collect()}
    assert kept == {r[1] for r in rows if r[1] > newest - dt.timedelta(days=1)}
    closed = {r.window_start for r in win.closed_windows(table, F.lit(newest)).collect()}
    assert closed == {r[1] for r in rows if r[2] + dt.timedelta(minutes=30) <= newest}


def test_sliced_change_log_equals_running_values_over_whole_windows(spark):
    rng = random.Random(4)
    start = dt.datetime(2024, 3, 4, 8)
    rows = [(rng.choice(["Hot", "Hot", "Hot", "Cold", None]), rng.choice([None, *range(-50, 900)]), start + dt.timedelta(seconds=rng.randint(0, 900)),
             i, start, start + dt.timedelta(hours=1)) for i in range(700)]
    df = spark.createDataFrame(rows, "headsign string, delay long, event_time timestamp, offset long, window_start timestamp, window_end timestamp")
    want = sorted(map(tuple, win.change_log(df, ["event_time", "offset"]).collect()), key=str)
    assert sorted(map(tuple, win.sliced_change_log(df, ["offset"]).collect()), key=str) == want
