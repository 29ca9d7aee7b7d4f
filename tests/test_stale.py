"""Stale polls: repeats of the previous poll of a feed, with runs that cross midnight and
days without polls, against a direct computation."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from railpulse.plans import feed_reports as fr
from railpulse.sources.snapshots import with_poll_columns

EPOCH = dt.datetime(1970, 1, 1)


def poll(feed, when, content, retry=False):
    ms = int((when - EPOCH).total_seconds() * 1000)
    folder = "retry/" if retry else ""
    return (f"landing/gtfs-rt/{feed}/{folder}{when:%Y-%m-%d}/{ms}.pb", when + dt.timedelta(seconds=3),
            len(content), content)


def made_up_polls():
    # Made-up payload bytes; only equality matters.
    d1, d2, d4 = dt.datetime(2024, 3, 4), dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 7)
    rows = [
        poll("a", d1 + dt.timedelta(hours=23, minutes=57), b"X"),
        poll("a", d1 + dt.timedelta(hours=23, minutes=58), b"X"),
        poll("a", d1 + dt.timedelta(hours=23, minutes=59), b"Y"),
        poll("a", d2 + dt.timedelta(minutes=0), b"Y"),
        poll("a", d2 + dt.timedelta(minutes=1), b"Y"),
        poll("a", d4 + dt.timedelta(minutes=0), b"Y"),   # after a day without polls
        poll("a", d4 + dt.timedelta(minutes=1), b"Z"),
        poll("a", d4 + dt.timedelta(minutes=2), b""),
        poll("a", d4 + dt.timedelta(minutes=3), b""),    # empty payloads never repeat
        poll("a", d4 + dt.timedelta(minutes=4), b"Z"),
        poll("a", d4 + dt.timedelta(minutes=5), b"Z"),
        poll("a", d4 + dt.timedelta(minutes=5), b"Z", retry=True),
        poll("b", d1 + dt.timedelta(hours=1), b"X"),
        poll("b", d1 + dt.timedelta(hours=2), b"Q"),
        poll("b", d2 + dt.timedelta(hours=1), b"Q"),
    ]
    return rows


def direct(rows):
    by_feed = defaultdict(list)
    for path, _, _, content in rows:
        if "/retry/" in path:
            continue
        feed = path.split("gtfs-rt/")[1].split("/")[0]
        when = EPOCH + dt.timedelta(milliseconds=int(path.rsplit("/", 1)[1][:-3]))
        by_feed[feed].append((when, path, content))
    out = {}
    for feed, items in by_feed.items():
        items.sort()
        run = 1
        for (pt, _, pc), (t, path, c) in zip(items, items[1:]):
            run = run + 1 if (c and c == pc) else 1
            if c and c == pc:
                out[path] = (feed, t, pt, run)
    return out


def test_stale_runs_cross_days(spark):
    rows = made_up_polls()
    snaps = spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")
    got = {r.path: (r.feed, r.event_time, r.previous_event_time, r.run_length)
           for r in fr.stale_snapshots_of(with_poll_columns(snaps)).collect()}
    want = direct(rows)
    assert got == want
    assert max(v[3] for v in want.values()) == 4
