"""The feed jobs at small scale against a direct computation in plain Python.

The direct computation decodes each poll file on its own, applies the feed rules row by
row, and assigns windows and the grace rule with loops; the Spark jobs must agree exactly.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from railpulse.plans import feed_reports as fr

EPOCH = dt.datetime(1970, 1, 1)
STEP = dt.timedelta(minutes=15)
HOUR = dt.timedelta(hours=1)
GRACE = dt.timedelta(minutes=30)


def load(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def table(df):
    return {(r.headsign, r.window_start): (round(r.delay, 6), r.window_emit) for r in df.collect()}


def hour_of(t):
    return t.replace(minute=0, second=0, microsecond=0)


def test_stop_headways(spark, data_dir):
    final = [r for r in fr.final_stop_delays(spark, data_dir).collect() if r.arrival_time is not None]
    groups = defaultdict(list)
    for r in final:
        groups[(r.stop_id, r.headsign)].append(r)
    want = {}
    for key, rows in groups.items():
        rows.sort(key=lambda r: (r.arrival_time, r.trip_id, r.start_date or ""))
        for prev, cur in zip(rows, rows[1:]):
            want[(cur.stop_id, cur.headsign, cur.trip_id, cur.start_date)] = (
                prev.trip_id, int((cur.arrival_time - prev.arrival_time).total_seconds()))
    got = {(r.stop_id, r.headsign, r.trip_id, r.start_date): (r.previous_trip_id, r.headway_s)
           for r in fr.stop_headways(spark, data_dir).collect()}
    assert got == want
