"""Approximate reports against exact answers computed with plain SQL over the same tables."""

from __future__ import annotations

import math
import os

import pytest

from railpulse.plans import post_reports as pr
from railpulse.plans import topic_reports as tr
from test_reference_sql import norm, sql_rows

EXACT_TRIPS = tr._WINDOWED_RECORDS_CTE + """
SELECT headsign, window_start, count(*) AS records, count(DISTINCT trip_id) AS trips
FROM windowed WHERE trip_id IS NOT NULL GROUP BY headsign, window_start
"""

EXACT_POSTERS = """
SELECT date_trunc('hour', CAST(created_at AT TIME ZONE 'UTC' AS TIMESTAMP)) AS hour,
       count(DISTINCT id) AS posts, count(DISTINCT author_id) AS authors
FROM post_archive WHERE created_at IS NOT NULL GROUP BY 1
"""

GROUP_DELAYS = tr._OBSERVATION_RECORDS_CTE + """
SELECT headsign, CAST(event_time AS DATE) AS day, list(delay ORDER BY delay) AS delays
FROM observations WHERE NOT bad AND headsign IS NOT NULL AND delay IS NOT NULL
GROUP BY headsign, CAST(event_time AS DATE)
"""


def close_count(got, exact):
    return got == exact if exact < 100 else abs(got - exact) <= 0.05 * exact


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_trips(spark, data_dir):
    exact = {(norm(r["headsign"]), norm(r["window_start"])): (r["records"], r["trips"])
             for r in sql_rows(data_dir, EXACT_TRIPS, ["headsign", "window_start", "records", "trips"])}
    got = {(r.headsign, r.window_start): (r.records, r.trips)
           for r in tr.distinct_trips_approx(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    for key, (records, trips) in exact.items():
        assert got[key][0] == records and close_count(got[key][1], trips), key


def test_distinct_posters(spark, data_dir):
    exact = {norm(r["hour"]): (r["posts"], r["authors"])
             for r in sql_rows(data_dir, EXACT_POSTERS, ["hour", "posts", "authors"])}
    got = {r.hour: (r.posts, r.authors) for r in pr.distinct_posters_approx(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    for key, (posts, authors) in exact.items():
        assert got[key][0] == posts and close_count(got[key][1], authors), key


def test_delay_quantiles_within_rank_error(spark, data_dir):
    groups = {(r["headsign"], r["day"]): r["delays"]
              for r in sql_rows(data_dir, GROUP_DELAYS, ["headsign", "day", "delays"])}
    got = {(r.headsign, r.day): r for r in tr.delay_quantiles_approx(spark, data_dir).collect()}
    assert got.keys() == groups.keys()
    for key, delays in groups.items():
        n = len(delays)
        row = got[key]
        assert row.records == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact_rank = max(1, math.ceil(q * n))  # 1-based rank of the exact answer
            ranks = [i + 1 for i, d in enumerate(delays) if d == value]
            assert ranks, (key, q, value)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9, (key, q, value)
