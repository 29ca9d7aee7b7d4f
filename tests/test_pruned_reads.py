"""Streams and jobs that read only their own slice of what was stored before."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from railpulse.plans import feed_reports, line_delays
from railpulse.streaming import poll_archive

ONCE = {"availableNow": True}
POSTS = "id long, created_at timestamp, text string, received_at timestamp"
KEYS = "key binary, period long"


def keys_of(df):
    return sorted(bytes(r.key) for r in df.collect())


@pytest.fixture(scope="module")
def archive(spark, small_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archive")
    snaps = spark.read.parquet(os.path.join(small_dir, "feed_snapshots.parquet"))
    for share in range(2):
        snaps.where(F.pmod(F.hash("path"), F.lit(2)) == share).write.parquet(str(folder / "in" / str(share)))
        stream = spark.readStream.schema(snaps.schema).option("recursiveFileLookup", "true").parquet(str(folder / "in"))
        poll_archive.start_poll_archive(stream, str(folder / "polls"), str(folder / "ckpt"), trigger=ONCE).awaitTermination()
    return str(folder / "polls")


def test_archive_keeps_every_poll_once(spark, small_dir, archive):
    def rows(df):
        return sorted((r.path, r.modification_time, r.is_retry, r.event_time) for r in df.drop("content").collect())

    assert rows(poll_archive.archived_polls(spark, archive)) == rows(feed_reports.snapshots(spark, small_dir))


def test_delays_of_a_date_equal_the_whole_replay(spark, small_dir, archive):
    day = dt.date(2024, 3, 5)
    stops, trips = feed_reports.stops_dim(spark, small_dir), feed_reports.trips_dim(spark, small_dir)
    got = poll_archive.line_delays_of_dates(spark, archive, stops, trips, day, day)
    whole = line_delays.delay_archive_backfill(spark, small_dir).where(F.to_date("window_start") == F.lit(day))
    want = sorted(map(repr, whole.collect()))
    assert sorted(map(repr, got.collect())) == want and want
    plan = poll_archive.archived_polls(spark, archive, day, day)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(poll_date" in plan
