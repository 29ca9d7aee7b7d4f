"""The filters and joins between poll files and observations, their JSON form, and the tables written
from them, each against loops over the small tables."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from test_feed_jobs import data_dir, load  # fixtures and a reader
from railpulse.plans import feed_reports as fr
from railpulse.plans import line_delays as ld
from railpulse.plans import topic_reports as tr


def places(df):
    return sorted((r.path, r.entity_index) for r in df.collect())


def without_nulls(value):
    if isinstance(value, dict):
        return {k: without_nulls(v) for k, v in value.items() if v is not None}
    return [without_nulls(v) for v in value] if isinstance(value, list) else value


def test_observations_written_as_topic_records(spark, data_dir):
    names = ("id", "trip_id", "delay", "stop_name", "headsign")
    records = [(bytes(r.key).decode(), json.loads(r.value), r.timestamp) for r in tr.observation_topic_write(spark, data_dir).collect()]
    assert all(list(value) == list(names) and value["id"] == key for key, value, _ in records)
    good = tr.observation_topic_read(spark, data_dir).where("not bad and id is not null").collect()
    assert sorted(((*v.values(), t) for _, v, t in records), key=str) == sorted(((*(r[n] for n in names), r.event_time) for r in good), key=str)


def test_forecast_learns_from_earlier_windows_only(spark):
    # Made-up delays: each window doubles the one before.
    rows = [("North", 900 * i, float(2 ** i)) for i in range(4)]
    series = spark.createDataFrame(rows, "headsign string, s long, delay double").withColumn("window_start", F.timestamp_seconds("s"))
    got = {r.last_delay: (r.forecast_delay, r.actual_delay, r.training_pairs) for r in ld.forecast_of(series).collect()}
    # With n pairs seen, "twice the last delay" weighs n against 3; one pair only tells a shift of 1.
    want = {1.0: (1.0, 2.0, 0), 2.0: ((1 * 3 + 3 * 2) / 4, 4.0, 1), 4.0: ((2 * 8 + 3 * 4) / 5, 8.0, 2), 8.0: ((3 * 16 + 3 * 8) / 6, None, 3)}
    assert got == {last: (pytest.approx(forecast), actual, pairs) for last, (forecast, actual, pairs) in want.items()}


def test_written_tables_hold_what_was_computed_once(spark, data_dir, scratch_dir):
    delays, decoded = ld.delay_archive_backfill(spark, data_dir), fr.decoded_archive(spark, data_dir)
    stops = fr.stop_observations(spark, data_dir)
    for name, write, rows in (("delays", ld.write_backfill, delays), ("stops", fr.write_stop_observations, stops),
                              ("decoded", fr.write_decoded, decoded)):
        path = os.path.join(scratch_dir, name)
        for _ in range(2):  # a second run adds nothing
            write(rows, path)
        back = spark.read.parquet(path).select(*rows.columns)
        assert back.exceptAll(rows).isEmpty() and rows.exceptAll(back).isEmpty(), name


def test_quarantine_keeps_the_raw_bytes(spark, data_dir, scratch_dir):
    path = os.path.join(scratch_dir, "quarantine")
    tr.write_quarantine(spark, data_dir, path)
    back = spark.read.parquet(path).collect()
    assert len(back) == tr.bad_record_quarantine(spark, data_dir).count()
    payloads = {row["path"]: row["content"] for row in load(data_dir, "feed_snapshots")}
    assert all(bytes(r.raw) == payloads[r.locator] for r in back if r.source == "feed_snapshots")
