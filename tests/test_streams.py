"""Streaming drivers: the feed producer over a landing folder and the post upsert stream,
each stopped and restarted from its checkpoint."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pyarrow.parquet as pq

from railpulse.plans import feed_reports as fr
from railpulse.plans import line_delays
from railpulse.sources.snapshots import read_snapshot_files
from railpulse.streaming import feed_stream


def land_poll_files(data_dir, landing):
    """Write every archived poll (retry copies included) as a file under ``landing``."""
    table = pq.read_table(os.path.join(data_dir, "feed_snapshots.parquet"), columns=["path", "content"])
    for row in table.to_pylist():
        target = os.path.join(landing, row["path"])
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as out:
            out.write(row["content"])


def test_feed_producer_restarts_without_loss_or_repeats(spark, small_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "in")
    land_poll_files(small_dir, landing)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    stops, trips = fr.stops_dim(spark, small_dir), fr.trips_dim(spark, small_dir)
    for _ in range(2):  # the second run finds nothing new
        stream = read_snapshot_files(spark, landing, stream=True, max_files_per_trigger=7)
        feed_stream.start_producer(stream, stops, trips, out, ckpt, trigger={"availableNow": True}) \
            .awaitTermination()
    got = sorted((bytes(r.key), r.timestamp, json.loads(r.value)["delay"])
                 for r in feed_stream.read_records(spark, out).collect())
    batch = fr.feed_to_delay_topic(spark, small_dir)
    want = sorted((r.id.encode(), r.timestamp, r.delay) for r in batch.collect())
    assert got == want
    bad = spark.read.parquet(os.path.join(out, "quarantine")).count()
    assert bad == fr.decoded_archive(spark, small_dir).where("decode_error AND NOT is_retry").count()
