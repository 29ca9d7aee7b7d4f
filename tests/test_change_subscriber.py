"""A subscriber that joins the change log late, stops and resumes."""

from __future__ import annotations

import datetime as dt
import os
import random

from railpulse.streaming import change_subscriber


def test_each_change_once_after_the_snapshot(spark, scratch_dir):
    rng, start = random.Random(2), dt.datetime(2024, 3, 4)
    log = []
    for line in ("North", "South", None, "New"):
        emitted = start + dt.timedelta(hours=12 if line == "New" else 0)
        for version in range(1, 30):
            emitted += dt.timedelta(minutes=rng.randint(0, 60))
            log.append((line, start, version, float(version), start + dt.timedelta(hours=1), emitted))
    log.sort(key=lambda row: row[5])
    join_time = start + dt.timedelta(hours=9)
    source, table = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "got")
    joined = next(i for i, row in enumerate(log) if row[5] > join_time)
    for low, high in ((0, joined + 5), (joined + 5, joined + 30), (joined + 30, len(log))):  # a stop after each share
        spark.createDataFrame(log[low:high], change_subscriber.CHANGE).repartition(3).write.parquet(os.path.join(source, f"from{low}"))
        stream = spark.readStream.schema(change_subscriber.CHANGE).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 2).parquet(source)
        change_subscriber.start_subscriber(stream, lambda: spark.read.option("recursiveFileLookup", "true").parquet(source), join_time, table,
                                           os.path.join(scratch_dir, "checkpoint"), trigger={"availableNow": True}).awaitTermination()
    current = {}
    for row in log:
        if row[5] <= join_time:
            current[row[0]] = max(current.get(row[0], row), row, key=lambda r: r[2])
    want = [(*row, True) for row in current.values()] + [(*row, False) for row in log if row[5] > join_time]
    assert sorted(map(tuple, change_subscriber.received(spark, table).collect()), key=str) == sorted(want, key=str)
