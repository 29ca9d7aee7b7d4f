"""Line delays rebuilt from a chosen time on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from railpulse.plans import topic_reports


def rows_of(table):
    return sorted((r.headsign, r.window_start, r.delay, r.window_emit) for r in table.collect())


def test_replay_reads_each_partition_from_its_first_offset(spark, small_dir):
    records = topic_reports.delay_envelope(spark, small_dir)
    noon = dt.datetime(2024, 3, 5, 12)
    first = {}
    for r in records.select("partition", "offset", F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss").alias("at")).collect():
        if r.at >= str(noon):
            first[r.partition] = min(first.get(r.partition, r.offset), r.offset)
    starts = spark.createDataFrame(list(first.items()), "partition int, start long")
    later = records.join(starts, "partition").where(F.col("offset") >= F.col("start")).select(*records.columns)
    got = rows_of(topic_reports.line_delay_replay_from_time(spark, small_dir, noon))
    assert got == rows_of(topic_reports.line_delays_of(later)) and got
    everything = topic_reports.line_delay_replay_from_time(spark, small_dir, dt.datetime(2020, 1, 1))
    assert rows_of(everything) == rows_of(topic_reports.delay_topic_to_line_delays(spark, small_dir))
    assert rows_of(topic_reports.line_delay_replay_from_time(spark, small_dir, dt.datetime(2030, 1, 1))) == []
