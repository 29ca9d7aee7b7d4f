"""Joining the line-delay change log late: the table as it stood, then every later change once.

A subscriber that joins at some time doesn't need the versions before it, only the one that was current.
It takes that snapshot once, in its first micro-batch, and from then on passes on each change whose
version is newer than the snapshot's.  Progress is kept in the stream's checkpoint, so it can stop at any
point and go on later; a batch that is repeated replaces what it wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railpulse.operators import windows as win
from railpulse.streaming.batch_folders import read_batch, read_batches, write_batch

CHANGE = "headsign string, window_start timestamp, version bigint, delay double, window_end timestamp, window_emit timestamp"
EVERY_MINUTE = {"processingTime": "60 seconds"}


def start_subscriber(changes: DataFrame, read_log: Callable[[], DataFrame], join_time: dt.datetime, table: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Follow ``changes``, the change log as a stream, from ``join_time`` (UTC) on.  ``read_log`` gives the
    log as it stands; it is read once, for the snapshot."""
    names = [field.split()[0] for field in CHANGE.split(", ")]
    joined = F.lit(join_time.replace(tzinfo=dt.timezone.utc))

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id == 0:
            current = win.current_state(read_log().select(*names).where(F.col("window_emit") <= joined), version="version", keep_version=True)
            write_batch(current.select(*names), f"{table}/snapshot", 0)
        seen = read_batch(spark, f"{table}/snapshot", CHANGE, 0).select(
            F.col("headsign").alias("_headsign"), F.col("window_start").alias("_start"), F.col("version").alias("_version"))
        same = F.col("headsign").eqNullSafe(F.col("_headsign")) & (F.col("window_start") == F.col("_start"))
        later = batch.join(seen, same, "left").where(F.col("version") > F.coalesce("_version", F.lit(0)))
        write_batch(later.select(*names), f"{table}/changes", batch_id)

    return changes.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint) \
        .trigger(**(trigger or EVERY_MINUTE)).start()


def received(spark: SparkSession, table: str) -> DataFrame:
    """Everything the subscriber got so far; ``snapshot`` marks the rows it got on joining."""
    first, later = (read_batches(spark, f"{table}/{part}", f"{CHANGE}, batch_id bigint").drop("batch_id") for part in ("snapshot", "changes"))
    return first.withColumn("snapshot", F.lit(True)).unionByName(later.withColumn("snapshot", F.lit(False)))
