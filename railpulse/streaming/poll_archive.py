"""Poll files kept by the date of their poll, so that a job over a few days decodes those days only.

The archive is a Parquet folder with a subfolder for each date and, below it, one for each micro-batch
that brought files of that date.  Files that land late join their own date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railpulse.operators import windows as win
from railpulse.operators.feed import observations
from railpulse.sources.gtfs_rt import decode_feed
from railpulse.sources.snapshots import with_poll_columns

POLLS = "path string, modification_time timestamp, length long, content binary, poll_date date, batch_id bigint"


def start_poll_archive(snapshot_stream: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """File every landed poll (see ``read_snapshot_files``) under its date (UTC), each once.

    A batch repeated after a failure replaces what it wrote.  Files whose name holds no time are kept
    under no date.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        dated = with_poll_columns(batch).select("path", "modification_time", "length", "content", F.to_date("event_time").alias("poll_date"),
                                                F.lit(batch_id).alias("batch_id"))
        dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("poll_date", "batch_id").parquet(folder)

    return snapshot_stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint) \
        .trigger(**(trigger or {"processingTime": "60 seconds"})).start()


def archived_polls(spark: SparkSession, folder: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Polls of the dates ``first`` to ``last``, both included; the scan opens no other date's files."""
    polls = spark.read.schema(POLLS).parquet(folder)
    if first is not None:
        polls = polls.where(F.col("poll_date") >= F.lit(first))
    if last is not None:
        polls = polls.where(F.col("poll_date") <= F.lit(last))
    return with_poll_columns(polls.drop("poll_date", "batch_id"))


def line_delays_of_dates(spark: SparkSession, folder: str, stops: DataFrame, trips: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Average delay of each line in the windows that start on the dates ``first`` to ``last``, from every
    poll of the archive, late ones included.

    The last windows reach into the following date, which is read too.
    """
    polls = archived_polls(spark, folder, first, last + dt.timedelta(days=1))
    decoded = decode_feed(polls.select("path", "feed", "event_time", "modification_time", "is_retry", "content"))
    delays = win.windowed_line_delays(observations(decoded, stops, trips))
    return delays.where(F.to_date("window_start").between(F.lit(first), F.lit(last)))
