"""Feed poll files: one raw GTFS-Realtime payload per file.

A poll file lands under ``landing/gtfs-rt/<feed>/<yyyy-mm-dd>/<poll epoch ms>.pb``; a
re-delivered copy sits under ``.../<feed>/retry/...``.  The poll time (event time) is the
epoch-millisecond number in the file name, not any time inside the payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.functions.columns import from_epoch_ms

SNAPSHOT_COLUMNS = ["path", "modification_time", "length", "content"]

# The fixed columns of Spark's binaryFile source; a file stream needs them declared.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def poll_time(path: Column) -> Column:
    """Event time of a poll file: the epoch milliseconds in its file name."""
    return from_epoch_ms(F.regexp_extract(path, r"(\d+)\.pb$", 1).cast("long"))


def feed_name(path: Column) -> Column:
    """The feed of a poll file: the path segment after ``landing/gtfs-rt/``."""
    return F.regexp_extract(path, r"gtfs-rt/([^/]+)/", 1)


def is_retry(path: Column) -> Column:
    """True for a re-delivered copy under a ``retry/`` folder."""
    return path.contains("/retry/")


def with_poll_columns(snapshots: DataFrame) -> DataFrame:
    """Add ``event_time``, ``feed`` and ``is_retry`` derived from the path."""
    return snapshots.withColumns({
        "event_time": poll_time(F.col("path")),
        "feed": feed_name(F.col("path")),
        "is_retry": is_retry(F.col("path")),
    })


def read_snapshot_files(spark: SparkSession, landing_dir: str, stream: bool = False,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Scan a landing folder of ``*.pb`` poll files, as a batch or as a stream.

    Uses the ``binaryFile`` source; the archive columns are rebuilt from it so both readers
    give the same rows.  A stream picks up files in landing order (oldest first).
    """
    if stream:
        reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA) \
            .option("pathGlobFilter", "*.pb") \
            .option("recursiveFileLookup", "true").option("latestFirst", "false")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        raw = reader.load(landing_dir)
    else:
        raw = spark.read.format("binaryFile").option("pathGlobFilter", "*.pb") \
            .option("recursiveFileLookup", "true").load(landing_dir)
    rel = F.regexp_extract(F.col("path"), r"(landing/gtfs-rt/.*)$", 1)
    files = raw.select(
        F.when(rel == "", F.col("path")).otherwise(rel).alias("path"),
        F.col("modificationTime").alias("modification_time"),
        F.col("length"),
        F.col("content"),
    )
    return with_poll_columns(files)
