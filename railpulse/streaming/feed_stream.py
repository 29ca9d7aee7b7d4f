"""The feed producer as a stream: landing poll files to records of the observation topic.

Poll files are picked up in landing order by the file source; each micro-batch is then an ordinary
batch DataFrame, so the same operators as the archive replay run on it.  The checkpoint records
which files were processed, and each micro-batch writes its own folders (see ``batch_folders``), so a
restart neither loses nor repeats a poll.  Bad payloads are set aside with their path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railpulse.operators.feed import observation_records, observations
from railpulse.sources.gtfs_rt import decode_feed
from railpulse.sources.topics import OBSERVATION_JSON, encode_observations
from railpulse.streaming.batch_folders import write_batch


def start_producer(snapshot_stream: DataFrame, stops: DataFrame, trips: DataFrame, out_dir: str,
                   checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the producer over a stream of poll files (see ``read_snapshot_files``).

    Records go to ``<out_dir>/records``, bad payloads to ``<out_dir>/quarantine``.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_feed(batch.select("path", "feed", "event_time", "modification_time", "is_retry", "content")).persist()
        records = observation_records(observations(decoded, stops, trips))
        write_batch(encode_observations(records, time="timestamp"), f"{out_dir}/records", batch_id)
        write_batch(decoded.where("decode_error").select("path", "event_time", "error_reason"), f"{out_dir}/quarantine", batch_id)
        decoded.unpersist()

    return snapshot_stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint) \
        .trigger(**(trigger or {"processingTime": "60 seconds"})).start()


def publish_to_kafka(records: DataFrame, servers: str, topic: str) -> None:
    """Publish envelope records (key, value) to a Kafka topic (needs the Kafka connector)."""
    records.select("key", "value").write.format("kafka") \
        .option("kafka.bootstrap.servers", servers).option("topic", topic).save()


def read_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """All records the producer wrote so far."""
    return spark.read.parquet(f"{out_dir}/records").drop("batch_id")


def published_observations(spark: SparkSession, out_dir: str) -> DataFrame:
    """The producer's records read back as flat observations."""
    fields = F.from_json(F.col("value").cast("string"), OBSERVATION_JSON)
    return read_records(spark, out_dir).select(fields.alias("_o"), "timestamp").select("_o.*", "timestamp")
