"""Topic records (Kafka envelope columns) for observations and posts.

An *envelope* has Spark's Kafka columns: ``key``, ``value`` (binary), ``topic``,
``partition``, ``offset``, ``timestamp``.  Archives of a topic may hold exact repeats of a
record; each distinct (topic, partition, offset) is one record.  JSON is parsed with a
declared schema; a value that is null or not a JSON object is flagged ``bad``, and a field of
the wrong JSON type reads as null without losing the record's other fields.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

OBSERVATION_JSON = StructType([
    StructField("id", StringType()),
    StructField("trip_id", StringType()),
    StructField("delay", LongType()),
    StructField("stop_name", StringType()),
    StructField("headsign", StringType()),
])
# The post producer writes upper-case JSON names; they are matched exactly.
POST_JSON = StructType([
    StructField("TWEET_ID", LongType()),
    StructField("CREATED_DATE", StringType()),
    StructField("TWEET_TEXT", StringType()),
])

OBSERVATION_TOPIC = "rail_trip_updates_flat"
POST_TOPIC = "rider_posts"


def read_kafka(spark: SparkSession, servers: str, topic: str, stream: bool = True,
               starting_offsets: str = "earliest") -> DataFrame:
    """Read a topic with Spark's Kafka source (needs the Kafka connector on the classpath).

    Starts from the earliest offset by default so replays are repeatable.
    """
    reader = spark.readStream if stream else spark.read
    return reader.format("kafka").option("kafka.bootstrap.servers", servers) \
        .option("subscribe", topic).option("startingOffsets", starting_offsets).load()


def records_from(envelope: DataFrame, time: dt.datetime) -> DataFrame:
    """Records from a chosen time on: each partition from its first offset with a timestamp at or after
    ``time``.  Later offsets count whatever their timestamps; a partition without such an offset gives none.

    The first offsets, one for each partition, become filters of the scan, so files and row groups that
    end before them are not read.
    """
    firsts = envelope.where(F.col("timestamp") >= F.lit(time)).groupBy("topic", "partition").agg(F.min("offset").alias("first")).collect()
    wanted = F.lit(False)
    for row in firsts:
        wanted = wanted | ((F.col("topic") == row.topic) & (F.col("partition") == row.partition) & (F.col("offset") >= row.first))
    return envelope.where(wanted)


def distinct_records(envelope: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): a record's position names it, so archive
    repeats at one position are exact copies and collapse as whole rows.  Grouping on
    every column runs as a hash aggregate (binary keys included) with a partial
    aggregate before the shuffle; no sort."""
    return envelope.distinct()


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one JSON object and nothing else.

    Spark's JSON functions stop reading after the first value.  Inside a list and inside an object
    the text must end where its value ends, and no text can close both.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<_:string>>", strict)
    named = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "struct<v:struct<_:string>>", strict)
    return F.coalesce((F.size(listed) == 1) & F.get(listed, F.lit(0)).isNotNull() & named["v"].isNotNull(), F.lit(False))


def parse_observations(envelope: DataFrame) -> DataFrame:
    """Type the observation topic into flat rows.

    Columns: partition, offset, event_time (record timestamp), id (key as UTF-8), trip_id,
    delay (only a JSON integer, else null), stop_name, headsign, bad.  ``bad`` records (null
    value or not a JSON object) have null JSON fields.  Works on streams.  The value is
    parsed once, in its own projection, and every field reads that one struct.
    """
    staged = envelope.select(
        "partition", "offset", F.col("timestamp").alias("event_time"),
        F.col("key").cast("string").alias("id"), F.col("value").cast("string").alias("_text"))
    parsed = staged.select("*", is_json_object(F.col("_text")).alias("_ok"),
                           F.from_json("_text", OBSERVATION_JSON).alias("_json"))
    return parsed.select(
        "partition", "offset", "event_time", "id",
        *[F.when(F.col("_ok"), F.col("_json")[name]).alias(name)
          for name in ("trip_id", "delay", "stop_name", "headsign")],
        (~F.col("_ok")).alias("bad"),
    )


def observation_records(spark_or_envelope: DataFrame) -> DataFrame:
    """Distinct, parsed, good observation records of a topic archive."""
    return parse_observations(distinct_records(spark_or_envelope)).where(~F.col("bad"))


def decimal_id(text_col: str) -> Column:
    """Read a text column as a decimal 64-bit integer: ASCII digits with an optional leading
    minus, nothing else (no spaces, no plus sign); other or out-of-range text gives null."""
    return F.when(F.col(text_col).rlike(r"\A-?[0-9]+\z"),
                  F.expr(f"try_cast(`{text_col}` AS BIGINT)"))


def iso_utc(text: Column) -> Column:
    """Read ISO-8601 text (``...Z`` or with an offset) as a UTC timestamp; null stays null."""
    return F.try_to_timestamp(text)


def parse_posts(envelope: DataFrame) -> DataFrame:
    """Type the post topic into post rows with exact 64-bit ids.

    Columns: partition, offset, event_time (record timestamp), tweet_id (the key as decimal
    text), created_date, tweet_text, bad.  ``bad`` when the key is not a plain decimal id or
    the value is null or not a JSON object; then the JSON fields are null.
    """
    keyed = envelope.withColumn("_key_text", F.col("key").cast("string"))
    text = F.col("value").cast("string")
    ok = is_json_object(text)
    parsed = F.from_json(text, POST_JSON)
    tweet_id = decimal_id("_key_text")
    return keyed.select(
        "partition", "offset", F.col("timestamp").alias("event_time"),
        tweet_id.alias("tweet_id"),
        F.when(ok & tweet_id.isNotNull(), iso_utc(parsed["CREATED_DATE"])).alias("created_date"),
        F.when(ok & tweet_id.isNotNull(), parsed["TWEET_TEXT"]).alias("tweet_text"),
        (~ok | tweet_id.isNull()).alias("bad"),
        F.when(~ok, F.when(F.col("value").isNull(), F.lit("null_value")).otherwise(F.lit("malformed_json")))
         .when(tweet_id.isNull(), F.lit("bad_key")).alias("bad_reason"),
    )


def post_records(envelope: DataFrame) -> DataFrame:
    """Distinct, parsed, good post records of a topic archive."""
    return parse_posts(distinct_records(envelope)).where(~F.col("bad"))


def encode_observations(obs: DataFrame, time: str = "event_time") -> DataFrame:
    """Observation rows to topic records: key = id (UTF-8), value = the five fields as JSON
    with nulls written out, timestamp = event time."""
    value = F.to_json(F.struct("id", "trip_id", "delay", "stop_name", "headsign"),
                      {"ignoreNullFields": "false"})
    return obs.select(F.col("id").cast("binary").alias("key"), value.cast("binary").alias("value"),
                      F.col(time).alias("timestamp"))


def iso_z(ts: Column) -> Column:
    """A timestamp as ISO-8601 UTC text ending in ``Z``, to the microsecond."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def encode_posts(posts: DataFrame, id_col: str = "tweet_id", created_col: str = "created_date",
                 text_col: str = "tweet_text", time: str = "timestamp") -> DataFrame:
    """Post rows to topic records keyed by the decimal id.

    The value is a JSON object with upper-case names TWEET_ID, CREATED_DATE, TWEET_TEXT;
    every name is written, null included.  The id is a JSON integer with every digit.
    """
    value = F.to_json(F.struct(
        F.col(id_col).alias("TWEET_ID"),
        iso_z(F.col(created_col)).alias("CREATED_DATE"),
        F.col(text_col).alias("TWEET_TEXT")), {"ignoreNullFields": "false"})
    return posts.select(F.col(id_col).cast("string").cast("binary").alias("key"),
                        value.cast("binary").alias("value"), F.col(time).alias("timestamp"))


def collapse_repeats(envelope: DataFrame) -> DataFrame:
    """Merge records equal in key, value and timestamp (nulls equal): exact archive repeats
    and producer retries.  The member with the smallest (partition, offset) is kept;
    ``copies`` counts distinct (partition, offset) in the group.

    A position is one number, partition * 2**63 + offset, so Spark aggregates by hash and never
    sorts the topic by its values.
    """
    position = F.expr("cast(partition as decimal(12,0)) * 9223372036854775808BD + cast(offset as decimal(19,0))")
    records = envelope.select("key", "value", "timestamp", position.alias("_position")).distinct()
    grouped = records.groupBy("key", "value", "timestamp").agg(F.min("_position").alias("_first"), F.count("*").alias("copies"))
    return grouped.select(F.expr("cast(_first div 9223372036854775808BD as int)").alias("partition"),
                          F.expr("cast(_first % 9223372036854775808BD as long)").alias("offset"),
                          "key", "value", "timestamp", "copies")
