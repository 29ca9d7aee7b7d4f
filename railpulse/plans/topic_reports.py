"""Jobs over the topic archives: typing, re-encoding, Avro copies, the line-delay table
computed from the observation topic, and audits of both topics.

Each job takes ``(spark, data_dir)`` with the Parquet tables ``delay_topic`` and
``post_topic`` (Kafka envelope columns); ``*_of`` variants take DataFrames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.operators import windows as win
from railpulse.sources import topics
from railpulse.sources.tables import read_table


def delay_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "delay_topic")


def post_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_topic")


# ---- typing and encoding ------------------------------------------------------------------

def observation_topic_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed observation records, one per (partition, offset), with a ``bad`` flag."""
    return topics.parse_observations(topics.distinct_records(delay_envelope(spark, data_dir)))


def post_topic_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed post records with exact 64-bit ids, one per (partition, offset), flagged ``bad``."""
    return topics.parse_posts(topics.distinct_records(post_envelope(spark, data_dir))).drop(
        "event_time", "bad_reason")


def observations_of(envelope: DataFrame) -> DataFrame:
    """Good, distinct observation records."""
    return topics.observation_records(envelope)


def observation_topic_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode typed observations as topic records keyed by the observation id."""
    good = observations_of(delay_envelope(spark, data_dir)).where(F.col("id").isNotNull())
    return topics.encode_observations(good)


def post_topic_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each distinct raw post as a post topic record keyed by its decimal id."""
    posts = read_table(spark, data_dir, "post_archive").dropDuplicates(["id"])
    return topics.encode_posts(posts, id_col="id", created_col="created_at", text_col="text",
                               time="received_at")


def delay_topic_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse exact archive repeats and producer retries into one record each."""
    return topics.collapse_repeats(delay_envelope(spark, data_dir))


# ---- line delays from the observation topic -----------------------------------------------

def windowed_records(envelope: DataFrame) -> DataFrame:
    """Each good record with a headsign once per hopping window it falls in, flagged
    ``accepted`` by its partition's grace rule.  Every distinct record, bad ones included,
    advances its partition's stream time."""
    records = topics.parse_observations(topics.distinct_records(envelope))
    cutoffs = win.arrival_cutoffs(records, "offset", "event_time", ["partition"])
    good = records.where(~F.col("bad") & F.col("headsign").isNotNull())
    return win.with_grace(good, cutoffs, "offset", ["partition"])


def line_delays_of(envelope: DataFrame) -> DataFrame:
    """Final state of the line-delay table computed from the observation topic."""
    return win.line_delays(windowed_records(envelope).where("accepted"))


def delay_topic_to_line_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream job's final table, replayed as a batch with the per-partition grace rule."""
    return line_delays_of(delay_envelope(spark, data_dir))


def line_delay_replay_from_time(spark: SparkSession, data_dir: str, from_time: dt.datetime = dt.datetime(2024, 3, 5, 12)) -> DataFrame:
    """The line-delay table rebuilt from a chosen time (UTC) on, as after an outage."""
    return line_delays_of(topics.records_from(delay_envelope(spark, data_dir), from_time.replace(tzinfo=dt.timezone.utc)))


def late_data_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line and window: records accepted and records refused by the grace rule."""
    windowed = windowed_records(delay_envelope(spark, data_dir))
    return windowed.groupBy("headsign", "window_start", "window_end").agg(
        F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("late")) \
        .select("headsign", "window_start", "window_end", "accepted", "late")


def line_delay_final_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit-on-close: windows whose grace has passed by the newest timestamp of the table."""
    envelope = delay_envelope(spark, data_dir)
    newest = envelope.select(F.max("timestamp")).scalar()
    return win.closed_windows(line_delays_of(envelope), newest)


def window_retention(spark: SparkSession, data_dir: str, retention_seconds: int = 24 * 3600) -> DataFrame:
    """Line-delay rows still inside the retention, measured from the newest event."""
    return win.retained(delay_topic_to_line_delays(spark, data_dir), retention_seconds)


def emit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version each window's row takes as accepted records arrive."""
    accepted = windowed_records(delay_envelope(spark, data_dir)).where("accepted")
    return win.sliced_change_log(accepted, ["partition", "offset"])


def line_delay_current_state_of(changes: DataFrame) -> DataFrame:
    """The current line-delay table from appended change rows (highest batch id per key)."""
    return win.current_state(changes).select(*win.LINE_DELAY_COLUMNS)


# ---- reports over the observation topic ---------------------------------------------------

def line_delay_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line and clock hour: mean, least and greatest delay, records and trips."""
    obs = observations_of(delay_envelope(spark, data_dir)).where(
        F.col("headsign").isNotNull() & F.col("delay").isNotNull())
    return obs.groupBy("headsign", F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.avg("delay").alias("delay"), F.min("delay").alias("min_delay"),
        F.max("delay").alias("max_delay"), F.count("*").alias("records"),
        F.count_distinct("trip_id").alias("trips"))


def top_delays_per_line(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` largest delays per line and day.

    ``row_number() <= k`` lets the optimizer insert a partial per-group limit before the
    shuffle, so a hot line moves at most ``k`` rows per task.
    """
    obs = observations_of(delay_envelope(spark, data_dir)).where(
        F.col("headsign").isNotNull() & F.col("delay").isNotNull()).withColumn(
        "day", F.to_date("event_time"))
    w = Window.partitionBy("headsign", "day").orderBy(
        F.col("delay").desc(), "event_time", "partition", "offset")
    return obs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "headsign", "day", F.col("rank").cast("int").alias("rank"), "delay", "id", "trip_id",
        F.col("event_time").alias("timestamp"))


def delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per line and day."""
    obs = observations_of(delay_envelope(spark, data_dir)).where(
        F.col("headsign").isNotNull() & F.col("delay").isNotNull())
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], 10000)
    agg = obs.groupBy("headsign", F.to_date("event_time").alias("day")).agg(
        F.count("*").alias("records"), q.alias("q"))
    return agg.select("headsign", "day", "records", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def distinct_trips_approx(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct trips per line and hopping window, from mergeable sketches.

    Records are summarised once per (line, 15-minute slice) into a count and an HLL sketch;
    each window then unions the sketches of its four slices, so raw rows are never
    replicated per window.
    """
    obs = observations_of(delay_envelope(spark, data_dir)).where(
        F.col("headsign").isNotNull() & F.col("trip_id").isNotNull())
    slices = obs.groupBy("headsign", F.window("event_time", "15 minutes").start.alias("slice")).agg(
        F.count("*").alias("records"), F.hll_sketch_agg("trip_id", lg_k).alias("sketch"))
    windowed = win.with_windows(slices, "slice")
    return windowed.groupBy("headsign", "window_start").agg(
        F.sum("records").alias("records"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("trips"))


def trip_run_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 10) -> DataFrame:
    """Split each trip's records into runs separated by silences longer than the gap.

    Trip ids come back every service day, so records are split into runs within a trip and day; runs
    that go on past midnight are then joined over the much smaller table of runs.
    """
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    order = ["event_time", "partition", "offset"]

    def numbered(rows: DataFrame, keys: list[str], begin: str, end: str, sort: list[str]) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(*sort)
        new = F.coalesce((F.col(begin) > F.lag(end).over(w) + gap).cast("int"), F.lit(1))
        return rows.withColumn("_new", new).withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    obs = observations_of(delay_envelope(spark, data_dir)).where(F.col("trip_id").isNotNull()).withColumn("_day", F.to_date("event_time"))
    by_day = numbered(obs, ["trip_id", "_day"], "event_time", "event_time", order).groupBy("trip_id", "_day", "_run").agg(
        F.min("event_time").alias("run_start"), F.max("event_time").alias("run_end"),
        F.count("*").alias("records"), F.max("delay").alias("max_delay"),
        F.max_by(F.struct("delay", "headsign"), F.struct(*order)).alias("_last"))
    runs = numbered(by_day.drop("_run"), ["trip_id"], "run_start", "run_end", ["run_start"])
    return runs.groupBy("trip_id", "_run").agg(
        F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"), F.sum("records").alias("records"),
        F.max("max_delay").alias("max_delay"), F.max_by("_last", "run_start").alias("_last")).select(
        "trip_id", "run_start", "run_end", "records", "max_delay",
        F.col("_last.delay").alias("last_delay"), F.col("_last.headsign").alias("headsign"))


# ---- post topic ---------------------------------------------------------------------------

def post_topic_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post id: records, distinct versions, first and last arrival, whether text changed."""
    posts = topics.post_records(post_envelope(spark, data_dir))
    version = F.struct("created_date", "tweet_text")
    agg = posts.groupBy("tweet_id").agg(
        F.count("*").alias("records"), F.count_distinct(version).alias("_v"),
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"))
    return agg.select("tweet_id", "records", F.col("_v").alias("versions"), "first_seen",
                      "last_seen", (F.col("_v") > 1).alias("text_changed"))


def latest_posts_of(posts: DataFrame) -> DataFrame:
    """One row per tweet_id from its latest record by (timestamp, offset)."""
    picked = F.max_by(F.struct("created_date", "tweet_text"), F.struct("event_time", "offset"))
    return posts.groupBy("tweet_id").agg(picked.alias("_p")).select(
        "tweet_id", F.col("_p.created_date").alias("created_date"),
        F.col("_p.tweet_text").alias("tweet_text"))


def post_topic_to_post_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post table the sink job maintains: the current version of every post id."""
    return latest_posts_of(topics.post_records(post_envelope(spark, data_dir)))


# ---- quarantine ---------------------------------------------------------------------------

def quarantine_of(decoded: DataFrame, delay_env: DataFrame, post_env: DataFrame,
                  with_raw: bool = False) -> DataFrame:
    """Every unreadable poll file and topic record with its location and reason.

    ``with_raw`` adds the raw bytes (``raw``) so they can be kept beside the table.
    """
    def locator():
        return F.concat(F.col("partition").cast("string"), F.lit(":"), F.col("offset").cast("string"))

    files = decoded.where("decode_error").select(
        F.lit("feed_snapshots").alias("source"), F.col("path").alias("locator"),
        F.col("error_reason").alias("reason"), "event_time", *(["raw"] if with_raw else []))
    delay = topics.distinct_records(delay_env)
    delay_ok = topics.is_json_object(F.col("value").cast("string"))
    delay_bad = delay.where(~delay_ok).select(
        F.lit("delay_topic").alias("source"), locator().alias("locator"),
        F.when(F.col("value").isNull(), "null_value").otherwise("malformed_json").alias("reason"),
        F.col("timestamp").alias("event_time"), *([F.col("value").alias("raw")] if with_raw else []))
    post = topics.distinct_records(post_env).withColumn("_key_text", F.col("key").cast("string"))
    post_ok = topics.is_json_object(F.col("value").cast("string"))
    post_reason = F.when(F.col("value").isNull(), F.lit("null_value")) \
        .when(~post_ok, F.lit("malformed_json")) \
        .when(topics.decimal_id("_key_text").isNull(), F.lit("bad_key"))
    post_bad = post.withColumn("_reason", post_reason).where(F.col("_reason").isNotNull()).select(
        F.lit("post_topic").alias("source"), locator().alias("locator"),
        F.col("_reason").alias("reason"), F.col("timestamp").alias("event_time"),
        *([F.col("value").alias("raw")] if with_raw else []))
    return files.unionByName(delay_bad).unionByName(post_bad)


def bad_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quarantine table of unreadable poll files and topic records."""
    from railpulse.plans.feed_reports import decoded_archive

    return quarantine_of(decoded_archive(spark, data_dir), delay_envelope(spark, data_dir),
                         post_envelope(spark, data_dir))


def write_quarantine(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the quarantine table with the raw bytes of each bad item beside it."""
    from railpulse.plans.feed_reports import snapshots
    from railpulse.sources.gtfs_rt import decode_feed

    files = snapshots(spark, data_dir).select("path", "event_time", "content", F.col("content").alias("raw"))
    quarantine_of(decode_feed(files), delay_envelope(spark, data_dir), post_envelope(spark, data_dir),
                  with_raw=True).write.mode("overwrite").partitionBy("source").parquet(path)


# ---- Avro copies --------------------------------------------------------------------------

def observation_avro_convert(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Copy every good observation record to Avro files under ``out_dir`` and read them back.

    Producer retries stay separate rows; timestamps keep their microseconds.
    """
    from railpulse.sinks.avro import read_avro, write_avro

    good = observations_of(delay_envelope(spark, data_dir)).select(
        "id", "trip_id", "delay", "stop_name", "headsign", "event_time")
    write_avro(good, out_dir)
    return read_avro(spark, out_dir)


def post_avro_convert(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Copy every good post record to Avro files under ``out_dir`` and read them back;
    64-bit ids keep every digit and null dates stay null."""
    from railpulse.sinks.avro import read_avro, write_avro

    good = topics.post_records(post_envelope(spark, data_dir)).select(
        "tweet_id", "created_date", "tweet_text")
    write_avro(good, out_dir)
    return read_avro(spark, out_dir)


# ---- reference SQL ------------------------------------------------------------------------
# Plain SQL statements of what some jobs compute, over views named after the tables; tests
# run them on an embedded SQL engine and compare with the Spark jobs.

# The typed observation records: each (partition, offset) once, JSON objects only.
_OBSERVATION_RECORDS_CTE = """
WITH records AS (
    SELECT DISTINCT ON (partition, "offset") partition, "offset", key, value, "timestamp"
    FROM delay_topic
), texts AS (
    SELECT partition, "offset", CAST("timestamp" AT TIME ZONE 'UTC' AS TIMESTAMP) AS event_time,
           CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS id,
           CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS raw
    FROM records
), valid AS (
    SELECT *, CASE WHEN json_valid(raw) THEN raw END AS v FROM texts
), typed AS (
    SELECT partition, "offset", event_time, id, coalesce(json_type(v) = 'OBJECT', false) AS ok, v
    FROM valid
), observations AS (
    SELECT partition, "offset", event_time, id,
           CASE WHEN ok THEN json_extract_string(v, '$.trip_id') END AS trip_id,
           CASE WHEN ok AND json_type(v, '$.delay') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(v, '$.delay') AS BIGINT) END AS delay,
           CASE WHEN ok THEN json_extract_string(v, '$.stop_name') END AS stop_name,
           CASE WHEN ok THEN json_extract_string(v, '$.headsign') END AS headsign,
           NOT ok AS bad
    FROM typed
)
"""

OBSERVATION_RECORDS_SQL = _OBSERVATION_RECORDS_CTE + """
SELECT partition, "offset", event_time, id, trip_id, delay, stop_name, headsign, bad FROM observations
"""

HOURLY_LINE_DELAY_SQL = _OBSERVATION_RECORDS_CTE + """
SELECT headsign, date_trunc('hour', event_time) AS hour, avg(delay) AS delay,
       min(delay) AS min_delay, max(delay) AS max_delay, count(*) AS records,
       count(DISTINCT trip_id) AS trips
FROM observations
WHERE NOT bad AND headsign IS NOT NULL AND delay IS NOT NULL
GROUP BY headsign, date_trunc('hour', event_time)
"""

TOP_DELAYS_PER_LINE_SQL = _OBSERVATION_RECORDS_CTE + """
, ranked AS (
    SELECT headsign, CAST(event_time AS DATE) AS day,
           CAST(row_number() OVER (PARTITION BY headsign, CAST(event_time AS DATE)
                                   ORDER BY delay DESC, event_time, partition, "offset") AS INTEGER) AS rank,
           delay, id, trip_id, event_time AS "timestamp"
    FROM observations
    WHERE NOT bad AND headsign IS NOT NULL AND delay IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 5
"""

COLLAPSED_RECORDS_SQL = """
WITH records AS (
    SELECT DISTINCT ON (partition, "offset") partition, "offset", key, value, "timestamp"
    FROM delay_topic
), grouped AS (
    SELECT *, row_number() OVER (PARTITION BY key, value, "timestamp" ORDER BY partition, "offset") AS pick,
           count(*) OVER (PARTITION BY key, value, "timestamp") AS copies
    FROM records
)
SELECT partition, "offset", key, value, CAST("timestamp" AT TIME ZONE 'UTC' AS TIMESTAMP) AS "timestamp", copies
FROM grouped WHERE pick = 1
"""

# The good post records: each (partition, offset) once, a plain decimal key, a JSON object.
_POST_RECORDS_CTE = """
WITH records AS (
    SELECT DISTINCT ON (partition, "offset") partition, "offset", key, value, "timestamp"
    FROM post_topic
), texts AS (
    SELECT partition, "offset", CAST("timestamp" AT TIME ZONE 'UTC' AS TIMESTAMP) AS event_time,
           CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS k,
           CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS raw
    FROM records
), texts_valid AS (
    SELECT *, CASE WHEN json_valid(raw) THEN raw END AS v FROM texts
), posts AS (
    SELECT partition, "offset", event_time,
           try_cast(k AS BIGINT) AS tweet_id,
           CAST(try_cast(json_extract_string(v, '$.CREATED_DATE') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
               AS created_date,
           json_extract_string(v, '$.TWEET_TEXT') AS tweet_text
    FROM texts_valid
    WHERE regexp_full_match(coalesce(k, ''), '-?[0-9]+') AND try_cast(k AS BIGINT) IS NOT NULL
      AND coalesce(json_type(v) = 'OBJECT', false)
)
"""

POST_VERSIONS_SQL = _POST_RECORDS_CTE + """
, versions AS (
    SELECT tweet_id, count(*) AS versions
    FROM (SELECT DISTINCT tweet_id, created_date, tweet_text FROM posts) GROUP BY tweet_id
)
SELECT p.tweet_id, count(*) AS records, any_value(v.versions) AS versions,
       min(event_time) AS first_seen, max(event_time) AS last_seen, any_value(v.versions) > 1 AS text_changed
FROM posts p JOIN versions v USING (tweet_id)
GROUP BY p.tweet_id
"""

CURRENT_POSTS_SQL = _POST_RECORDS_CTE + """
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY event_time DESC, "offset" DESC) AS pick
    FROM posts
)
SELECT tweet_id, created_date, tweet_text FROM ranked WHERE pick = 1
"""

# Each good record with a headsign, once per window it falls in, flagged by the grace rule:
# the partition's stream time is the largest timestamp at offsets up to the record's own.
_WINDOWED_RECORDS_CTE = _OBSERVATION_RECORDS_CTE + """
, timed AS (
    SELECT *, max(event_time) OVER (PARTITION BY partition ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time
    FROM observations
), hopped AS (
    SELECT *, make_timestamp((epoch_us(event_time) // 900000000) * 900000000
                             - unnest([0, 1, 2, 3]) * CAST(900000000 AS BIGINT)) AS window_start
    FROM timed WHERE NOT bad AND headsign IS NOT NULL
), windowed AS (
    SELECT *, window_start + INTERVAL 1 HOUR AS window_end,
           stream_time < window_start + INTERVAL 90 MINUTE AS accepted
    FROM hopped
), line_delays AS (
    SELECT headsign, [headsign] AS headsign_col, avg(delay) AS delay, window_start,
           window_start + INTERVAL 1 HOUR AS window_end, max(event_time) AS window_emit
    FROM windowed WHERE accepted
    GROUP BY headsign, window_start
)
"""

TOPIC_LINE_DELAYS_SQL = _WINDOWED_RECORDS_CTE + "SELECT * FROM line_delays"

GRACE_AUDIT_SQL = _WINDOWED_RECORDS_CTE + """
SELECT headsign, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) FILTER (WHERE accepted) AS accepted, count(*) FILTER (WHERE NOT accepted) AS late
FROM windowed GROUP BY headsign, window_start
"""

CLOSED_WINDOWS_SQL = _WINDOWED_RECORDS_CTE + """
SELECT * FROM line_delays
WHERE window_end + INTERVAL 30 MINUTE
      <= (SELECT max(CAST("timestamp" AT TIME ZONE 'UTC' AS TIMESTAMP)) FROM delay_topic)
"""

RETAINED_WINDOWS_SQL = _WINDOWED_RECORDS_CTE + """
SELECT * FROM line_delays
WHERE window_start > (SELECT max(window_emit) FROM line_delays) - INTERVAL 1 DAY
"""

WINDOW_VERSIONS_SQL = _WINDOWED_RECORDS_CTE + """
SELECT headsign, window_start,
       row_number() OVER w AS version,
       avg(delay) OVER w AS delay,
       window_end,
       max(event_time) OVER w AS window_emit
FROM windowed WHERE accepted
WINDOW w AS (PARTITION BY headsign, window_start ORDER BY event_time, partition, "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

POST_RECORDS_SQL = """
WITH records AS (
    SELECT DISTINCT ON (partition, "offset") partition, "offset", key, value, "timestamp"
    FROM post_topic
), texts AS (
    SELECT partition, "offset",
           CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS k,
           CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value) END AS v
    FROM records
), typed AS (
    SELECT partition, "offset",
           CASE WHEN regexp_full_match(coalesce(k, ''), '-?[0-9]+') THEN try_cast(k AS BIGINT) END AS tweet_id,
           coalesce(json_type(v) = 'OBJECT', false) AS ok, v
    FROM texts
)
SELECT partition, "offset", tweet_id,
       CASE WHEN ok AND tweet_id IS NOT NULL THEN
           CAST(try_cast(json_extract_string(v, '$.CREATED_DATE') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
       END AS created_date,
       CASE WHEN ok AND tweet_id IS NOT NULL THEN json_extract_string(v, '$.TWEET_TEXT') END AS tweet_text,
       NOT ok OR tweet_id IS NULL AS bad
FROM typed
"""

TRIP_RUNS_SQL = _OBSERVATION_RECORDS_CTE + """
, ordered AS (
    SELECT *, lag(event_time) OVER (PARTITION BY trip_id ORDER BY event_time, partition, "offset") AS previous_time
    FROM observations WHERE NOT bad AND trip_id IS NOT NULL
), runs AS (
    SELECT *, sum(CASE WHEN previous_time IS NULL OR event_time > previous_time + INTERVAL 10 MINUTE
                       THEN 1 ELSE 0 END)
                  OVER (PARTITION BY trip_id ORDER BY event_time, partition, "offset"
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
    FROM ordered
), last_rows AS (
    SELECT *, row_number() OVER (PARTITION BY trip_id, run_id
                                 ORDER BY event_time DESC, partition DESC, "offset" DESC) AS from_end
    FROM runs
)
SELECT trip_id, min(event_time) AS run_start, max(event_time) AS run_end, count(*) AS records,
       max(delay) AS max_delay, any_value(delay) FILTER (WHERE from_end = 1) AS last_delay,
       any_value(headsign) FILTER (WHERE from_end = 1) AS headsign
FROM last_rows GROUP BY trip_id, run_id
"""
