"""Every stage of the feed, topic and post jobs as a table of its own.

The end-to-end jobs chain these stages; exposing each one over the whole archive lets a
team inspect, test and reuse a stage on its own (for example to audit which trip updates a
filter drops).  Each job takes ``(spark, data_dir)`` like the other jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.functions.columns import from_epoch_ms, observation_id
from railpulse.operators import feed as feed_ops
from railpulse.operators import rules as R
from railpulse.operators import windows as win
from railpulse.plans import feed_reports as fr
from railpulse.plans import post_reports as pr
from railpulse.plans import topic_reports as tr
from railpulse.sources import dimensions
from railpulse.sources.tables import read_table


def _good_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.good_polls(fr.decoded_archive(spark, data_dir))


# ---- scans ----------------------------------------------------------------------------------

def feed_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The poll archive as polls: path, feed, event time (from the file name), retry flag,
    landing time, size and payload."""
    return fr.snapshots(spark, data_dir).select(
        "path", "feed", "event_time", "is_retry", "modification_time", "length", "content")


def stops_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stops file read by column name into the (stop_id, stop_name) lookup."""
    return dimensions.stop_names(read_table(spark, data_dir, "stops_file"))


def trips_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips file read by column name into the (trip_id, headsign, route_id) lookup."""
    return dimensions.trip_lines(read_table(spark, data_dir, "trips_file"))


def post_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming raw posts with their arrival time, one row per post id."""
    return read_table(spark, data_dir, "post_archive").select(
        "id", "created_at", "text", "received_at").distinct()


# ---- feed flattening --------------------------------------------------------------------------

def entity_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per feed entity of every good poll, with its position in the poll."""
    return feed_ops.entities(_good_polls(spark, data_dir)).select(
        "path", "event_time", F.col("entity_index").cast("int").alias("entity_index"),
        F.col("entity.id").alias("entity_id"),
        F.col("entity.trip_update").isNotNull().alias("has_trip_update"),
        F.col("entity.has_vehicle").alias("has_vehicle"), F.col("entity.has_alert").alias("has_alert"))


def _trip_update_rows(updates: DataFrame) -> DataFrame:
    return updates.select(
        "path", "event_time", F.col("entity_index").cast("int").alias("entity_index"), "has_trip",
        "trip_id", "route_id", "start_date", "status",
        F.coalesce(F.size("stop_time_update"), F.lit(0)).cast("int").alias("stop_updates"))


def trip_update_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities that carry a trip update."""
    return _trip_update_rows(feed_ops.trip_updates(_good_polls(spark, data_dir)))


def active_trip_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip updates with a trip header and a status other than CANCELED (unset passes)."""
    return _trip_update_rows(feed_ops.active_trips(feed_ops.trip_updates(_good_polls(spark, data_dir))))


def nonempty_trip_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active trip updates whose stop list is not empty."""
    updates = feed_ops.trip_updates(_good_polls(spark, data_dir))
    return _trip_update_rows(feed_ops.with_stop_updates(feed_ops.active_trips(updates)))


def known_trip_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active, non-empty trip updates whose trip id is in the schedule (a semi join)."""
    updates = feed_ops.with_stop_updates(feed_ops.active_trips(feed_ops.trip_updates(_good_polls(spark, data_dir))))
    known = fr.trips_dim(spark, data_dir).select("trip_id")
    return _trip_update_rows(updates.join(known, "trip_id", "left_semi"))


def headsign_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept trip updates with the trip's headsign and route from the schedule."""
    kept = feed_ops.kept_trip_updates(_good_polls(spark, data_dir), fr.trips_dim(spark, data_dir))
    return kept.select("path", "event_time", F.col("entity_index").cast("int").alias("entity_index"),
                       "trip_id", "headsign", F.col("trip_route_id").alias("schedule_route_id"))


def _stop_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = feed_ops.kept_trip_updates(_good_polls(spark, data_dir), fr.trips_dim(spark, data_dir))
    return feed_ops.stop_updates(kept)


def stop_update_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stop update of every kept trip update, with its list position."""
    return _stop_rows(spark, data_dir).select(
        "path", "event_time", F.col("entity_index").cast("int").alias("entity_index"),
        F.col("stop_index").cast("int").alias("stop_index"), "trip_id",
        F.col("stop.stop_sequence").alias("stop_sequence"), F.col("stop.stop_id").alias("stop_id"),
        F.col("stop.arrival.delay").cast("long").alias("arrival_delay"),
        F.col("stop.departure.delay").cast("long").alias("departure_delay"))


def valid_stop_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop updates that carry an arrival delay and a stop id (zero and negative delays pass)."""
    rows = _stop_rows(spark, data_dir).where(feed_ops.is_valid_stop(F.col("stop")))
    return rows.select(
        "path", "event_time", F.col("entity_index").cast("int").alias("entity_index"),
        F.col("stop_index").cast("int").alias("stop_index"), "trip_id",
        F.col("stop.stop_id").alias("stop_id"), F.col("stop.arrival.delay").cast("long").alias("delay"))


def stop_name_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid stop updates with the stop's full name (unknown stop ids drop out)."""
    return fr.stop_observations(spark, data_dir).select(
        "path", "event_time", "entity_index", "stop_index", "trip_id", "stop_id", "stop_name", "delay")


def last_stop_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept trip update's last valid stop update, in list order."""
    return fr.last_stop_observations(spark, data_dir).select(
        "path", "event_time", F.col("entity_index").cast("int").alias("entity_index"),
        F.col("stop_index").cast("int").alias("stop_index"), "trip_id", "stop_id", "stop_name",
        "headsign", "delay")


def observation_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat observation: id, trip_id, delay, stop_name, headsign and event time."""
    return feed_ops.observation_records(fr.last_stop_observations(spark, data_dir)).withColumnRenamed(
        "timestamp", "event_time")


def observation_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observation key ``<trip_id>_<stop name>`` of every valid stop update."""
    rows = fr.stop_observations(spark, data_dir)
    return rows.select("path", "entity_index", "stop_index", "trip_id", "stop_name",
                       observation_id(F.col("trip_id"), F.col("stop_name")).alias("id"))


def epoch_millis_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each poll file's epoch milliseconds (from its name) and the timestamp they denote."""
    snaps = read_table(spark, data_dir, "feed_snapshots").select("path")
    millis = F.regexp_extract("path", r"(\d+)\.pb$", 1).cast("long")
    return snaps.select("path", millis.alias("epoch_ms"), from_epoch_ms(millis).alias("event_time"))


def dimension_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both schedule lookups after later rows replace earlier ones: one row per id and file."""
    stops = dimensions.current_stops(read_table(spark, data_dir, "stops_file")).select(
        F.lit("stops_file").alias("file"), F.col("stop_id").alias("id"), F.col("stop_name").alias("name"))
    trips = dimensions.current_trips(read_table(spark, data_dir, "trips_file")).select(
        F.lit("trips_file").alias("file"), F.col("trip_id").alias("id"), F.col("headsign").alias("name"))
    return stops.unionByName(trips)


# ---- topic records and windows ------------------------------------------------------------

def record_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good observation records with their event time, the record's publish time."""
    return tr.observations_of(tr.delay_envelope(spark, data_dir)).select(
        "partition", "offset", "event_time", "id", "headsign", "delay")


def hopping_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every good observation record once per hopping window (1 hour, every 15 minutes)."""
    obs = tr.observations_of(tr.delay_envelope(spark, data_dir))
    return obs.select("partition", "offset", "event_time", "headsign", "delay",
                      win.hop(F.col("event_time")).alias("window"))


def window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hopping windows of the observation records with their start and end as columns."""
    obs = tr.observations_of(tr.delay_envelope(spark, data_dir))
    return win.with_windows(obs).select("partition", "offset", "event_time", "headsign", "delay",
                                        "window_start", "window_end")


def avg_delay_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean delay per line and window over every observation record."""
    obs = tr.observations_of(tr.delay_envelope(spark, data_dir)).where(F.col("headsign").isNotNull())
    return win.with_windows(obs).groupBy("headsign", "window_start", "window_end").agg(
        F.avg("delay").alias("delay"), F.count("*").alias("records"))


def latest_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest event time per line and window (the table's ``window_emit``)."""
    obs = tr.observations_of(tr.delay_envelope(spark, data_dir)).where(F.col("headsign").isNotNull())
    return win.with_windows(obs).groupBy("headsign", "window_start").agg(
        F.max("event_time").alias("window_emit"))


def topk_per_group(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` largest delays of each line and window, largest first.

    ``row_number() <= k`` is planned with a partial group limit before the shuffle, so a
    hot group sends at most ``k`` rows per task and the final list holds ``k`` values.
    """
    obs = tr.observations_of(tr.delay_envelope(spark, data_dir)).where(
        F.col("headsign").isNotNull() & F.col("delay").isNotNull())
    windowed = win.with_windows(obs)
    w = Window.partitionBy("headsign", "window_start").orderBy(
        F.col("delay").desc(), "event_time", "partition", "offset")
    top = windowed.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    picked = top.groupBy("headsign", "window_start").agg(
        F.sort_array(F.collect_list(F.struct("_rank", "delay"))).alias("_top"))
    return picked.select("headsign", "window_start", F.transform("_top", lambda t: t["delay"]).alias("top_delays"))


def line_delay_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line-delay table's current rows: mean delay, headsign list and newest event time
    per line and window, with the grace rule, from the observation topic archive."""
    return tr.line_delays_of(tr.delay_envelope(spark, data_dir))


# ---- posts ------------------------------------------------------------------------------------

def post_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw posts in the post shape: tweet_id, created_date, tweet_text, one per id."""
    return read_table(spark, data_dir, "post_archive").select(
        F.col("id").alias("tweet_id"), F.col("created_at").alias("created_date"),
        F.col("text").alias("tweet_text")).distinct()


def post_ruleset_filter(spark: SparkSession, data_dir: str,
                        rules: tuple[R.Rule, ...] = R.DEFAULT_RULES) -> DataFrame:
    """Posts that match any rule of the set, once each."""
    return pr.matching_posts(read_table(spark, data_dir, "post_archive"), rules,
                             ("id", "created_at", "text")).drop("rules")


# ---- reference SQL ------------------------------------------------------------------------
# Plain SQL statements of what some stages compute, over views named after the tables; tests
# run them on an embedded SQL engine and compare with the Spark jobs.

STOP_NAMES_SQL = """
SELECT stop_id, stop_name FROM (""" + fr.CURRENT_STOPS_SQL + ")"

TRIP_LINES_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY row_pos DESC) AS pick FROM trips_file
)
SELECT trip_id, coalesce(trip_headsign, '') AS headsign, coalesce(route_id, '') AS route_id
FROM ranked WHERE pick = 1
"""

POSTS_WITH_ARRIVAL_SQL = """
SELECT DISTINCT id, CAST(created_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS created_at, text,
       CAST(received_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS received_at
FROM post_archive
"""

POST_SHAPE_SQL = """
SELECT DISTINCT id AS tweet_id, CAST(created_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS created_date,
       text AS tweet_text
FROM post_archive
"""

RULESET_POSTS_SQL = pr._MATCHED_POSTS_CTE + "SELECT id, created_at, text FROM matched WHERE any_rule"

POLL_TIMES_SQL = """
SELECT path, CAST(regexp_extract(path, '([0-9]+)\\.pb$', 1) AS BIGINT) AS epoch_ms,
       make_timestamp(CAST(regexp_extract(path, '([0-9]+)\\.pb$', 1) AS BIGINT) * 1000) AS event_time
FROM feed_snapshots
"""

CURRENT_DIMENSIONS_SQL = """
SELECT 'stops_file' AS file, stop_id AS id, stop_name AS name FROM (""" + fr.CURRENT_STOPS_SQL + """)
UNION ALL
SELECT 'trips_file', trip_id, headsign FROM (""" + fr.CURRENT_TRIPS_SQL + ")"

RECORD_TIMES_SQL = tr._OBSERVATION_RECORDS_CTE + """
SELECT partition, "offset", event_time, id, headsign, delay FROM observations WHERE NOT bad
"""

_ALL_WINDOWS_CTE = tr._OBSERVATION_RECORDS_CTE + """
, hopped AS (
    SELECT *, make_timestamp((epoch_us(event_time) // 900000000) * 900000000
                             - unnest([0, 1, 2, 3]) * CAST(900000000 AS BIGINT)) AS window_start
    FROM observations WHERE NOT bad
)
"""

RECORD_WINDOWS_SQL = _ALL_WINDOWS_CTE + """
SELECT partition, "offset", event_time, headsign, delay, window_start,
       window_start + INTERVAL 1 HOUR AS window_end
FROM hopped
"""

LINE_MEANS_SQL = _ALL_WINDOWS_CTE + """
SELECT headsign, window_start, window_start + INTERVAL 1 HOUR AS window_end, avg(delay) AS delay,
       count(*) AS records
FROM hopped WHERE headsign IS NOT NULL GROUP BY headsign, window_start
"""

NEWEST_EVENT_SQL = _ALL_WINDOWS_CTE + """
SELECT headsign, window_start, max(event_time) AS window_emit
FROM hopped WHERE headsign IS NOT NULL GROUP BY headsign, window_start
"""

TOP_THREE_DELAYS_SQL = _ALL_WINDOWS_CTE + """
, ranked AS (
    SELECT headsign, window_start, delay,
           row_number() OVER (PARTITION BY headsign, window_start
                              ORDER BY delay DESC, event_time, partition, "offset") AS pick
    FROM hopped WHERE headsign IS NOT NULL AND delay IS NOT NULL
)
SELECT headsign, window_start, list(delay ORDER BY pick) AS top_delays
FROM ranked WHERE pick <= 3 GROUP BY headsign, window_start
"""
