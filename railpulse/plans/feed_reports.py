"""Jobs over the archive of feed poll files: decode, flatten, dimension reports, monitoring.

Each public job takes ``(spark, data_dir)`` where ``data_dir`` holds the Parquet tables
``feed_snapshots``, ``stops_file`` and ``trips_file``; the ``*_of`` variants take
DataFrames, so the same logic runs on any source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.functions.columns import known_epoch, seconds_between
from railpulse.functions.trip_update_json import trip_update_to_json
from railpulse.operators import feed as feed_ops
from railpulse.sources import dimensions
from railpulse.sources.gtfs_rt import decode_feed
from railpulse.sources.snapshots import with_poll_columns
from railpulse.sources.tables import read_table


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The poll archive with event_time, feed and is_retry."""
    return with_poll_columns(read_table(spark, data_dir, "feed_snapshots"))


def decoded_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every poll file decoded (retry copies included; filter with ``is_retry``)."""
    return decode_feed(snapshots(spark, data_dir).select(
        "path", "feed", "event_time", "modification_time", "is_retry", "content"))


def stops_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.stop_names(read_table(spark, data_dir, "stops_file"))


def trips_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.trip_lines(read_table(spark, data_dir, "trips_file"))


def good_polls(decoded: DataFrame) -> DataFrame:
    return decoded.where(~F.col("is_retry") & ~F.col("decode_error"))


# ---- decode -------------------------------------------------------------------------------

def feed_decode_of(decoded: DataFrame) -> DataFrame:
    """Decoded archive in the narrow published shape: ids, trip ids, statuses, stop ids
    and arrival delays; bad payloads have ``decode_error`` and a null ``entity``."""
    def stop(s):
        return F.struct(s["stop_id"].alias("stop_id"),
                        F.when(s["arrival"].isNotNull(),
                               F.struct(s["arrival"]["delay"].alias("delay"))).alias("arrival"))

    def entity(e):
        tu = e["trip_update"]
        trip = tu["trip"]
        return F.struct(
            e["id"].alias("id"),
            F.when(tu.isNotNull(), F.struct(
                F.when(trip.isNotNull(), F.struct(
                    trip["trip_id"].alias("trip_id"),
                    trip["schedule_relationship"].alias("schedule_relationship"))).alias("trip"),
                F.transform(tu["stop_time_update"], stop).alias("stop_time_update"),
            )).alias("trip_update"))

    return decoded.select("path", "event_time", "decode_error",
                          F.transform("entity", entity).alias("entity"))


def feed_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every poll file, flagging payloads that cannot be decoded."""
    return feed_decode_of(decoded_archive(spark, data_dir))


def write_decoded(decoded: DataFrame, path: str) -> None:
    """Write the decoded archive as a Parquet table partitioned by poll date; the paths of
    bad payloads stay in it (``decode_error``) for review."""
    decoded.withColumn("event_date", F.to_date("event_time")) \
        .write.mode("overwrite").partitionBy("event_date").parquet(path)


def trip_update_json_of(decoded: DataFrame) -> DataFrame:
    """Every trip update of a good poll as JSON text in the feed's standard JSON form."""
    updates = feed_ops.trip_updates(good_polls(decoded))
    return updates.select("path", F.col("entity_index").cast("int").alias("entity_index"),
                          "trip_id", trip_update_to_json(F.col("trip_update")).alias("json"))


def trip_update_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_update_json_of(decoded_archive(spark, data_dir))


# ---- observations -------------------------------------------------------------------------

def stop_observations_of(decoded: DataFrame, stops: DataFrame, trips: DataFrame) -> DataFrame:
    """One row per valid stop update of every kept trip update."""
    obs = feed_ops.observations(decoded, stops, trips, grain="all_stops")
    return obs.select("path", F.col("entity_index").cast("int").alias("entity_index"),
                      F.col("stop_index").cast("int").alias("stop_index"), "event_time",
                      "trip_id", "stop_id", "stop_name", "headsign", "delay", "id")


def stop_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the poll archive into one row per valid stop update."""
    return stop_observations_of(decoded_archive(spark, data_dir), stops_dim(spark, data_dir),
                                trips_dim(spark, data_dir))


def write_stop_observations(rows: DataFrame, path: str) -> None:
    """Write stop observations as Parquet partitioned by event date."""
    rows.withColumn("event_date", F.to_date("event_time")) \
        .write.mode("overwrite").partitionBy("event_date").parquet(path)


def last_stop_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations at the last-stop grain (one per kept trip update per poll)."""
    return feed_ops.observations(decoded_archive(spark, data_dir), stops_dim(spark, data_dir),
                                 trips_dim(spark, data_dir), grain="last_stop")


def feed_to_delay_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed producer: flat observation records, one per kept trip update per poll."""
    return feed_ops.observation_records(last_stop_observations(spark, data_dir))


def final_stop_delays_of(decoded: DataFrame, stops: DataFrame, trips: DataFrame) -> DataFrame:
    """Per (trip_id, start_date, stop_id), the update from its latest poll."""
    valid = feed_ops.observations(decoded, stops, trips, grain="all_stops")
    order = F.struct("event_time", "path", "entity_index", "stop_index")
    picked = F.max_by(F.struct("delay", "arrival_epoch", "event_time", "stop_name", "headsign"),
                      order).alias("_u")
    return valid.groupBy("trip_id", "start_date", "stop_id").agg(
        picked, F.count_distinct("path").alias("polls")).select(
        "trip_id", "start_date", "stop_id", F.col("_u.stop_name").alias("stop_name"),
        F.col("_u.headsign").alias("headsign"), F.col("_u.delay").alias("delay"),
        F.timestamp_seconds(F.col("_u.arrival_epoch")).alias("arrival_time"),
        F.col("_u.event_time").alias("last_event_time"), "polls")


def final_stop_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last reported arrival delay of each trip at each stop on each service date."""
    return final_stop_delays_of(decoded_archive(spark, data_dir), stops_dim(spark, data_dir),
                                trips_dim(spark, data_dir))


def stop_headways_of(final: DataFrame) -> DataFrame:
    """Seconds between consecutive last-reported arrivals of a line at a stop.

    Arrivals are ordered within a stop, line and day.  The first of a day follows the last one before it,
    which a table with one row for each stop, line and day tells.
    """
    place = ["stop_id", "headsign"]
    arrivals = final.where(F.col("arrival_time").isNotNull()).select(*place, "trip_id", "start_date", "arrival_time",
                                                                     F.to_date("arrival_time").alias("_day"))
    this = F.struct("arrival_time", "trip_id", "start_date")
    days = arrivals.groupBy(*place, "_day").agg(F.max(this).alias("_last"))
    before = days.select(*place, "_day", F.lag("_last").over(Window.partitionBy(*place).orderBy("_day")).alias("_day_before"))
    in_day = Window.partitionBy(*place, "_day").orderBy("arrival_time", "trip_id", "start_date")
    keys = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in (*place, "_day")]
    linked = arrivals.withColumn("_in_day", F.lag(this).over(in_day)).alias("a").join(before.alias("b"), keys)
    previous = F.coalesce("_in_day", "_day_before")
    return linked.where(previous.isNotNull()).select(
        "a.stop_id", "a.headsign", "trip_id", "start_date", "arrival_time", previous["trip_id"].alias("previous_trip_id"),
        (F.unix_seconds("arrival_time") - F.unix_seconds(previous["arrival_time"])).alias("headway_s"))


def stop_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time between consecutive arrivals of the same line at each stop."""
    return stop_headways_of(final_stop_delays(spark, data_dir))


# ---- dimensions ---------------------------------------------------------------------------

def stops_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stop id; a later line replaces an earlier one."""
    return dimensions.current_stops(read_table(spark, data_dir, "stops_file"))


def trips_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trip id; a later row replaces an earlier one."""
    return dimensions.current_trips(read_table(spark, data_dir, "trips_file")).select(
        "trip_id", "route_id", "service_id", "direction_id", "headsign")


def schedule_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated ids, blank names and untrimmed names in both schedule files."""
    return dimensions.schedule_file_checks(read_table(spark, data_dir, "stops_file"),
                                           read_table(spark, data_dir, "trips_file"))


# ---- realtime vs. schedule ----------------------------------------------------------------

def unknown_trip_report_of(decoded: DataFrame, trips: DataFrame) -> DataFrame:
    """Trip ids in the feed that the schedule lacks, with polls, first and last sighting."""
    updates = feed_ops.trip_updates(good_polls(decoded)).where(
        F.col("has_trip") & F.col("trip_id").isNotNull())
    unknown = updates.join(trips.select("trip_id"), "trip_id", "left_anti")
    return unknown.groupBy("trip_id").agg(
        F.count_distinct("path").alias("polls"),
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
        F.sort_array(F.collect_set(F.coalesce("status", F.lit("UNSET")))).alias("statuses"))


def unknown_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return unknown_trip_report_of(decoded_archive(spark, data_dir), trips_dim(spark, data_dir))


def unknown_stop_report_of(decoded: DataFrame, stops: DataFrame, trips: DataFrame) -> DataFrame:
    """Stop ids used by kept trip updates that the stops file lacks."""
    kept = feed_ops.kept_trip_updates(good_polls(decoded), trips)
    updates = feed_ops.stop_updates(kept).select(
        "path", "trip_id", "event_time", F.col("stop.stop_id").alias("stop_id")).where(
        F.col("stop_id").isNotNull())
    unknown = updates.join(stops.select("stop_id"), "stop_id", "left_anti")
    return unknown.groupBy("stop_id").agg(
        F.count("*").alias("updates"), F.count_distinct("trip_id").alias("trips"),
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"))


def unknown_stop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return unknown_stop_report_of(decoded_archive(spark, data_dir), stops_dim(spark, data_dir),
                                  trips_dim(spark, data_dir))


def cancellation_counts_of(decoded: DataFrame) -> DataFrame:
    """Cancelled trips per (route_id, start_date) of the trip descriptor."""
    cancelled = feed_ops.trip_updates(good_polls(decoded)).where(F.col("status") == "CANCELED")
    return cancelled.groupBy("route_id", "start_date").agg(
        F.count_distinct("trip_id").alias("cancelled_trips"),
        F.count("*").alias("cancel_reports"), F.min("event_time").alias("first_seen"))


def cancellation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellation_counts_of(decoded_archive(spark, data_dir))


# ---- monitoring ---------------------------------------------------------------------------

def stale_snapshots_of(snaps: DataFrame) -> DataFrame:
    """Polls whose non-empty payload equals the feed's previous poll byte for byte.

    Payloads are compared by length and SHA-256 digest, so no payload is sorted.  Polls are
    ordered inside (feed, day) partitions, and a small table with one row per feed and day
    links each day to the feed's previous polled day: the first poll of a day is compared
    with the last poll before it, and a run of identical polls that spans days carries its
    length over.  No task orders more than one feed-day of polls.  All steps start from one shuffle of
    the digests, so payloads are read and hashed once.
    """
    polls = snaps.where(~F.col("is_retry")).select(
        "path", "feed", "event_time", F.to_date("event_time").alias("_day"),
        F.when(F.length("content") > 0, F.concat(F.sha2("content", 256), F.lit(":"),
                                                  F.length("content").cast("string"))).alias("digest"))
    polls = polls.where("feed is not null and _day is not null").repartition("feed", "_day")
    in_day = Window.partitionBy("feed", "_day").orderBy("event_time", "path")
    ranked = polls.select("*", F.lag("digest").over(in_day).alias("_prev_digest"),
                          F.lag("event_time").over(in_day).alias("_prev_time"),
                          F.row_number().over(in_day).alias("_pos"))

    # The feed's previous polled day, for the first poll of each day.
    order = F.struct("event_time", "path")
    days = ranked.groupBy("feed", "_day").agg(
        F.max_by(F.struct("digest", "event_time"), order).alias("_last"), F.count("*").alias("_n"))
    by_day = Window.partitionBy("feed").orderBy("_day")
    links = days.select("feed", "_day", "_n",
                        F.lag("_last.digest").over(by_day).alias("_day_prev_digest"),
                        F.lag("_last.event_time").over(by_day).alias("_day_prev_time"))
    linked = ranked.join(links, ["feed", "_day"])
    first = F.col("_pos") == 1
    prev_digest = F.when(first, F.col("_day_prev_digest")).otherwise(F.col("_prev_digest"))
    flagged = linked.select(
        "path", "feed", "event_time", "_day", "_pos", "_n",
        F.when(first, F.col("_day_prev_time")).otherwise(F.col("_prev_time")).alias("previous_event_time"),
        F.coalesce(F.col("digest").isNotNull() & (F.col("digest") == prev_digest), F.lit(False)).alias("_repeat"))
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = flagged.withColumn("_run_start", F.max(F.when(~F.col("_repeat"), F.col("_pos"))).over(so_far))

    # Length of the run that ends each day; a day without a break continues the run before it.
    ends = runs.groupBy("feed", "_day").agg(F.first("_n").alias("_n"),
                                             F.max(F.when(~F.col("_repeat"), F.col("_pos"))).alias("_last_break"))
    breaks = F.col("_last_break").isNotNull()
    grouped = ends.withColumn("_group", F.sum(breaks.cast("int")).over(
        by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    in_group = Window.partitionBy("feed", "_group")
    before = in_group.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    tails = grouped.select(
        "feed", "_day", breaks.alias("_breaks"), "_n", "_last_break",
        F.max(F.when(breaks, F.col("_n") - F.col("_last_break") + 1)).over(in_group).alias("_anchor_tail"),
        F.coalesce(F.sum(F.when(~breaks, F.col("_n"))).over(before), F.lit(0)).alias("_carried_n"))
    trailing = F.when(F.col("_breaks"), F.col("_n") - F.col("_last_break") + 1) \
        .otherwise(F.col("_anchor_tail") + F.col("_carried_n") + F.col("_n"))
    carries = tails.select("feed", "_day", F.lag(trailing).over(by_day).alias("_carry"))
    with_carry = runs.join(carries, ["feed", "_day"])
    length = F.when(F.col("_run_start").isNull(), F.col("_carry") + F.col("_pos")) \
        .otherwise(F.col("_pos") - F.col("_run_start") + 1)
    return with_carry.where("_repeat").select(
        "path", "feed", "event_time", "previous_event_time", length.cast("int").alias("run_length"))


def stale_snapshot_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls that repeat the previous poll of the same feed byte for byte."""
    return stale_snapshots_of(snapshots(spark, data_dir))


def feed_composition_of(decoded: DataFrame) -> DataFrame:
    """Per feed and hour: polls, entities and trip-update conditions."""
    def count(pred):
        return F.size(F.filter("entity", pred))

    def tu(e):
        return e["trip_update"]

    polls = good_polls(decoded).select(
        "feed", F.date_trunc("hour", "event_time").alias("hour"),
        F.size("entity").alias("entities"),
        count(lambda e: tu(e).isNotNull()).alias("trip_updates"),
        count(lambda e: tu(e).isNotNull() & tu(e)["trip"].isNull()).alias("no_header"),
        count(lambda e: tu(e)["trip"]["schedule_relationship"] == "CANCELED").alias("canceled"),
        count(lambda e: tu(e)["trip"].isNotNull()
              & tu(e)["trip"]["schedule_relationship"].isNull()).alias("unset_status"),
        count(lambda e: tu(e).isNotNull()
              & (F.coalesce(F.size(tu(e)["stop_time_update"]), F.lit(0)) <= 0)).alias("empty_stops"))
    sums = [F.sum(c).cast("long").alias(c) for c in
            ("entities", "trip_updates", "no_header", "canceled", "unset_status", "empty_stops")]
    return polls.groupBy("feed", "hour").agg(F.count("*").alias("polls"), *sums)


def feed_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_composition_of(decoded_archive(spark, data_dir))


def feed_header_lag_of(decoded: DataFrame) -> DataFrame:
    """Per feed and hour: seconds between the header timestamp and the poll time."""
    reported = known_epoch(F.col("header_timestamp"))
    polls = good_polls(decoded).where(reported.isNotNull()).select(
        "feed", F.date_trunc("hour", "event_time").alias("hour"),
        ((F.unix_millis("event_time") - reported * 1000) / 1000.0).alias("lag"))
    return polls.groupBy("feed", "hour").agg(
        F.count("*").alias("polls"), F.avg("lag").alias("mean_lag_s"),
        F.max("lag").cast("double").alias("max_lag_s"))


def feed_header_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_header_lag_of(decoded_archive(spark, data_dir))


def landing_lag_of(snaps: DataFrame, late_after_seconds: int = 1800) -> DataFrame:
    """Per feed and day: landing lag of every file, late files and retry copies."""
    files = snaps.select("feed", F.to_date("event_time").alias("day"), "is_retry",
                         seconds_between(F.col("modification_time"), F.col("event_time")).alias("lag"))
    return files.groupBy("feed", "day").agg(
        F.count("*").alias("files"), F.avg("lag").alias("mean_lag_s"),
        F.max("lag").alias("max_lag_s"),
        F.count_if(F.col("lag") > late_after_seconds).alias("late_files"),
        F.count_if("is_retry").alias("retry_files"))


def landing_lag_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor late-arriving poll files per feed and day."""
    return landing_lag_of(snapshots(spark, data_dir).drop("content"))


# ---- reference SQL ------------------------------------------------------------------------
# Plain SQL statements of what some jobs compute, over views named after the tables; tests
# run them on an embedded SQL engine and compare with the Spark jobs.

CURRENT_STOPS_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY stop_id ORDER BY line_no DESC) AS pick
    FROM stops_file
)
SELECT stop_id,
       coalesce(stop_name, '') AS stop_name,
       coalesce(location_type, '') AS location_type,
       coalesce(parent_station, '') AS parent_station,
       try_cast(stop_lat AS DOUBLE) AS stop_lat,
       try_cast(stop_lon AS DOUBLE) AS stop_lon
FROM ranked WHERE pick = 1
"""

CURRENT_TRIPS_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY row_pos DESC) AS pick
    FROM trips_file
)
SELECT trip_id, route_id, service_id, direction_id, coalesce(trip_headsign, '') AS headsign
FROM ranked WHERE pick = 1
"""

LANDING_LAG_SQL = """
WITH files AS (
    SELECT regexp_extract(path, 'gtfs-rt/([^/]+)/', 1) AS feed,
           make_timestamp(CAST(regexp_extract(path, '([0-9]+)\\.pb$', 1) AS BIGINT) * 1000) AS event_time,
           CAST(modification_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS landed,
           contains(path, '/retry/') AS is_retry
    FROM feed_snapshots
), lags AS (
    SELECT *, (epoch_us(landed) - epoch_us(event_time)) / 1e6 AS lag_s FROM files
)
SELECT feed, CAST(event_time AS DATE) AS day, count(*) AS files,
       avg(lag_s) AS mean_lag_s, max(lag_s) AS max_lag_s,
       count(*) FILTER (WHERE lag_s > 1800) AS late_files,
       count(*) FILTER (WHERE is_retry) AS retry_files
FROM lags GROUP BY feed, CAST(event_time AS DATE)
"""

STALE_SNAPSHOTS_SQL = """
WITH polls AS (
    SELECT path, regexp_extract(path, 'gtfs-rt/([^/]+)/', 1) AS feed,
           make_timestamp(CAST(regexp_extract(path, '([0-9]+)\\.pb$', 1) AS BIGINT) * 1000) AS event_time,
           content
    FROM feed_snapshots WHERE NOT contains(path, '/retry/')
), linked AS (
    SELECT *,
           lag(content) OVER (PARTITION BY feed ORDER BY event_time) AS previous_content,
           lag(event_time) OVER (PARTITION BY feed ORDER BY event_time) AS previous_event_time
    FROM polls
), marked AS (
    SELECT *,
           CASE WHEN octet_length(content) > 0 AND content = previous_content THEN 0 ELSE 1 END AS starts_run
    FROM linked
), runs AS (
    SELECT *, sum(starts_run) OVER (PARTITION BY feed ORDER BY event_time
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
    FROM marked
), numbered AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY feed, run_id ORDER BY event_time) AS INTEGER) AS run_length
    FROM runs
)
SELECT path, feed, event_time, previous_event_time, run_length
FROM numbered WHERE starts_run = 0
"""
