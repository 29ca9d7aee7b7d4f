"""How well the service ran: predictions against outcomes, delay gained between stops, missed
connections, scheduled trips that ran, and rider complaints beside the delay at each station.

Each job takes ``(spark, data_dir)``; the ``*_of`` variants take DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.config import shared_dir
from railpulse.operators import feed as feed_ops
from railpulse.operators import rules as R
from railpulse.plans import feed_reports as fr
from railpulse.sources.tables import read_table

STATION = "1"  # the location type of a station in the stops file; its platforms name it as parent


def _stop_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_ops.observations(fr.decoded_archive(spark, data_dir), fr.stops_dim(spark, data_dir),
                                 fr.trips_dim(spark, data_dir), grain="all_stops")


# ---- delays -------------------------------------------------------------------------------

def arrival_prediction_accuracy_of(updates: DataFrame, step_minutes: int = 5) -> DataFrame:
    """Error of predicted delays per line and lead time, in steps of ``step_minutes``.

    The last update of a trip at a stop tells when it arrived and how late; every earlier one is a
    prediction, made ``lead`` before that arrival.  Updates are grouped by trip, date and stop, so a
    group is as large as the number of polls that list one trip.
    """
    arrival = Window.partitionBy("trip_id", "start_date", "stop_id")
    order = F.struct("event_time", "path", "entity_index", "stop_index")
    judged = updates.select("headsign", "delay", "event_time", order.alias("_order"), F.max_by(
        F.struct("delay", "arrival_epoch", order.alias("order")), order).over(arrival).alias("_outcome"))
    step = step_minutes * 60 * 1_000_000
    lead = F.col("_outcome.arrival_epoch") * 1_000_000 - F.unix_micros("event_time")
    predictions = judged.where((F.col("_order") != F.col("_outcome.order")) & (lead >= 0)).select(
        "headsign", (F.floor(lead / step) * step_minutes).cast("int").alias("lead_min"),
        (F.col("delay") - F.col("_outcome.delay")).alias("_error"))
    return predictions.groupBy("headsign", "lead_min").agg(
        F.count("*").alias("predictions"), F.avg("_error").alias("mean_error_s"),
        F.avg(F.abs("_error")).alias("mean_abs_error_s"))


def arrival_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far predicted delays were off, per line and time left until the arrival."""
    return arrival_prediction_accuracy_of(_stop_updates(spark, data_dir))


def segment_delay_gain_of(final: DataFrame) -> DataFrame:
    """Change in delay between consecutive stops, over the last report of each trip at each stop."""
    run = Window.partitionBy("trip_id", "start_date").orderBy("arrival_time", "stop_id")
    previous = F.lag(F.struct("stop_id", "stop_name", "delay")).over(run)
    segments = final.where(F.col("arrival_time").isNotNull()).withColumn("_from", previous).where(
        F.col("_from").isNotNull())
    gain = F.col("delay") - F.col("_from.delay")
    return segments.groupBy(F.col("_from.stop_id").alias("from_stop_id"), F.col("stop_id").alias("to_stop_id")).agg(
        F.max("_from.stop_name").alias("from_stop_name"), F.max("stop_name").alias("to_stop_name"),
        F.count("*").alias("runs"), F.avg(gain).alias("mean_gain_s"), F.max(gain).alias("max_gain_s"))


def segment_delay_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where trains lose or regain time."""
    return segment_delay_gain_of(fr.final_stop_delays(spark, data_dir))


# ---- connections --------------------------------------------------------------------------

def station_arrivals_of(final: DataFrame, stops: DataFrame, trips: DataFrame) -> DataFrame:
    """Last reported arrivals at the platforms of stations, with the time each was ``due`` and the times
    when its train was due at the first and at the last of its stations (all in epoch seconds)."""
    platforms = stops.where(F.trim("parent_station") != "").select("stop_id", F.col("parent_station").alias("station_id"))
    arrived = F.unix_seconds("arrival_time")
    train = Window.partitionBy("trip_id", "start_date")
    return final.where(F.col("arrival_time").isNotNull()).join(platforms, "stop_id").join(trips.select("trip_id", "route_id"), "trip_id").select(
        "station_id", "trip_id", "start_date", "stop_id", "headsign", "route_id", arrived.alias("arrived"),
        (arrived - F.col("delay")).alias("due")).select(
        "*", F.min("due").over(train).alias("first_due"), F.max("due").over(train).alias("last_due"))


def next_trains_of(arrivals: DataFrame, least_minutes: int = 2, most_minutes: int = 15) -> DataFrame:
    """Every arrival with the ``next`` train of each other line and route that is due ``least_minutes`` to
    ``most_minutes`` later at the station.

    Nobody arrives with a train that starts at the station or goes on with one that ends there.  Trains meet
    by station and slice of time, so a busy station is as many keys as it has slices.  A train takes only
    riders who are too late for the one before it on its line and route, so pairs don't grow with the number
    of trains that run in between.
    """
    least, most = least_minutes * 60, most_minutes * 60
    place = ["station_id", "slice"]

    def slice_of(due: F.Column) -> F.Column:
        return F.floor(due / most)

    riders = arrivals.where("first_due < due").select(
        "station_id", slice_of(F.col("due")).alias("slice"), "trip_id", "start_date", "stop_id", "headsign", "route_id", "arrived", "due")
    onward = arrivals.where("last_due > due").select(
        "station_id", F.explode(F.sequence(slice_of(F.col("due") - most), slice_of(F.col("due") - least))).alias("slice"),
        F.col("headsign").alias("to_headsign"), F.col("route_id").alias("to_route"),
        F.struct("due", "trip_id", "start_date", "stop_id", "arrived").alias("next")).repartition(*place)
    before = F.lag("next.due").over(Window.partitionBy(*place, "to_headsign", "to_route").orderBy("next"))
    soonest, latest = F.col("due") + least, F.col("due") + most
    return riders.join(onward.withColumn("due_before", before), place).where(
        (F.col("to_headsign") != F.col("headsign")) & ~F.col("to_route").eqNullSafe(F.col("route_id"))
        & F.col("next.due").between(soonest, latest) & (F.col("due_before").isNull() | (F.col("due_before") < soonest)))


def missed_connections_of(arrivals: DataFrame, least_minutes: int = 2, most_minutes: int = 15, change_minutes: int = 2) -> DataFrame:
    """Planned connections per station and pair of lines, and how many of them broke.

    A rider who arrives at a station plans to go on with the next train of another line and route that is
    due ``least_minutes`` to ``most_minutes`` later.  The connection is missed when that train came less
    than ``change_minutes`` after the rider's.  The slice of time stays a key, so riders are grouped where
    they met their trains.
    """
    planned = next_trains_of(arrivals, least_minutes, most_minutes).groupBy(
        "station_id", "slice", "trip_id", "start_date", "stop_id", "headsign", "arrived", "to_headsign").agg(F.min("next").alias("next"))
    missed = F.col("next.arrived") - F.col("arrived") < change_minutes * 60
    return planned.groupBy("station_id", F.col("headsign").alias("from_headsign"), "to_headsign").agg(
        F.count("*").alias("connections"), F.count_if(missed).alias("missed")).withColumn(
        "missed_share", F.col("missed") / F.col("connections"))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where riders miss their planned change of trains because a train ran late.

    Arrivals are written once, as both sides of the connection read them.
    """
    arrivals = station_arrivals_of(fr.final_stop_delays(spark, data_dir), fr.stops_current(spark, data_dir), fr.trips_current(spark, data_dir))
    path = shared_dir(spark, "station-arrivals")
    arrivals.write.parquet(path)
    return missed_connections_of(spark.read.schema(arrivals.schema).parquet(path))


# ---- scheduled trips ----------------------------------------------------------------------

def _last_reports(decoded: DataFrame) -> DataFrame:
    """The last reported status of each trip on each service date."""
    updates = feed_ops.trip_updates(fr.good_polls(decoded)).where(
        F.col("trip_id").isNotNull() & F.col("start_date").isNotNull())
    last = F.max_by(F.struct("status"), F.struct("event_time", "path", "entity_index"))
    return updates.groupBy("start_date", "trip_id").agg(last.alias("_last")).select(
        "start_date", "trip_id", F.col("_last.status").alias("status"), F.lit(True).alias("reported"))


def due_trips_of(decoded: DataFrame, trips: DataFrame) -> DataFrame:
    """Every scheduled trip on each date on which its service ran, with its last reported status.

    A service ran on a date when any of its trips was reported; ``reported`` is null for trips that
    the feed never listed.
    """
    reports = _last_reports(decoded)
    running = reports.join(trips, "trip_id").select("start_date", "service_id").distinct()
    return running.join(trips, "service_id").join(reports, ["start_date", "trip_id"], "left")


def service_delivered_daily_of(decoded: DataFrame, trips: DataFrame) -> DataFrame:
    cancelled = F.col("status").eqNullSafe("CANCELED")
    daily = due_trips_of(decoded, trips).groupBy("start_date", "route_id").agg(
        F.count("*").alias("due"), F.count_if(F.col("reported") & ~cancelled).alias("run"),
        F.count_if(cancelled).alias("cancelled"), F.count_if(F.col("reported").isNull()).alias("unreported"))
    return daily.withColumn("run_share", F.col("run") / F.col("due"))


def service_delivered_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled trips per route and date: due, run, cancelled and never reported."""
    return service_delivered_daily_of(fr.decoded_archive(spark, data_dir), fr.trips_current(spark, data_dir))


def unreported_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled trips that the feed never reported on a date when their service ran."""
    due = due_trips_of(fr.decoded_archive(spark, data_dir), fr.trips_current(spark, data_dir))
    return due.where(F.col("reported").isNull()).select("start_date", "trip_id", "service_id", "route_id", "headsign")


# ---- complaints by station ----------------------------------------------------------------

def _words(text) -> F.Column:
    return F.regexp_extract_all(R.lowered(text), F.lit(r"[\p{L}\p{N}_]+"), F.lit(0))


def _phrase(words) -> F.Column:
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def posts_naming(posts: DataFrame, stations: DataFrame) -> DataFrame:
    """(id, created_at, station_id) for every station whose whole name a post's text holds.

    Posts meet only the stations whose first word they contain; case and punctuation don't matter.
    """
    names = stations.select("station_id", _words(F.col("station_name")).alias("_name")).where(F.size("_name") > 0) \
        .select("station_id", F.get("_name", F.lit(0)).alias("_word"), _phrase(F.col("_name")).alias("_name"))
    worded = posts.select("id", "created_at", _words(F.col("text")).alias("_words"))
    met = worded.select("id", "created_at", _phrase(F.col("_words")).alias("_text"),
                        F.explode(F.array_distinct("_words")).alias("_word")).join(names, "_word")
    return met.where(F.contains("_text", "_name")).select("id", "created_at", "station_id")


def station_complaints_vs_delay_of(posts: DataFrame, updates: DataFrame, stops: DataFrame) -> DataFrame:
    """Per station and day: complaints that name it, and the delay reported at its platforms."""
    stations = stops.where(F.col("location_type") == STATION).select(
        F.col("stop_id").alias("station_id"), F.col("stop_name").alias("station_name"))
    complaint_rules = tuple(rule for rule in R.DEFAULT_RULES if rule.kind == "keywords")
    complaints = R.matching_rows(posts.where(F.col("created_at").isNotNull()), "text", complaint_rules)
    named = posts_naming(complaints, stations).groupBy("station_id", F.to_date("created_at").alias("day")).agg(
        F.count_distinct("id").alias("complaints"))
    platforms = stops.select("stop_id", F.col("parent_station").alias("station_id")).where(F.col("station_id") != "")
    delays = updates.select("stop_id", "event_time", "delay").join(platforms, "stop_id").groupBy(
        "station_id", F.to_date("event_time").alias("day")).agg(F.count("*").alias("reports"), F.avg("delay").alias("mean_delay"))
    return named.join(delays, ["station_id", "day"], "full_outer").join(stations, "station_id").select(
        "station_id", "day", "station_name", F.coalesce("complaints", F.lit(0)).alias("complaints"),
        F.coalesce("reports", F.lit(0)).alias("reports"), "mean_delay")


def station_complaints_vs_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rider complaints that name a station beside the delay reported there."""
    return station_complaints_vs_delay_of(read_table(spark, data_dir, "post_archive"), _stop_updates(spark, data_dir),
                                          fr.stops_current(spark, data_dir))
