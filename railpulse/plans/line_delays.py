"""Line-delay jobs over the feed archive: the flagship, its per-stop grain, the backfill and
the reports built on the windowed table.

Windows are hopping 1-hour windows every 15 minutes.  The flagship applies the 30-minute
grace rule in landing order of the poll files; the backfill counts every observation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.config import shared_dir
from railpulse.operators import windows as win
from railpulse.plans import feed_reports as fr

PRIOR_PAIRS = 3  # how many pairs of windows it takes to trust a forecast's own line by half


def _archive_observations(spark: SparkSession, data_dir: str, grain: str) -> DataFrame:
    from railpulse.operators.feed import observations

    return observations(fr.decoded_archive(spark, data_dir), fr.stops_dim(spark, data_dir),
                        fr.trips_dim(spark, data_dir), grain=grain)


def line_delays_with_grace(obs: DataFrame, snaps: DataFrame) -> DataFrame:
    """Windowed average delay per line, refusing rows whose file landed after the window's
    cutoff: the first landing of a (non-retry) file whose poll time is at or past the
    window's end plus grace.

    All observations of a poll share their times, so they are summed per line and poll first; only
    those sums meet the cutoffs and are copied into windows."""
    files = snaps.where(~F.col("is_retry")).select("modification_time", "event_time")
    cutoffs = win.arrival_cutoffs(files, "modification_time", "event_time")
    polls = win.delay_totals(obs.where(F.col("headsign").isNotNull()), "headsign", "event_time", "modification_time")
    accepted = win.with_grace(polls, cutoffs, "modification_time").where("accepted")
    return win.line_delays_from(win.merged_totals(accepted, "headsign", "window_start", "window_end"))


def delay_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: poll files and schedule files to each line's windowed average delay, one
    observation per trip update per poll (its last valid stop), with the grace rule."""
    obs = _archive_observations(spark, data_dir, "last_stop")
    return line_delays_with_grace(obs, fr.snapshots(spark, data_dir).drop("content"))


def delay_end_to_end_all_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship at the per-stop grain: every valid stop update is an observation."""
    obs = _archive_observations(spark, data_dir, "all_stops")
    return line_delays_with_grace(obs, fr.snapshots(spark, data_dir).drop("content"))


def delay_archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch replay of the whole archive into line delays with no lateness cut."""
    obs = _archive_observations(spark, data_dir, "last_stop")
    return win.windowed_line_delays(obs)


def write_backfill(line_delays: DataFrame, path: str) -> None:
    """Write line delays partitioned by the UTC date of ``window_start``.

    Dynamic partition overwrite: a rerun replaces the partitions it writes and leaves the
    others, so replays never add rows.
    """
    line_delays.withColumn("window_date", F.to_date("window_start")).write \
        .option("partitionOverwriteMode", "dynamic").mode("overwrite") \
        .partitionBy("window_date").parquet(path)


def incomplete_windows(obs: DataFrame, snaps: DataFrame) -> DataFrame:
    """Windows that missed observations because their poll file landed too late: the delay as published
    and with all observations, and how many were missed."""
    files = snaps.where(~F.col("is_retry")).select("modification_time", "event_time")
    cutoffs = win.arrival_cutoffs(files, "modification_time", "event_time")
    polls = win.delay_totals(obs.where(F.col("headsign").isNotNull()), "headsign", "event_time", "modification_time")
    late = ~F.col("accepted")

    def mean(*, of_all: bool) -> F.Column:
        total, count = (F.sum(c if of_all else F.when(~late, F.col(c))) for c in ("delay_sum", "delays"))
        return F.try_divide(total, count).cast("double")

    windows = win.with_grace(polls, cutoffs, "modification_time").groupBy("headsign", "window_start", "window_end").agg(
        mean(of_all=False).alias("published_delay"), mean(of_all=True).alias("delay"),
        F.coalesce(F.sum(F.when(late, F.col("observations"))), F.lit(0)).alias("missed"),
        F.sum("observations").alias("observations"), F.max("event_time").alias("window_emit"))
    return windows.where("missed > 0")


def restate_line_delays(windows: DataFrame, path: str) -> None:
    """Replace the given windows (see ``incomplete_windows``) in a table written by ``write_backfill``.

    Only the dates of these windows are read and written anew, so a second run changes nothing.
    """
    stored = windows.sparkSession.read.parquet(path)
    dates = windows.select(F.to_date("window_start").alias("window_date")).distinct()
    kept = stored.join(dates, "window_date", "left_semi").join(windows, ["headsign", "window_start"], "left_anti")
    restated = windows.select("headsign", F.array("headsign").alias("headsign_col"), "delay", "window_start", "window_end", "window_emit")
    write_backfill(kept.select(restated.columns).unionByName(restated), path)


def line_delay_restatements(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Correct the published line delays in ``table`` once late poll files have landed, and list the
    windows whose figures were incomplete."""
    obs = _archive_observations(spark, data_dir, "last_stop")
    listed = shared_dir(spark, "restated-windows")
    incomplete_windows(obs, fr.snapshots(spark, data_dir).drop("content")).write.parquet(listed)
    windows = spark.read.parquet(listed)
    restate_line_delays(windows, table)
    return windows.select("headsign", "window_start", "window_end", "published_delay", "delay", "missed", "observations")


def line_delay_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed average delay per route (the trip's current route_id) at the last-stop grain."""
    obs = _archive_observations(spark, data_dir, "last_stop")
    windowed = win.with_windows(obs)
    return windowed.groupBy(F.col("trip_route_id").alias("route_id"), "window_start", "window_end").agg(
        F.avg("delay").alias("delay"), F.count("*").alias("observations"),
        F.max("event_time").alias("window_emit"))


def on_time_performance(spark: SparkSession, data_dir: str, threshold_seconds: int = 300) -> DataFrame:
    """Share of observations at most ``threshold_seconds`` late, per line and day."""
    obs = _archive_observations(spark, data_dir, "last_stop")
    daily = obs.groupBy("headsign", F.to_date("event_time").alias("day")).agg(
        F.count("*").alias("observations"),
        F.count_if(F.col("delay") <= threshold_seconds).alias("on_time"),
        F.avg("delay").alias("mean_delay"))
    return daily.select("headsign", "day", "observations", "on_time",
                        (F.col("on_time") / F.col("observations")).alias("on_time_share"),
                        "mean_delay")


def delay_anomalies_of(line_delays: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Windows whose average delay exceeds the line's mean plus ``sigmas`` population
    standard deviations of its window delays.  Per-line statistics are one small aggregate
    joined back (one row per line)."""
    stats = line_delays.where(F.col("delay").isNotNull()).groupBy("headsign").agg(
        F.avg("delay").alias("line_mean"), F.stddev_pop("delay").alias("line_std"))
    joined = line_delays.join(stats, "headsign")
    return joined.where((F.col("line_std") > 0)
                        & (F.col("delay") > F.col("line_mean") + sigmas * F.col("line_std"))).select(
        "headsign", "window_start", "delay", "line_mean", "line_std",
        ((F.col("delay") - F.col("line_mean")) / F.col("line_std")).alias("z"))


def delay_anomaly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag line-delay windows far above the line's usual level."""
    return delay_anomalies_of(delay_archive_backfill(spark, data_dir))


def stop_delay_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average arrival delay per stop name over hopping windows, from every valid stop update."""
    obs = _archive_observations(spark, data_dir, "all_stops")
    windowed = win.with_windows(obs)
    return windowed.groupBy("stop_name", "window_start", "window_end").agg(
        F.avg("delay").alias("delay"), F.count("*").alias("updates"),
        F.count_distinct("trip_id").alias("trips"))


def forecast_of(line_delays: DataFrame, step_minutes: int = 15) -> DataFrame:
    """Forecast each line's average delay one step (15 minutes) ahead.

    Each forecast learns from the pairs of consecutive windows that were complete when it was made:
    a least-squares line through them, mixed with "nothing changes" in the proportion of
    ``PRIOR_PAIRS`` to the pairs seen.  ``actual_delay`` holds the next window's delay where it
    exists, so the error on history is that of honest forecasts.
    """
    step = F.make_dt_interval(mins=F.lit(step_minutes))
    valued = line_delays.where(F.col("delay").isNotNull()).select("headsign", "window_start", "delay")
    following = valued.select("headsign", (F.col("window_start") - step).alias("window_start"), F.col("delay").alias("next_delay"))
    pairs = valued.join(following, ["headsign", "window_start"], "left")
    before = Window.partitionBy("headsign").orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    known = F.when(F.col("next_delay").isNotNull(), F.col("delay"))
    seen = pairs.select("*", F.count("next_delay").over(before).alias("n"), F.avg(known).over(before).alias("mean"),
                        F.avg("next_delay").over(before).alias("next_mean"), F.var_pop(known).over(before).alias("variance"),
                        F.covar_pop(known, F.col("next_delay")).over(before).alias("covariance"))
    slope = F.when(F.col("variance") > 0, F.col("covariance") / F.col("variance")).otherwise(1.0)
    learned = F.coalesce(F.col("next_mean") + slope * (F.col("delay") - F.col("mean")), F.col("delay"))
    return seen.select(
        "headsign", (F.col("window_start") + step).alias("forecast_window_start"), F.col("delay").alias("last_delay"),
        ((F.col("n") * learned + PRIOR_PAIRS * F.col("delay")) / (F.col("n") + PRIOR_PAIRS)).alias("forecast_delay"),
        F.col("next_delay").alias("actual_delay"), F.col("n").alias("training_pairs"))


def delay_forecast_next_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each line's average delay for the next 15-minute step from past windows."""
    return forecast_of(delay_archive_backfill(spark, data_dir))
