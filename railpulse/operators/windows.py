"""Hopping event-time windows, the grace rule for late rows, and the line-delay table.

Windows last ``size`` and start every ``advance`` from the epoch; they include their start
and exclude their end, so with the defaults (1 hour, 15 minutes) each time lies in four.

The grace rule follows *stream time*: the largest event time seen so far in arrival order
(landing time of a file, received time of a post, or offset inside a topic partition).  A
row joins a window unless stream time at its arrival has reached ``window end + grace``.
Stream time only grows, so that happens exactly from the earliest arrival of any row whose
event time is at or past ``window end + grace`` on: the window's *cutoff*.  A row joins a
window when it arrives before the window's cutoff.  Cutoffs come from one hash aggregate
(earliest arrival per ``advance``-wide slice of event time) and a suffix minimum over the
small table of slices, so the large table is never sorted and a hot key or a hot moment
only makes the partial aggregate work harder.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.config import GRACE_SECONDS, WINDOW_ADVANCE, WINDOW_SIZE

LINE_DELAY_COLUMNS = ["headsign", "headsign_col", "delay", "window_start", "window_end", "window_emit"]


def hop(time: Column | str, size: str = WINDOW_SIZE, advance: str = WINDOW_ADVANCE) -> Column:
    """The hopping windows containing ``time``; one output row per window when selected."""
    return F.window(time, size, advance)


def with_windows(df: DataFrame, time: str = "event_time", size: str = WINDOW_SIZE,
                 advance: str = WINDOW_ADVANCE) -> DataFrame:
    """One row per (input row, window containing it), with ``window_start`` and ``window_end``."""
    return df.withColumn("window", hop(F.col(time), size, advance)).withColumns({
        "window_start": F.col("window.start"), "window_end": F.col("window.end"),
    }).drop("window")


def _seconds(interval: str) -> int:
    """Seconds in an interval written like ``"15 minutes"`` or ``"1 hour"``."""
    amount, unit = interval.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(amount) * scale


def arrival_cutoffs(rows: DataFrame, arrival: str, time: str, partition_cols: list[str] | None = None,
                    size: str = WINDOW_SIZE, advance: str = WINDOW_ADVANCE,
                    grace_seconds: int = GRACE_SECONDS) -> DataFrame:
    """Per ``advance``-wide slice of event time that holds a row, the windows of that slice: columns
    ``partition_cols``, ``slice`` and ``windows`` (each with ``window_start``, ``window_end`` and
    ``cutoff``, the earliest ``arrival`` at which stream time reaches its end plus grace).

    ``rows`` are all rows that advance stream time (bad records included, when they carry a
    time).  Stream time is kept per value of ``partition_cols`` (a topic partition), or over
    all rows when there are none.  A null cutoff means that no row reached the window's end plus
    grace.  The table grows with the slices in use, so a stray time adds one row.  ``size`` and
    ``size + grace`` must be whole numbers of ``advance``.
    """
    keys = list(partition_cols or [])
    step, length = _seconds(advance), _seconds(size)
    if length % step or grace_seconds % step:
        raise ValueError("window size and grace must be whole numbers of window advances")
    lead = (length + grace_seconds) // step
    firsts = rows.where(F.col(time).isNotNull() & F.col(arrival).isNotNull()) \
        .groupBy(*keys, time_slice(time, advance).alias("slice")).agg(F.min(arrival).alias("_first"))
    # Every slice asks for the first arrival at or past the deadline of each of its windows.
    starts = F.sequence(F.col("slice") - (length // step - 1), F.col("slice"))
    asked = firsts.select(*keys, "slice", F.explode(starts).alias("_start")).withColumn("_at", F.col("_start") + lead)
    told = firsts.select(*keys, F.col("slice").alias("_at"), "_first")
    later = Window.partitionBy(*keys).orderBy(F.col("_at").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    answered = asked.unionByName(told, allowMissingColumns=True).withColumn("_cutoff", F.min("_first").over(later))
    window = F.struct(F.timestamp_micros(F.col("_start") * step * 1_000_000).alias("window_start"),
                      F.timestamp_micros((F.col("_start") * step + length) * 1_000_000).alias("window_end"),
                      F.col("_cutoff").alias("cutoff"))
    return answered.where(F.col("slice").isNotNull()).groupBy(*keys, "slice").agg(F.collect_list(window).alias("windows"))


def time_slice(time: str, advance: str = WINDOW_ADVANCE) -> Column:
    """Number of the ``advance``-wide slice of time, counted from the epoch."""
    return F.floor(F.unix_micros(F.col(time)) / F.lit(_seconds(advance) * 1_000_000)).cast("long")


def with_grace(rows: DataFrame, cutoffs: DataFrame, arrival: str, partition_cols: list[str] | None = None,
               time: str = "event_time", advance: str = WINDOW_ADVANCE) -> DataFrame:
    """One row per (input row, window containing it), with ``accepted``: the row arrived before the
    window's cutoff (or the window has none).

    ``rows`` are among those that ``cutoffs`` were made from.  Each meets its cutoffs before it is
    copied into its windows, so the join moves every row once at most.
    """
    keys = [*(partition_cols or []), "slice"]
    met = rows.withColumn("slice", time_slice(time, advance)).join(cutoffs, keys)
    windowed = met.withColumn("_window", F.explode("windows"))
    cutoff = F.col("_window.cutoff")
    return windowed.select(*rows.columns, "_window.window_start", "_window.window_end",
                           (cutoff.isNull() | (F.col(arrival) < cutoff)).alias("accepted"))


def delay_totals(rows: DataFrame, *keys: str) -> DataFrame:
    """Sum and number of delays, number of observations and newest event time per ``keys``."""
    return rows.groupBy(*keys).agg(F.sum("delay").alias("delay_sum"), F.count("delay").alias("delays"),
                                   F.count("*").alias("observations"), F.max("event_time").alias("window_emit"))


def merged_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Totals of finer groups brought together per ``keys``."""
    names = ("delay_sum", "delays", "observations")
    return totals.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in names], F.max("window_emit").alias("window_emit"))


def line_delays_from(totals: DataFrame, *also: str) -> DataFrame:
    """The line-delay table from totals per (headsign, window); ``also`` names columns to keep."""
    return totals.select("headsign", F.array("headsign").alias("headsign_col"),
                         F.try_divide(F.col("delay_sum"), F.col("delays")).cast("double").alias("delay"),
                         "window_start", "window_end", "window_emit", *also)


def line_delays(obs: DataFrame, time: str = "event_time") -> DataFrame:
    """Average delay per (headsign, window) over observations already assigned to windows.

    ``obs`` holds headsign, delay, ``time``, window_start and window_end.  One hash
    aggregate: partial aggregation before the shuffle keeps a few hot lines cheap.
    """
    agg = obs.groupBy("headsign", "window_start", "window_end").agg(
        F.avg("delay").alias("delay"), F.max(time).alias("window_emit"))
    return agg.select("headsign", F.array("headsign").alias("headsign_col"), "delay",
                      "window_start", "window_end", "window_emit")


def windowed_line_delays(obs: DataFrame, time: str = "event_time") -> DataFrame:
    """Copy observations into their windows and aggregate per (headsign, window)."""
    return line_delays(with_windows(obs.where(F.col("headsign").isNotNull()), time), time)


def change_log(windowed: DataFrame, order: list[str], time: str = "event_time") -> DataFrame:
    """Every version of each (headsign, window) row as accepted rows arrive in ``order``.

    ``version`` counts from 1; ``delay`` is the running mean of non-null delays and
    ``window_emit`` the running latest event time.
    """
    w = Window.partitionBy("headsign", "window_start").orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return windowed.select(
        "headsign", "window_start",
        F.row_number().over(w).cast("long").alias("version"),
        F.avg("delay").over(running).alias("delay"),
        "window_end",
        F.max(time).over(running).alias("window_emit"),
    )


def sliced_change_log(windowed: DataFrame, ties: list[str], time: str = "event_time", slice_seconds: int = 60) -> DataFrame:
    """The change log of rows that arrive in the order of ``time``, then ``ties``, without one task
    ordering a whole window.

    A distributed prefix sum: each window is cut into slices of time, the slices' totals are added up
    in order (a few dozen rows a window), and running values start from the total before their slice.
    """
    place = ["headsign", "window_start", "_slice"]
    sliced = windowed.withColumn("_slice", time_slice(time, f"{slice_seconds} seconds"))
    before = Window.partitionBy("headsign", "window_start").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = sliced.groupBy(*place).agg(F.count("*").alias("_rows"), F.sum("delay").alias("_sum"), F.count("delay").alias("_delays")).select(
        *place, *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"{name}_before") for name in ("_rows", "_sum", "_delays")])
    order = Window.partitionBy(*place).orderBy(time, *ties)
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.col("_sum_before") + F.coalesce(F.sum("delay").over(running), F.lit(0))
    delays = F.col("_delays_before") + F.count("delay").over(running)
    keys = [F.col(f"a.{name}").eqNullSafe(F.col(f"b.{name}")) for name in place]
    met = sliced.alias("a").join(earlier.alias("b"), reduce(and_, keys)).select("a.*", "_rows_before", "_sum_before", "_delays_before")
    return met.select("headsign", "window_start", (F.col("_rows_before") + F.row_number().over(order)).cast("long").alias("version"),
                      F.try_divide(total, delays).cast("double").alias("delay"), "window_end", F.col(time).alias("window_emit"))


def current_state(changes: DataFrame, keys: list[str] | None = None,
                  version: str = "batch_id", keep_version: bool = False) -> DataFrame:
    """Read an appended change table back as the current table: per key, the row of the
    highest ``version`` (a batch writes at most one row per key)."""
    keys = keys or ["headsign", "window_start"]
    payload = [c for c in changes.columns if c not in keys and (keep_version or c != version)]
    picked = F.max_by(F.struct(*[F.col(c) for c in payload]), F.col(version)).alias("_row")
    return changes.groupBy(*keys).agg(picked).select(
        *keys, *[F.col(f"_row.{c}").alias(c) for c in payload])


def retained(table: DataFrame, retention_seconds: int) -> DataFrame:
    """Rows whose window starts after the newest ``window_emit`` minus the retention.

    The newest event is a scalar subquery over the whole table, evaluated once.
    """
    newest = table.select(F.max("window_emit")).scalar()
    bound = newest - F.make_dt_interval(secs=F.lit(retention_seconds))
    return table.where(F.col("window_start") > bound)


def closed_windows(table: DataFrame, newest_event: Column,
                   grace_seconds: int = GRACE_SECONDS) -> DataFrame:
    """Rows whose window's grace has passed: ``window_end + grace <= newest_event``."""
    deadline = F.col("window_end") + F.make_dt_interval(secs=F.lit(grace_seconds))
    return table.where(deadline <= newest_event)
