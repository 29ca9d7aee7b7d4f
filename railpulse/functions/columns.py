"""Scalar Column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def from_epoch_ms(millis: Column) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(millis)


def observation_id(trip_id: Column, stop_name: Column) -> Column:
    """Observation key: ``<trip_id>_<stop_name>`` (the stop's name, not its id)."""
    return F.concat(trip_id, F.lit("_"), stop_name)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double, to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def blank_to_empty(text: Column) -> Column:
    """A null name reads as the empty string."""
    return F.coalesce(text, F.lit(""))


LAST_SECOND = 253402300799  # of the year 9999, the last one that dates are written for


def known_epoch(seconds: Column) -> Column:
    """Epoch seconds as they are, or null when they lie before 1970 or past the year 9999: a feed that
    reports milliseconds or nonsense has no known time, and stops no job."""
    return F.when(seconds.between(0, LAST_SECOND), seconds)
