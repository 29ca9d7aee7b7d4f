"""Flatten decoded GTFS-Realtime polls into trip updates, stop updates and observations.

Rules for which realtime rows are used:

* a *kept* trip update has a trip header, a status other than ``CANCELED`` (an unset status
  passes), a non-empty stop list and a trip id found in the trips dimension;
* a *valid* stop update has an arrival with a delay and a stop id found in the stops
  dimension; zero and negative delays are valid, a missing delay is never read as 0;
* an *observation* is a kept trip update's last valid stop update in list order (the
  ``last_stop`` grain) or every valid stop update (the ``all_stops`` grain).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions.columns import known_epoch, observation_id

POLL_COLUMNS = ["path", "feed", "event_time", "modification_time"]


def entities(decoded: DataFrame) -> DataFrame:
    """One row per feed entity with its 0-based position among the poll's entities."""
    cols = [c for c in POLL_COLUMNS if c in decoded.columns]
    return decoded.select(*cols, F.posexplode("entity").alias("entity_index", "entity"))


def trip_updates(decoded: DataFrame) -> DataFrame:
    """Entities that carry a trip update, with the descriptor's fields pulled up."""
    tu = F.col("entity.trip_update")
    return entities(decoded).where(tu.isNotNull()).select(
        *[c for c in POLL_COLUMNS if c in decoded.columns], "entity_index",
        tu.alias("trip_update"),
        tu["trip"].isNotNull().alias("has_trip"),
        tu["trip"]["trip_id"].alias("trip_id"),
        tu["trip"]["route_id"].alias("route_id"),
        tu["trip"]["start_date"].alias("start_date"),
        tu["trip"]["schedule_relationship"].alias("status"),
        tu["stop_time_update"].alias("stop_time_update"),
    )


def active_trips(updates: DataFrame) -> DataFrame:
    """Drop trip updates without a trip header and cancelled ones; an unset status passes."""
    return updates.where(F.col("has_trip") & ~F.col("status").eqNullSafe("CANCELED"))


def with_stop_updates(updates: DataFrame) -> DataFrame:
    """Drop trip updates whose stop list is missing or empty."""
    return updates.where(F.coalesce(F.size("stop_time_update"), F.lit(0)) > 0)


def with_headsign(updates: DataFrame, trips: DataFrame) -> DataFrame:
    """Inner join to the trips dimension (trip_id, headsign, route_id).

    The inner join also drops trips that are not in the schedule.  The trips table is
    broadcast when its size is within the checked bound.
    """
    dim = trips.select("trip_id", "headsign", F.col("route_id").alias("trip_route_id"))
    return updates.join(dim, "trip_id", "inner")


def kept_trip_updates(decoded: DataFrame, trips: DataFrame) -> DataFrame:
    """Trip updates that yield observations: active, with stops, and in the schedule."""
    return with_headsign(with_stop_updates(active_trips(trip_updates(decoded))), trips)


def stop_updates(updates: DataFrame) -> DataFrame:
    """One row per stop update with its 0-based position in the list."""
    return updates.select(
        *[c for c in updates.columns if c not in ("trip_update", "stop_time_update")],
        F.posexplode("stop_time_update").alias("stop_index", "stop"))


def is_valid_stop(stop) -> F.Column:
    """A stop update carries an arrival delay and a stop id (the dimension check is a join)."""
    return stop["arrival"]["delay"].isNotNull() & stop["stop_id"].isNotNull()


def valid_stop_updates(kept: DataFrame, stops: DataFrame) -> DataFrame:
    """Every valid stop update of the kept trip updates, with the stop's name."""
    exploded = stop_updates(kept).where(is_valid_stop(F.col("stop")))
    flat = exploded.select(
        *[c for c in exploded.columns if c != "stop"],
        F.col("stop.stop_id").alias("stop_id"),
        F.col("stop.arrival.delay").cast("long").alias("delay"),
        known_epoch(F.col("stop.arrival.time")).alias("arrival_epoch"),
    )
    dim = stops.select("stop_id", "stop_name")
    return flat.join(dim, "stop_id", "inner").withColumn(
        "id", observation_id(F.col("trip_id"), F.col("stop_name")))


def last_valid_stops(valid: DataFrame) -> DataFrame:
    """Per trip update (poll path, entity position), its last valid stop update in list order.

    A ``max_by`` aggregate keyed by the poll: the partial aggregate runs inside the task that
    exploded the poll, so only one row per trip update crosses the shuffle.
    """
    payload = [c for c in valid.columns if c not in ("path", "entity_index", "stop_index")]
    picked = F.max_by(F.struct(F.col("stop_index"), *[F.col(c) for c in payload]),
                      F.col("stop_index")).alias("_last")
    return valid.groupBy("path", "entity_index").agg(picked).select(
        "path", "entity_index", F.col("_last.stop_index").alias("stop_index"),
        *[F.col(f"_last.{c}").alias(c) for c in payload])


def observations(decoded: DataFrame, stops: DataFrame, trips: DataFrame,
                 grain: str = "last_stop") -> DataFrame:
    """Observations of line delay from decoded polls.

    ``grain="last_stop"``: one per kept trip update per poll, its last valid stop.
    ``grain="all_stops"``: every valid stop update.  Retry copies and bad payloads are left
    out.  Columns include path, entity_index, stop_index, event_time, modification_time,
    trip_id, stop_id, stop_name, headsign, delay, id, route_id (from the trips dimension),
    start_date and arrival_epoch.
    """
    polls = decoded.where(~F.col("is_retry") & ~F.col("decode_error"))
    valid = valid_stop_updates(kept_trip_updates(polls, trips), stops)
    if grain == "all_stops":
        return valid
    if grain != "last_stop":
        raise ValueError(f"unknown grain {grain!r}; use 'last_stop' or 'all_stops'")
    return last_valid_stops(valid)


def observation_records(obs: DataFrame) -> DataFrame:
    """The flat observation record published to the observation topic."""
    return obs.select("id", "trip_id", "delay", "stop_name", "headsign",
                      F.col("event_time").alias("timestamp"))
