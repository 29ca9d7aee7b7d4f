"""Trip updates to and from the feed's standard JSON form.

The JSON form uses lowerCamelCase names, enum values by name, 64-bit integers as JSON
strings and 32-bit ones as numbers, and leaves unset fields (and empty lists) out.  Both
directions are Column expressions over the decoded trip-update struct.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _event(e: Column) -> Column:
    return F.when(e.isNotNull(), F.struct(
        e["delay"].alias("delay"),
        e["time"].cast("string").alias("time"),
        e["uncertainty"].alias("uncertainty")))


def _stop(s: Column) -> Column:
    return F.struct(
        s["stop_sequence"].alias("stopSequence"),
        s["stop_id"].alias("stopId"),
        _event(s["arrival"]).alias("arrival"),
        _event(s["departure"]).alias("departure"),
        s["schedule_relationship"].alias("scheduleRelationship"))


def trip_update_struct(tu: Column) -> Column:
    """The decoded trip update renamed to the JSON field names."""
    trip = tu["trip"]
    vehicle = tu["vehicle"]
    stops = tu["stop_time_update"]
    return F.struct(
        F.when(trip.isNotNull(), F.struct(
            trip["trip_id"].alias("tripId"),
            trip["route_id"].alias("routeId"),
            trip["direction_id"].alias("directionId"),
            trip["start_time"].alias("startTime"),
            trip["start_date"].alias("startDate"),
            trip["schedule_relationship"].alias("scheduleRelationship"))).alias("trip"),
        F.when(F.size(stops) > 0, F.transform(stops, _stop)).alias("stopTimeUpdate"),
        F.when(vehicle.isNotNull(), F.struct(
            vehicle["id"].alias("id"), vehicle["label"].alias("label"),
            vehicle["license_plate"].alias("licensePlate"))).alias("vehicle"),
        tu["timestamp"].cast("string").alias("timestamp"),
        tu["delay"].alias("delay"))


def trip_update_to_json(tu: Column) -> Column:
    """JSON text of a decoded trip update; null fields are left out."""
    return F.to_json(trip_update_struct(tu))


_JSON_EVENT = StructType([StructField("delay", IntegerType()), StructField("time", StringType()),
                          StructField("uncertainty", IntegerType())])
JSON_TRIP_UPDATE = StructType([
    StructField("trip", StructType([
        StructField("tripId", StringType()), StructField("routeId", StringType()),
        StructField("directionId", LongType()), StructField("startTime", StringType()),
        StructField("startDate", StringType()), StructField("scheduleRelationship", StringType())])),
    StructField("stopTimeUpdate", ArrayType(StructType([
        StructField("stopSequence", LongType()), StructField("stopId", StringType()),
        StructField("arrival", _JSON_EVENT), StructField("departure", _JSON_EVENT),
        StructField("scheduleRelationship", StringType())]))),
    StructField("vehicle", StructType([
        StructField("id", StringType()), StructField("label", StringType()),
        StructField("licensePlate", StringType())])),
    StructField("timestamp", StringType()),
    StructField("delay", IntegerType()),
])


def _event_back(e: Column) -> Column:
    return F.when(e.isNotNull(), F.struct(
        e["delay"].alias("delay"), e["time"].cast("long").alias("time"),
        e["uncertainty"].alias("uncertainty")))


def trip_update_from_json(text: Column) -> Column:
    """Parse the JSON form back into the decoded trip-update struct (empty list for none)."""
    j = F.from_json(text, JSON_TRIP_UPDATE)
    trip = j["trip"]
    vehicle = j["vehicle"]
    return F.struct(
        F.when(trip.isNotNull(), F.struct(
            trip["tripId"].alias("trip_id"), trip["routeId"].alias("route_id"),
            trip["directionId"].alias("direction_id"), trip["startTime"].alias("start_time"),
            trip["startDate"].alias("start_date"),
            trip["scheduleRelationship"].alias("schedule_relationship"))).alias("trip"),
        F.when(vehicle.isNotNull(), F.struct(
            vehicle["id"].alias("id"), vehicle["label"].alias("label"),
            vehicle["licensePlate"].alias("license_plate"))).alias("vehicle"),
        F.transform(F.coalesce(j["stopTimeUpdate"], F.array()), lambda s: F.struct(
            s["stopSequence"].alias("stop_sequence"), s["stopId"].alias("stop_id"),
            _event_back(s["arrival"]).alias("arrival"),
            _event_back(s["departure"]).alias("departure"),
            s["scheduleRelationship"].alias("schedule_relationship"))).alias("stop_time_update"),
        j["timestamp"].cast("long").alias("timestamp"),
        j["delay"].alias("delay"))
