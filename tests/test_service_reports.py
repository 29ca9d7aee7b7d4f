"""Service reports on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from railpulse.plans import service_reports as sr

NINE = 1709629200  # 2024-03-05 09:00 UTC


def at(seconds):
    return datetime.fromtimestamp(NINE + seconds, timezone.utc)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_predictions_are_judged_by_the_last_report(spark):
    schema = ("trip_id string, start_date string, stop_id string, headsign string, delay bigint, "
              "arrival_epoch bigint, event_time timestamp, path string, entity_index int, stop_index int")
    updates = spark.createDataFrame([
        ("t", None, "a", "North", 10, NINE + 700, at(0), "p1", 0, 0),      # 10 minutes 30 before: off by -20
        ("t", None, "a", "North", 50, NINE + 700, at(60), "p2", 0, 0),     # 9 minutes 30 before: off by 20
        ("t", None, "a", "North", 40, NINE + 700, at(330), "p3", 0, 0),    # 5 minutes before: off by 10
        ("t", None, "a", "North", 30, NINE + 630, at(600), "p4", 0, 0),    # the outcome
        ("u", "d", "a", "North", 5, NINE + 10, at(30), "p1", 1, 0),        # made after the arrival
        ("u", "d", "a", "North", 6, NINE + 10, at(40), "p2", 1, 0),
        ("v", "d", "a", "North", 5, NINE, at(0), "p1", 2, 0),              # the outcome has no time
        ("v", "d", "a", "North", 5, None, at(40), "p2", 2, 0),
    ], schema)
    assert rows(sr.arrival_prediction_accuracy_of(updates)) == [("North", 10, 1, -20.0, 20.0), ("North", 5, 2, 15.0, 15.0)]


def test_segments_span_stops_without_a_report(spark):
    final = spark.createDataFrame([
        ("t", None, "a", "A", 10, at(0)), ("t", None, "b", "B", 99, None), ("t", None, "c", "C", 4, at(60)),
        ("u", "d", "c", "C", 0, at(5)), ("u", "d", "a", "A", 7, at(5)),     # a tie in time goes by stop id
    ], "trip_id string, start_date string, stop_id string, stop_name string, delay bigint, arrival_time timestamp")
    assert rows(sr.segment_delay_gain_of(final)) == [("a", "c", "A", "C", 2, -6.5, -6)]


def test_trips_are_due_when_their_service_ran(spark):
    status = "struct<trip_id:string,route_id:string,start_date:string,schedule_relationship:string>"
    decoded = spark.createDataFrame([
        ("p1", at(0), [("t1", "d", None), ("t2", "d", None), ("lost", "d", None), ("t4", None, None)]),
        ("p2", at(60), [("t2", "d", "CANCELED")]),
    ], "path string, event_time timestamp, trips array<struct<trip_id:string,start_date:string,status:string>>")
    trip = "named_struct('trip_id', t.trip_id, 'route_id', '', 'start_date', t.start_date, 'schedule_relationship', t.status)"
    entity = f"named_struct('trip_update', named_struct('trip', cast({trip} as {status}), 'stop_time_update', array(1)))"
    decoded = decoded.select("path", "event_time", F.lit(False).alias("is_retry"), F.lit(False).alias("decode_error"),
                             F.expr(f"transform(trips, t -> {entity})").alias("entity"))
    trips = spark.createDataFrame([("t1", "r", "weekday", "A"), ("t2", "r", "weekday", "A"), ("t3", "r", "weekday", "B"),
                                   ("t4", "r", "sunday", "B")], "trip_id string, route_id string, service_id string, headsign string")
    assert rows(sr.service_delivered_daily_of(decoded, trips)) == [("d", "r", 3, 1, 1, 1, 1 / 3)]
    missing = sr.due_trips_of(decoded, trips).where("reported is null")
    assert [(r.start_date, r.trip_id) for r in missing.collect()] == [("d", "t3")]


def test_complaints_name_whole_stations(spark):
    posts = spark.createDataFrame([
        (1, at(0), "MRR delay at SEVEN-oaks, seven oaks!"), (1, at(0), "MRR delay at SEVEN-oaks, seven oaks!"),
        (2, at(0), "mrr delay at Seven Oakston"), (3, at(0), "Seven Oaks is lovely"), (4, None, "mrr delay Seven Oaks"),
        (5, at(0), None), (6, at(0), "mrr delay: Oaks, then Seven Oaks"),
    ], "id bigint, created_at timestamp, text string")
    stops = spark.createDataFrame([("S", "Seven Oaks", "1", ""), ("S-1", "Seven Oaks", "", "S"), ("O", "Oaks", "1", ""),
                                   ("X", "--", "1", "")], "stop_id string, stop_name string, location_type string, parent_station string")
    updates = spark.createDataFrame([("S-1", at(0), 10), ("S-1", at(86400), 20), ("S", at(0), 90)],
                                    "stop_id string, event_time timestamp, delay bigint")
    first, second = date(2024, 3, 5), date(2024, 3, 6)
    assert rows(sr.station_complaints_vs_delay_of(posts, updates, stops)) == sorted([
        ("S", first, "Seven Oaks", 2, 1, 10.0), ("S", second, "Seven Oaks", 0, 1, 20.0), ("O", first, "Oaks", 2, 0, None)], key=repr)
