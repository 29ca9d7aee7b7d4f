"""Missed connections against a search over all pairs of made-up arrivals."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from railpulse.plans import service_reports

NOON = datetime(2024, 3, 5, 12, tzinfo=timezone.utc)
FINAL = "trip_id string, start_date string, stop_id string, headsign string, delay bigint, arrival_time timestamp"


def connections(spark, final, stops, trips):
    arrivals = service_reports.station_arrivals_of(
        spark.createDataFrame(final, FINAL), spark.createDataFrame(stops, "stop_id string, parent_station string"),
        spark.createDataFrame(trips, "trip_id string, route_id string"))
    return {tuple(r)[:3]: tuple(r)[3:] for r in service_reports.missed_connections_of(arrivals).collect()}


def by_hand(final, stops, trips):
    station, route, runs = {s: p for s, p in stops if p.strip()}, dict(trips), defaultdict(list)
    rows = [(station[stop], trip, date, stop, line, route[trip], int((at - NOON).total_seconds()), int((at - NOON).total_seconds()) - delay)
            for trip, date, stop, line, delay, at in final if at and stop in station]
    for row in rows:
        runs[row[1:3]].append(row[7])
    found = defaultdict(lambda: [0, 0])
    for a in rows:
        planned = {}
        for b in rows:
            if (b[0] == a[0] and b[4] != a[4] and b[5] != a[5] and 120 <= b[7] - a[7] <= 900
                    and min(runs[a[1:3]]) < a[7] and max(runs[b[1:3]]) > b[7]):
                order = (b[7], b[1], b[2] is not None, b[2] or "", b[3])
                planned[b[4]] = min(planned.get(b[4], (order, b)), (order, b), key=lambda p: p[0])
        for line, (_, b) in planned.items():
            found[a[0], a[4], line][0] += 1
            found[a[0], a[4], line][1] += b[6] - a[6] < 120
    return {k: (n, missed, missed / n) for k, (n, missed) in found.items()}


def test_connections_equal_a_search_over_all_pairs(spark):
    rng = random.Random(8)
    stops = [("a1", "A"), ("a2", "A"), ("b1", "B"), ("b2", "B"), ("c", ""), ("d", " ")]
    trips = [(f"t{i}", rng.choice("rst")) for i in range(40)]
    line = {trip: rng.choice(["North", "South", ""]) for trip, _ in trips}
    final = [(trip, date, stop, line[trip], rng.choice([-60, 0, 0, 60, 400, 900]),
              None if rng.random() < 0.1 else NOON + timedelta(seconds=60 * rng.randrange(-60, 60)))
             for trip, _ in trips for date in (None, "20240305") for stop, _ in stops if rng.random() < 0.8]
    want = by_hand(final, stops, trips)
    assert connections(spark, final, stops, trips) == want
    assert len(want) > 6 and any(missed for _, missed, _ in want.values())


def test_riders_meet_one_train_of_each_line_and_route(spark):
    noon = int(NOON.timestamp())
    trains = [("A", f"{line}{route}{minute:02d}", None, "a", line, route, noon + 60 * minute, noon + 60 * minute, 0, 2 * noon)
              for line, route in (("East", "r"), ("East", None), ("West", "s")) for minute in range(60) for _ in range(2)]
    rider = ("A", "t", "20240305", "a", "North", "q", noon, noon, 0, noon)  # its last station
    arrivals = spark.createDataFrame([*((*train[:8], train[7], train[9]) for train in trains), rider],
                                     "station_id string, trip_id string, start_date string, stop_id string, headsign string, "
                                     "route_id string, arrived bigint, due bigint, first_due bigint, last_due bigint")
    met = service_reports.next_trains_of(arrivals).select("to_headsign", "to_route", "next.trip_id").collect()
    assert sorted(map(tuple, met), key=repr) == [("East", "r", "Eastr02"), ("East", None, "EastNone02"), ("West", "s", "Wests02")]


def test_no_arrivals_give_no_connections(spark):
    assert connections(spark, [], [("a1", "A")], [("t", "r")]) == {}
