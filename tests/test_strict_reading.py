"""Records and payloads that look right but aren't, each made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from railpulse.plans.line_delays import forecast_of
from railpulse.sources import dimensions, topics


@pytest.mark.parametrize(("text", "good"), [
    ('{"a":1}', True), (' {"a":{"b":[1,2]}} ', True), ("{}", True), ('{"a":1,"a":2}', True), ('{"trip_id":"é"}', True),
    ('{"a":1}xyz', False), ("{'a':1}", False), ('{"a":1}{"b":2}', False), ('{"a":1},{"b":2}', False), ('{"a":1}]', False),
    ('{"a":1}],[{"b":2}', False), ('{"a":1}}', False), ("[1]", False), ('[{"a":1}]', False), ("3", False), ("null", False),
    ("", False), ("{bad", False), ('{"a":', False), (None, False), ('{"a":NaN}', False)])
def test_json_objects(spark, text, good):
    assert spark.createDataFrame([(text,)], "t string").select(topics.is_json_object(F.col("t"))).first()[0] is good


def test_decimal_keys(spark):
    texts = ["123", "-5", "123\n", " 1", "+1", "", None, "9223372036854775808"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(topics.decimal_id("t")).collect()
    assert [r[0] for r in got] == [123, -5, None, None, None, None, None, None]


def test_coordinates(spark):
    texts = ["12.5", "-0.25", "1e1", "NaN", "Infinity", "12.5f", "", " ", None, "5d"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(dimensions.decimal_number("t")).collect()
    assert [r[0] for r in got] == [12.5, -0.25, 10.0] + [None] * 7


def test_forecasts_learn_from_earlier_windows_only(spark):
    delays = [10.0, 20.0, 30.0, 40.0, 50.0, 500.0]
    rows = [("line", i * 900, d) for i, d in enumerate(delays)]
    table = spark.createDataFrame(rows, "headsign string, s long, delay double").withColumn("window_start", F.timestamp_seconds("s"))
    got = forecast_of(table).orderBy("forecast_window_start").collect()
    assert [r.training_pairs for r in got] == [0, 1, 2, 3, 4, 5]
    assert got[0].forecast_delay == 10.0
    # Three earlier pairs say "ten more"; they weigh as much as "no change".
    assert got[3].forecast_delay == pytest.approx(45.0)
    assert got[4].actual_delay == 500.0 and got[4].forecast_delay < 60
