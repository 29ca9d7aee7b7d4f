"""Topic records: typing observation and post records, bad records, encoding round trips."""

from __future__ import annotations

import datetime as dt

from railpulse.sources import topics as T

TS = dt.datetime(2024, 3, 4, 8, 0)
ENVELOPE = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestamp_type int"


def env(rows, topic):
    return [(None if k is None else k.encode(), None if v is None else v.encode(), topic, 0, i, TS, 0)
            for i, (k, v) in enumerate(rows)]


def test_parse_observations_flags_bad_records(spark):
    # Made-up topic records, some deliberately broken.
    rows = [
        ("T1_Alder", '{"id":"T1_Alder","trip_id":"T1","delay":60,"stop_name":"Alder","headsign":"North"}'),
        ("T2_Birch", '{"id":"T2_Birch","trip_id":"T2","delay":"60","stop_name":"Birch","headsign":"North"}'),
        ("T3_Birch", '{"id":"T3_Birch","trip_id":"T3","stop_name":"Birch","headsign":"N\\u00f8rth","x":1}'),
        ("T4_Birch", '{"id":"T4_Birch","trip_id":"T4","delay":'),
        ("T5_Birch", "{bad"),
        ("T6_Birch", None),
        (None, '{"id":"T7","trip_id":"T7","delay":-5,"stop_name":"C","headsign":""}'),
    ]
    df = spark.createDataFrame(env(rows, T.OBSERVATION_TOPIC), ENVELOPE)
    got = [(r.offset, r.id, r.trip_id, r.delay, r.headsign, r.bad)
           for r in T.parse_observations(df).orderBy("offset").collect()]
    assert got == [
        (0, "T1_Alder", "T1", 60, "North", False),
        (1, "T2_Birch", "T2", None, "North", False),
        (2, "T3_Birch", "T3", None, "Nørth", False),
        (3, "T4_Birch", None, None, None, True),
        (4, "T5_Birch", None, None, None, True),
        (5, "T6_Birch", None, None, None, True),
        (6, None, "T7", -5, "", False),
    ]


def test_parse_posts_keeps_exact_ids(spark):
    big = 1760000000000000123  # above 2^53: a double would round it
    rows = [
        (str(big), f'{{"TWEET_ID": {big}, "CREATED_DATE": "2024-03-04T08:00:00Z", "TWEET_TEXT": "hi"}}'),
        ("abc", '{"TWEET_ID": 1, "CREATED_DATE": null, "TWEET_TEXT": "x"}'),
        (" 12", '{"TWEET_ID": 12, "CREATED_DATE": null, "TWEET_TEXT": "x"}'),
        ("13", '{"TWEET_ID": 13, "CREATED_DATE": null, "TWEET_TEXT": null}'),
        ("14", '{"TWEET_ID": 14, "CREA'),
    ]
    df = spark.createDataFrame(env(rows, T.POST_TOPIC), ENVELOPE)
    got = [(r.tweet_id, r.created_date, r.tweet_text, r.bad, r.bad_reason)
           for r in T.parse_posts(df).orderBy("offset").collect()]
    assert got == [
        (big, dt.datetime(2024, 3, 4, 8, 0), "hi", False, None),
        (None, None, None, True, "bad_key"),
        (None, None, None, True, "bad_key"),
        (13, None, None, False, None),
        (14, None, None, True, "malformed_json"),
    ]


def test_post_encoding_round_trip(spark):
    big = 1760000000000000123
    posts = spark.createDataFrame(
        [(big, dt.datetime(2024, 3, 4, 8, 0, 0, 123456), "héllo \"x\"", TS), (5, None, None, TS)],
        "tweet_id long, created_date timestamp, tweet_text string, timestamp timestamp")
    records = T.encode_posts(posts).selectExpr("key", "value", "'rider_posts' AS topic", "0 AS partition",
                                               "CAST(monotonically_increasing_id() AS BIGINT) AS offset",
                                               "timestamp", "0 AS timestamp_type")
    back = sorted((r.tweet_id, r.created_date, r.tweet_text) for r in T.post_records(records).collect())
    assert back == [(5, None, None), (big, dt.datetime(2024, 3, 4, 8, 0, 0, 123456), 'héllo "x"')]
    null_written = records.where("CAST(key AS STRING) = '5'").first().value.decode()
    assert '"CREATED_DATE":null' in null_written and '"TWEET_TEXT":null' in null_written


def test_collapse_repeats_merges_retries(spark):
    value = '{"id":"a","trip_id":"T1","delay":1,"stop_name":"A","headsign":"N"}'
    rows = [("a", value), ("a", value), ("b", value), (None, None), (None, None)]
    df = spark.createDataFrame(env(rows, T.OBSERVATION_TOPIC), ENVELOPE)
    merged = sorted((r.offset, r.copies) for r in T.collapse_repeats(df).collect())
    assert merged == [(0, 2), (2, 1), (3, 2)]
