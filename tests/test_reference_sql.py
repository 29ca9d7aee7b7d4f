"""Jobs against their reference SQL, run on an embedded SQL engine over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from railpulse.plans import feed_reports as fr
from railpulse.plans import post_reports as pr
from railpulse.plans import stages as st
from railpulse.plans import topic_reports as tr

TABLES = ["feed_snapshots", "stops_file", "trips_file", "delay_topic", "post_topic", "post_archive"]

CASES = {
    "stops_current": (fr.stops_current, fr.CURRENT_STOPS_SQL, ["stop_id"]),
    "trips_current": (fr.trips_current, fr.CURRENT_TRIPS_SQL, ["trip_id"]),
    "landing_lag_by_feed": (fr.landing_lag_by_feed, fr.LANDING_LAG_SQL, ["feed", "day"]),
    "stale_snapshot_detection": (fr.stale_snapshot_detection, fr.STALE_SNAPSHOTS_SQL, ["path"]),
    "observation_topic_read": (tr.observation_topic_read, tr.OBSERVATION_RECORDS_SQL, ["partition", "offset"]),
    "line_delay_hourly": (tr.line_delay_hourly, tr.HOURLY_LINE_DELAY_SQL, ["headsign", "hour"]),
    "top_delays_per_line": (tr.top_delays_per_line, tr.TOP_DELAYS_PER_LINE_SQL, ["headsign", "day", "rank"]),
    "delay_topic_dedup": (tr.delay_topic_dedup, tr.COLLAPSED_RECORDS_SQL, ["partition", "offset"]),
    "delay_topic_to_line_delays": (tr.delay_topic_to_line_delays, tr.TOPIC_LINE_DELAYS_SQL,
                                   ["headsign", "window_start"]),
    "late_data_grace": (tr.late_data_grace, tr.GRACE_AUDIT_SQL, ["headsign", "window_start"]),
    "line_delay_final_windows": (tr.line_delay_final_windows, tr.CLOSED_WINDOWS_SQL, ["headsign", "window_start"]),
    "window_retention": (tr.window_retention, tr.RETAINED_WINDOWS_SQL, ["headsign", "window_start"]),
    "emit_changes": (tr.emit_changes, tr.WINDOW_VERSIONS_SQL, ["headsign", "window_start", "version"]),
    "trip_run_sessions": (tr.trip_run_sessions, tr.TRIP_RUNS_SQL, ["trip_id", "run_start"]),
    "post_topic_read": (tr.post_topic_read, tr.POST_RECORDS_SQL, ["partition", "offset"]),
    "post_volume_by_rule": (pr.post_volume_by_rule, pr.RULE_VOLUME_SQL, ["rule", "hour"]),
    "post_volume_windows": (pr.post_volume_windows, pr.WINDOWED_POST_VOLUME_SQL, ["window_start"]),
    "post_archive_to_post_topic": (pr.post_archive_to_post_topic, pr.POST_TOPIC_RECORDS_SQL, ["TWEET_ID"]),
    "complaints_vs_delay_hourly": (pr.complaints_vs_delay_hourly, pr.COMPLAINTS_AND_DELAY_SQL, ["hour"]),
    "stops_scan": (st.stops_scan, st.STOP_NAMES_SQL, ["stop_id"]),
    "trips_scan": (st.trips_scan, st.TRIP_LINES_SQL, ["trip_id"]),
    "post_scan": (st.post_scan, st.POSTS_WITH_ARRIVAL_SQL, ["id"]),
    "post_project": (st.post_project, st.POST_SHAPE_SQL, ["tweet_id"]),
    "post_ruleset_filter": (st.post_ruleset_filter, st.RULESET_POSTS_SQL, ["id"]),
    "epoch_millis_to_timestamp": (st.epoch_millis_to_timestamp, st.POLL_TIMES_SQL, ["path"]),
    "dimension_last_wins": (st.dimension_last_wins, st.CURRENT_DIMENSIONS_SQL, ["file", "id"]),
    "record_event_time": (st.record_event_time, st.RECORD_TIMES_SQL, ["partition", "offset"]),
    "window_bounds": (st.window_bounds, st.RECORD_WINDOWS_SQL, ["partition", "offset", "window_start"]),
    "avg_delay_by_line": (st.avg_delay_by_line, st.LINE_MEANS_SQL, ["headsign", "window_start"]),
    "latest_event_time": (st.latest_event_time, st.NEWEST_EVENT_SQL, ["headsign", "window_start"]),
    "topk_per_group": (st.topk_per_group, st.TOP_THREE_DELAYS_SQL, ["headsign", "window_start"]),
    "line_delay_table": (st.line_delay_table, tr.TOPIC_LINE_DELAYS_SQL, ["headsign", "window_start"]),
    "post_topic_versions": (tr.post_topic_versions, tr.POST_VERSIONS_SQL, ["tweet_id"]),
    "post_topic_to_post_table": (tr.post_topic_to_post_table, tr.CURRENT_POSTS_SQL, ["tweet_id"]),
    "post_mention_filter": (pr.post_mention_filter, pr.MENTION_POSTS_SQL, ["id"]),
    "post_hashtag_filter": (pr.post_hashtag_filter, pr.HASHTAG_POSTS_SQL, ["id"]),
    "post_keyword_filter": (pr.post_keyword_filter, pr.KEYWORD_POSTS_SQL, ["id"]),
    "post_rule_matches": (pr.post_rule_matches, pr.RULE_MATCHES_SQL, ["id"]),
    "post_end_to_end": (pr.post_end_to_end, pr.POST_TABLE_SQL, ["tweet_id"]),
    "top_posters_per_day": (pr.top_posters_per_day, pr.TOP_POSTERS_PER_DAY_SQL, ["day", "rank"]),
    "matched_threads": (pr.matched_threads, pr.MATCHED_THREADS_SQL, ["conversation_id"]),
}


def sql_rows(data_dir: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    rows = cursor.fetchall()
    return [dict(zip(names, row)) for row in rows]


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else \
            value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def keyed(rows, columns, key):
    out = {}
    for row in rows:
        values = tuple(norm(row[c]) for c in columns)
        k = tuple(norm(row[c]) for c in key)
        assert k not in out, f"key {k} appears twice"
        out[k] = values
    return out


def compare(spark, data_dir, name):
    job, sql, key = CASES[name]
    df = job(spark, data_dir)
    columns = df.columns
    got = keyed([r.asDict() for r in df.collect()], columns, key)
    want = keyed(sql_rows(data_dir, sql, columns), columns, key)
    missing = sorted(set(want) - set(got))[:5]
    extra = sorted(set(got) - set(want))[:5]
    assert not missing and not extra, f"{name}: missing {missing}, extra {extra}"
    diffs = [(k, got[k], want[k]) for k in want if got[k] != want[k]][:3]
    assert not diffs, f"{name}: {diffs}"
    return len(want)


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_scale(spark, small_dir, name):
    compare(spark, small_dir, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the scale folders")
    compare(spark, odd, name)
