"""Jobs over the raw rider-post archive: rule filters, the post table, volumes and threads.

Each job takes ``(spark, data_dir)`` with the Parquet table ``post_archive``; ``*_of``
variants take DataFrames.  Repeated archive rows of an id are one post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.config import shared_dir
from railpulse.operators import rules as R
from railpulse.operators import windows as win
from railpulse.sources import topics
from railpulse.sources.tables import read_table
from railpulse.streaming import rule_routing


def raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw post archive.  Rows equal in id are exact copies, so jobs filter first and
    collapse copies afterwards, shuffling only the rows they keep."""
    return read_table(spark, data_dir, "post_archive")


def _filtered(posts: DataFrame, cond) -> DataFrame:
    # Copies of a post are equal in every column: a hash aggregate on the kept columns
    # collapses them after the filter.
    return posts.where(cond).select("id", "created_at", "text").distinct()


def post_mention_filter(spark: SparkSession, data_dir: str, handle: str = R.DEFAULT_HANDLE) -> DataFrame:
    """Posts that mention ``@handle`` as a whole token, ignoring case."""
    return _filtered(raw_posts(spark, data_dir), R.mentions(F.col("text"), handle))


def post_hashtag_filter(spark: SparkSession, data_dir: str, tag: str = R.DEFAULT_HANDLE) -> DataFrame:
    """Posts that carry ``#tag`` as a whole token, ignoring case."""
    return _filtered(raw_posts(spark, data_dir), R.has_hashtag(F.col("text"), tag))


def post_keyword_filter(spark: SparkSession, data_dir: str,
                        words: tuple[str, ...] = ("mrr", "delay")) -> DataFrame:
    """Posts holding every keyword as a whole word, in any order, ignoring case."""
    return _filtered(raw_posts(spark, data_dir), R.has_keywords(F.col("text"), words))


def with_rules(posts: DataFrame, rules: tuple[R.Rule, ...] = R.DEFAULT_RULES) -> DataFrame:
    """Add ``rules``: the ascending numbers of the rules each post matches."""
    return R.with_rule_matches(posts, "text", rules)


def matching_posts(posts: DataFrame, rules: tuple[R.Rule, ...] = R.DEFAULT_RULES,
                   columns: tuple[str, ...] = ("id", "author_id", "created_at", "text")) -> DataFrame:
    """Posts that match at least one rule: ``columns`` (which include ``text``) and their
    ``rules``, one row per id.

    The rule test is a predicate pushed to the scan; copies of a post (equal in every
    column) collapse after the filter, so only matching posts are shuffled.
    """
    kept = posts.where(R.any_rule(F.col("text"), rules)).select(*columns).distinct()
    return with_rules(kept, rules)


def post_rule_matches(spark: SparkSession, data_dir: str,
                      rules: tuple[R.Rule, ...] = R.DEFAULT_RULES) -> DataFrame:
    """For every post matching a rule, the rules it matches."""
    archive = read_table(spark, data_dir, "post_archive")
    return matching_posts(archive, rules).select(
        "id", "author_id", "created_at", F.col("rules").cast("array<int>").alias("rules"))


def post_table_of(archive: DataFrame, rules: tuple[R.Rule, ...] = R.DEFAULT_RULES) -> DataFrame:
    """One row per matching post id, in the post table's shape."""
    return matching_posts(archive, rules).select(
        F.col("id").alias("tweet_id"), F.col("created_at").alias("created_date"),
        F.col("text").alias("tweet_text"))


def post_end_to_end(spark: SparkSession, data_dir: str,
                    rules: tuple[R.Rule, ...] = R.DEFAULT_RULES) -> DataFrame:
    """Raw posts straight to the table of posts matching any rule."""
    return post_table_of(read_table(spark, data_dir, "post_archive"), rules)


def post_archive_to_post_topic(spark: SparkSession, data_dir: str,
                               rules: tuple[R.Rule, ...] = R.DEFAULT_RULES) -> DataFrame:
    """The post producer's records: matching posts keyed by decimal id, upper-case names."""
    table = post_table_of(read_table(spark, data_dir, "post_archive"), rules)
    return table.select(F.col("tweet_id").cast("string").alias("key"),
                        F.col("tweet_id").alias("TWEET_ID"),
                        F.col("created_date").alias("CREATED_DATE"),
                        F.col("tweet_text").alias("TWEET_TEXT"))


def post_volume_by_rule(spark: SparkSession, data_dir: str,
                        rules: tuple[R.Rule, ...] = R.DEFAULT_RULES) -> DataFrame:
    """Distinct matching posts and authors per rule per hour."""
    archive = read_table(spark, data_dir, "post_archive").where(F.col("created_at").isNotNull())
    matched = with_rules(archive, rules).where(F.size("rules") > 0)
    per_rule = matched.select(F.explode("rules").alias("rule"), "id", "author_id",
                              F.date_trunc("hour", "created_at").alias("hour"))
    return per_rule.groupBy("rule", "hour").agg(
        F.count_distinct("id").alias("posts"), F.count_distinct("author_id").alias("authors")).select(
        F.col("rule").cast("int").alias("rule"), "hour", "posts", "authors")


def post_volume_windows_of(archive: DataFrame, rules: tuple[R.Rule, ...] = R.DEFAULT_RULES) -> DataFrame:
    """Matching posts per hopping window with the grace rule in arrival (received) order.

    Stream time follows every dated post, matching or not; a window's cutoff is the first
    arrival of a post created at or past its end plus grace.  Repeated ids count once.
    """
    dated = archive.where(F.col("created_at").isNotNull())
    cutoffs = win.arrival_cutoffs(dated, "received_at", "created_at")
    matching = R.matching_rows(dated, "text", rules).select("id", "created_at", "received_at")
    windowed = win.with_grace(matching, cutoffs, "received_at", time="created_at")
    return windowed.where("accepted").groupBy("window_start", "window_end").agg(
        F.count_distinct("id").alias("posts"))


def post_volume_windows(spark: SparkSession, data_dir: str,
                        rules: tuple[R.Rule, ...] = R.DEFAULT_RULES) -> DataFrame:
    """Count of matching posts per hopping window with a 30-minute grace (final state)."""
    return post_volume_windows_of(read_table(spark, data_dir, "post_archive"), rules)


def top_posters_per_day(spark: SparkSession, data_dir: str, k: int = 10,
                        rules: tuple[R.Rule, ...] = R.DEFAULT_RULES) -> DataFrame:
    """The ``k`` authors with the most matching posts on each day."""
    archive = read_table(spark, data_dir, "post_archive").where(F.col("created_at").isNotNull())
    matched = R.matching_rows(archive, "text", rules)
    counts = matched.groupBy(F.to_date("created_at").alias("day"), "author_id").agg(
        F.count_distinct("id").alias("posts"))
    w = Window.partitionBy("day").orderBy(F.col("posts").desc(), "author_id")
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "day", F.col("rank").cast("int").alias("rank"), "author_id", "posts")


def matched_threads(spark: SparkSession, data_dir: str,
                    rules: tuple[R.Rule, ...] = R.DEFAULT_RULES) -> DataFrame:
    """Summary of every conversation thread that has at least one matching post.

    The few threads with a match are found first, so only their posts are grouped.
    """
    archive = read_table(spark, data_dir, "post_archive")
    found = R.matching_rows(archive, "text", rules).select("conversation_id").distinct()
    posts = archive.join(found, "conversation_id", "left_semi")
    flagged = R.with_rule_matches(posts, "text", rules, "_rules").withColumn("_match", F.size("_rules") > 0)
    return flagged.groupBy("conversation_id").agg(
        F.count_distinct("id").alias("posts"),
        F.count_distinct(F.when(F.col("_match"), F.col("id"))).alias("matching"),
        F.count_distinct("author_id").alias("authors"),
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))


def complaints_vs_delay_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: delay complaints (keyword rules) beside the mean delay of all observations."""
    archive = read_table(spark, data_dir, "post_archive").where(F.col("created_at").isNotNull())
    complaint_rules = tuple(r for r in R.DEFAULT_RULES if r.kind == "keywords")
    complaints = R.matching_rows(archive, "text", complaint_rules).groupBy(
        F.date_trunc("hour", "created_at").alias("hour")).agg(
        F.count_distinct("id").alias("complaints"))
    obs = topics.observation_records(read_table(spark, data_dir, "delay_topic")).where(
        F.col("delay").isNotNull())
    delays = obs.groupBy(F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.count("*").alias("records"), F.avg("delay").alias("mean_delay"))
    joined = complaints.join(delays, "hour", "full_outer")
    return joined.select("hour", F.coalesce("complaints", F.lit(0)).alias("complaints"),
                         F.coalesce("records", F.lit(0)).alias("records"), "mean_delay")


def post_rule_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post with each registered rule that it matched when it came in: the archive streamed past
    the rules table."""
    archive = read_table(spark, data_dir, "post_archive")
    # The trailing pattern lets the file source take a single file as well as a folder.
    posts = spark.readStream.schema(archive.schema).parquet(f"{data_dir.rstrip('/')}/post_archive.parquet*")
    table, checkpoint = shared_dir(spark, "routed-posts"), shared_dir(spark, "routing-checkpoint")
    rule_routing.start_rule_routing(posts, lambda: read_table(spark, data_dir, "post_rules"), table, checkpoint,
                                    trigger={"availableNow": True}).awaitTermination()
    return rule_routing.routed_posts(spark, table)


def distinct_posters_approx(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Per hour: exact distinct posts and approximate distinct authors (HLL sketch)."""
    archive = read_table(spark, data_dir, "post_archive").where(F.col("created_at").isNotNull())
    # Copies of a post go first: a distinct count beside a sketch would build a sketch per post.
    posts = archive.select(F.date_trunc("hour", "created_at").alias("hour"), "id", "author_id").distinct()
    return posts.groupBy("hour").agg(
        F.count("*").alias("posts"),
        F.hll_sketch_estimate(F.hll_sketch_agg("author_id", lg_k)).alias("authors"))


# ---- reference SQL ------------------------------------------------------------------------
# Plain SQL statements of what some jobs compute (default rules), over views named after the
# tables; tests run them on an embedded SQL engine and compare with the Spark jobs.  A term
# is a whole token when no letter, digit or underscore touches it on either side, and an @
# or # sign counts only when no such character comes right before it.

_MATCHED_POSTS_CTE = """
WITH posts AS (
    SELECT DISTINCT ON (id) id, author_id, conversation_id,
           CAST(created_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS created_at, text, lower(text) AS low
    FROM post_archive
), flags AS (
    SELECT *,
        coalesce(regexp_matches(low, '(^|[^\\p{L}\\p{N}_])@marrowickrail($|[^\\p{L}\\p{N}_])'), false) AS r1,
        coalesce(regexp_matches(low, '(^|[^\\p{L}\\p{N}_])#marrowickrail($|[^\\p{L}\\p{N}_])'), false) AS r2,
        coalesce(regexp_matches(low, '(^|[^\\p{L}\\p{N}_])mrr($|[^\\p{L}\\p{N}_])')
                 AND regexp_matches(low, '(^|[^\\p{L}\\p{N}_])delay($|[^\\p{L}\\p{N}_])'), false) AS r3,
        coalesce(regexp_matches(low, '(^|[^\\p{L}\\p{N}_])marrowickrail($|[^\\p{L}\\p{N}_])')
                 AND regexp_matches(low, '(^|[^\\p{L}\\p{N}_])delay($|[^\\p{L}\\p{N}_])'), false) AS r4
    FROM posts
), matched AS (
    SELECT *, r1 OR r2 OR r3 OR r4 AS any_rule FROM flags
)
"""

MENTION_POSTS_SQL = _MATCHED_POSTS_CTE + "SELECT id, created_at, text FROM matched WHERE r1"

HASHTAG_POSTS_SQL = _MATCHED_POSTS_CTE + "SELECT id, created_at, text FROM matched WHERE r2"

KEYWORD_POSTS_SQL = _MATCHED_POSTS_CTE + "SELECT id, created_at, text FROM matched WHERE r3"

RULE_MATCHES_SQL = _MATCHED_POSTS_CTE + """
SELECT id, author_id, created_at,
       CAST(list_filter([CASE WHEN r1 THEN 1 END, CASE WHEN r2 THEN 2 END,
                         CASE WHEN r3 THEN 3 END, CASE WHEN r4 THEN 4 END], lambda x: x IS NOT NULL) AS INTEGER[])
           AS rules
FROM matched WHERE any_rule
"""

POST_TABLE_SQL = _MATCHED_POSTS_CTE + """
SELECT id AS tweet_id, created_at AS created_date, text AS tweet_text FROM matched WHERE any_rule
"""

TOP_POSTERS_PER_DAY_SQL = _MATCHED_POSTS_CTE + """
, daily AS (
    SELECT CAST(created_at AS DATE) AS day, author_id, count(*) AS posts
    FROM matched WHERE any_rule AND created_at IS NOT NULL
    GROUP BY CAST(created_at AS DATE), author_id
), ranked AS (
    SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY posts DESC, author_id) AS INTEGER) AS rank,
           author_id, posts
    FROM daily
)
SELECT * FROM ranked WHERE rank <= 10
"""

MATCHED_THREADS_SQL = _MATCHED_POSTS_CTE + """
SELECT conversation_id, count(*) AS posts, count(*) FILTER (WHERE any_rule) AS matching,
       count(DISTINCT author_id) AS authors, min(created_at) AS first_at, max(created_at) AS last_at
FROM matched
GROUP BY conversation_id
HAVING count(*) FILTER (WHERE any_rule) > 0
"""

RULE_VOLUME_SQL = _MATCHED_POSTS_CTE + """
, per_rule AS (
    SELECT 1 AS rule, id, author_id, created_at FROM matched WHERE r1
    UNION ALL SELECT 2, id, author_id, created_at FROM matched WHERE r2
    UNION ALL SELECT 3, id, author_id, created_at FROM matched WHERE r3
    UNION ALL SELECT 4, id, author_id, created_at FROM matched WHERE r4
)
SELECT CAST(rule AS INTEGER) AS rule, date_trunc('hour', created_at) AS hour,
       count(DISTINCT id) AS posts, count(DISTINCT author_id) AS authors
FROM per_rule WHERE created_at IS NOT NULL
GROUP BY rule, date_trunc('hour', created_at)
"""

WINDOWED_POST_VOLUME_SQL = _MATCHED_POSTS_CTE + """
, arrivals AS (
    SELECT m.*, CAST(p.received_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS received_at
    FROM matched m JOIN (SELECT DISTINCT ON (id) id, received_at FROM post_archive) p USING (id)
), timed AS (
    SELECT *, max(created_at) OVER (ORDER BY received_at
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time
    FROM arrivals
), hopped AS (
    SELECT *, make_timestamp((epoch_us(created_at) // 900000000) * 900000000
                             - unnest([0, 1, 2, 3]) * CAST(900000000 AS BIGINT)) AS window_start
    FROM timed WHERE any_rule AND created_at IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(DISTINCT id) AS posts
FROM hopped WHERE stream_time < window_start + INTERVAL 90 MINUTE
GROUP BY window_start
"""

POST_TOPIC_RECORDS_SQL = _MATCHED_POSTS_CTE + """
SELECT CAST(id AS VARCHAR) AS "key", id AS "TWEET_ID", created_at AS "CREATED_DATE", text AS "TWEET_TEXT"
FROM matched WHERE any_rule
"""

COMPLAINTS_AND_DELAY_SQL = _MATCHED_POSTS_CTE + """
, complaints AS (
    SELECT date_trunc('hour', created_at) AS hour, count(DISTINCT id) AS complaints
    FROM matched WHERE (r3 OR r4) AND created_at IS NOT NULL
    GROUP BY date_trunc('hour', created_at)
), records AS (
    SELECT DISTINCT ON (partition, "offset") "timestamp", value FROM delay_topic
), texts AS (
    SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS TIMESTAMP) AS event_time,
           CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value) END AS v
    FROM records
), delays AS (
    SELECT date_trunc('hour', event_time) AS hour, count(*) AS records,
           avg(CAST(json_extract(v, '$.delay') AS BIGINT)) AS mean_delay
    FROM texts
    WHERE coalesce(json_type(v) = 'OBJECT', false) AND json_type(v, '$.delay') IN ('BIGINT', 'UBIGINT')
    GROUP BY date_trunc('hour', event_time)
)
SELECT hour, coalesce(c.complaints, 0) AS complaints, coalesce(d.records, 0) AS records, d.mean_delay
FROM complaints c FULL OUTER JOIN delays d USING (hour)
"""
