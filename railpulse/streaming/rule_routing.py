"""Incoming posts sent to the subscribers whose rules they match, as a stream.

Rules are a table that changes while the stream runs: every micro-batch reads it anew, so added and
deleted rules take effect without a restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from railpulse.operators.rule_index import index_rules, route_posts
from railpulse.streaming.batch_folders import read_batches, write_batch

ROUTED = "id bigint, rule_id bigint, received_at timestamp, batch_id bigint"
EVERY_MINUTE = {"processingTime": "60 seconds"}


def start_rule_routing(posts: DataFrame, read_rules: Callable[[], DataFrame], table: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Add every match of a stream of posts to the folder ``table``.  ``read_rules`` gives the rules as
    they stand.  A repeated batch replaces what it wrote."""
    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(route_posts(batch, index_rules(read_rules())), table, batch_id)

    return posts.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint) \
        .trigger(**(trigger or EVERY_MINUTE)).start()


def routed_posts(spark: SparkSession, table: str) -> DataFrame:
    """Every post and rule that matched, once, also when a post was delivered again."""
    return read_batches(spark, table, ROUTED).drop("batch_id").dropDuplicates(["id", "rule_id"])
