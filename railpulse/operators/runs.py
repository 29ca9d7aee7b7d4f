"""What came before a row in a long ordered history, without one task ordering the whole history."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_latest_before(rows: DataFrame, history: list[str], order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the last non-null ``value`` among the earlier rows of the same ``history``.

    ``order`` starts with a timestamp, which may not be null.  Tasks order the rows of one day; a table
    with a row for each day of a history tells what the days before left behind.
    """
    dated = rows.withColumns({"_day": F.to_date(order[0]), "_value": value})
    before = Window.unboundedPreceding, -1
    in_day = Window.partitionBy(*history, "_day").orderBy(*order).rowsBetween(*before)
    by_day = Window.partitionBy(*history).orderBy("_day").rowsBetween(*before)
    days = dated.groupBy(*history, "_day").agg(
        F.max_by("_value", F.when(F.col("_value").isNotNull(), F.struct(*order))).alias("_left")).select(
        *history, "_day", F.last("_left", ignorenulls=True).over(by_day).alias("_carried"))
    same = reduce(and_, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in (*history, "_day")])
    seen = dated.withColumn("_seen", F.last("_value", ignorenulls=True).over(in_day))
    return seen.alias("a").join(days.alias("b"), same).select(
        *[F.col(f"a.{c}") for c in rows.columns], F.coalesce("_seen", "_carried").alias(name))
