"""Locate the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    The jobs report hours and dates in UTC, so the session time zone is set to UTC here.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
