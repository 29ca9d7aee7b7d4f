"""Keeping intermediate tables, and bringing this package to the executors."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import railpulse
from railpulse.config import shared_dir

_shared_with: set[str] = set()


def share_code(spark: SparkSession) -> None:
    """Let Python workers import this package, once for each Spark application."""
    application = spark.sparkContext.applicationId
    if application in _shared_with:
        return
    folder = Path(tempfile.mkdtemp(prefix="packages-"))  # Spark's file server hands it on from here
    with zipfile.ZipFile(folder / "document_operators.zip", "w") as archive:
        for package in (Path(__file__).parent, Path(railpulse.__file__).parent):
            for path in sorted(package.rglob("*.py")):
                archive.write(path, path.relative_to(package.parent))
    spark.sparkContext.addPyFile(str(folder / "document_operators.zip"))
    _shared_with.add(application)


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """Write ``table`` to a fresh folder under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that every executor can reach, so a lost executor costs no
    earlier work, and random or costly steps run once.
    """
    spark = table.sparkSession
    path = shared_dir(spark, purpose)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
