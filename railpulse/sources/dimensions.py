"""Static schedule files: stops and trips.

Both files may repeat an id; the later row (larger file position) wins, so lookups never
multiply rows.  Names keep their exact text; a null name reads as ``''``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.functions.columns import blank_to_empty

STOP_COLUMNS = ["stop_id", "stop_code", "stop_name", "stop_desc", "stop_lat", "stop_lon",
                "zone_id", "plc_url", "location_type", "parent_station"]
TRIP_COLUMNS = ["route_id", "service_id", "trip_id", "trip_headsign", "direction_id",
                "block_id", "shape_id", "wheelchair_accessible", "bikes_allowed"]


class MissingColumnError(ValueError):
    """A schedule file lacks a column the jobs need."""


def require_columns(df: DataFrame, columns: list[str], what: str) -> None:
    """Fail the load when a required column is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{what} lacks required columns: {', '.join(missing)}")


def _file_order(df: DataFrame, name: str) -> DataFrame:
    """Number the rows in file order: by file path, then position inside the file.

    For one file the number is the file line (the header is line 1); further files continue
    the count in path order.  No task sees the whole file: each split of a file is read in
    order by one task, so a row's place inside its split is its id minus the split's first
    id.  Only one row per split (its row count) is brought together to work out where each
    split starts, and that table grows with the number of splits, not with the rows.
    """
    rows = df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_mono"))
    splits = rows.groupBy("_file", "_block").agg(F.count("*").alias("_rows"),
                                                 F.min("_mono").alias("_first"))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("_file", "_block", "_first",
                           F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    numbered = rows.join(starts, ["_file", "_block"])
    return numbered.withColumn(
        name, (F.col("_start") + F.col("_mono") - F.col("_first") + 2).cast("long")).drop(
        "_file", "_block", "_mono", "_first", "_start")


def read_stops_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a GTFS ``stops.txt`` by header name; adds ``line_no`` in file order."""
    raw = spark.read.option("header", True).option("escape", '"').csv(path)
    require_columns(raw, ["stop_id", "stop_name"], "stops file")
    ordered = _file_order(raw, "_order")
    cols = [F.col(c) if c in raw.columns else F.lit(None).cast("string").alias(c) for c in STOP_COLUMNS]
    return ordered.select(F.col("_order").alias("line_no"), *cols)


def read_trips_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a GTFS ``trips.txt`` by header name; adds ``row_pos`` in file order."""
    raw = spark.read.option("header", True).option("escape", '"').csv(path)
    require_columns(raw, ["trip_id", "trip_headsign"], "trips file")
    ordered = _file_order(raw, "_order")
    cols = [F.col(c) if c in raw.columns else F.lit(None).cast("string").alias(c) for c in TRIP_COLUMNS]
    return ordered.select(F.col("_order").alias("row_pos"), *cols)


def last_per_key(df: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """One row per ``key``: the values of the row with the greatest ``order``.

    Partial aggregation runs before the shuffle, so a key repeated many times moves one row per
    partition.
    """
    picked = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(order)).alias("_row")
    return df.groupBy(key).agg(picked).select(key, *[F.col(f"_row.{c}").alias(c) for c in columns])


def decimal_number(name: str) -> Column:
    """A text column as a number; null when it is blank or anything but a decimal number."""
    return F.when(F.col(name).rlike(r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"),
                  F.expr(f"try_cast({name} AS DOUBLE)"))


def current_stops(stops_file: DataFrame) -> DataFrame:
    """Stops dimension: one row per stop_id from its last line; coordinates as numbers."""
    require_columns(stops_file, ["line_no", "stop_id", "stop_name"], "stops file")
    last = last_per_key(stops_file, "stop_id", "line_no",
                        ["stop_name", "location_type", "parent_station", "stop_lat", "stop_lon"])
    return last.select(
        "stop_id",
        blank_to_empty(F.col("stop_name")).alias("stop_name"),
        blank_to_empty(F.col("location_type")).alias("location_type"),
        blank_to_empty(F.col("parent_station")).alias("parent_station"),
        decimal_number("stop_lat").alias("stop_lat"),
        decimal_number("stop_lon").alias("stop_lon"),
    )


def current_trips(trips_file: DataFrame) -> DataFrame:
    """Trips dimension: one row per trip_id from its last row; ``headsign`` exact, null as ''."""
    require_columns(trips_file, ["row_pos", "trip_id", "trip_headsign"], "trips file")
    last = last_per_key(trips_file, "trip_id", "row_pos",
                        ["route_id", "service_id", "direction_id", "trip_headsign"])
    return last.select(
        "trip_id", "route_id", "service_id", "direction_id",
        blank_to_empty(F.col("trip_headsign")).alias("headsign"),
    )


def stop_names(stops_file: DataFrame) -> DataFrame:
    """(stop_id, stop_name) lookup for the feed jobs."""
    return current_stops(stops_file).select("stop_id", "stop_name")


def trip_lines(trips_file: DataFrame) -> DataFrame:
    """(trip_id, headsign, route_id) lookup for the feed jobs; route null reads as ''."""
    return current_trips(trips_file).select(
        "trip_id", "headsign", blank_to_empty(F.col("route_id")).alias("route_id"))


def _name_problems(name: Column) -> Column:
    # (?U) makes \s match Unicode white space too.
    blank = name.isNull() | F.regexp_like(name, F.lit(r"(?U)^\s*$"))
    untrimmed = ~blank & F.regexp_like(name, F.lit(r"(?U)^\s|\s$"))
    return F.array_compact(F.array(
        F.when(blank, F.lit("blank_name")), F.when(untrimmed, F.lit("untrimmed_name"))))


def _file_checks(df: DataFrame, file: str, id_col: str, name_col: str, pos_col: str) -> DataFrame:
    # A repeated id is flagged on every row that has a later row with the same id.
    last_pos = df.groupBy(id_col).agg(F.max(pos_col).alias("_last"))
    flagged = df.join(last_pos, id_col).select(
        F.lit(file).alias("file"), F.col(pos_col).cast("long").alias("position"),
        F.col(id_col).alias("id"),
        F.array_union(
            F.array_compact(F.array(F.when(F.col(pos_col) < F.col("_last"), F.lit("repeated_id")))),
            _name_problems(F.col(name_col))).alias("problems"))
    return flagged.select("file", "position", F.explode("problems").alias("problem"), "id")


def schedule_file_checks(stops_file: DataFrame, trips_file: DataFrame) -> DataFrame:
    """Validate both schedule files: ``repeated_id``, ``blank_name``, ``untrimmed_name``.

    Fails with ``MissingColumnError`` when a required column is missing.
    """
    require_columns(stops_file, ["line_no", "stop_id", "stop_name"], "stops file")
    require_columns(trips_file, ["row_pos", "trip_id", "trip_headsign"], "trips file")
    return _file_checks(stops_file, "stops_file", "stop_id", "stop_name", "line_no").unionByName(
        _file_checks(trips_file, "trips_file", "trip_id", "trip_headsign", "row_pos"))
