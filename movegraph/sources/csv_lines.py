"""Uploaded CSV ping files: lines as read, typed pings and line outcomes.

The files have the header ``driverId,lat,long,time``. A line table holds one
row per line read: ``file, line, driverId, lat, long, time``, all text, empty
fields null. Lines read twice share ``(file, line)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import plain_decimal
from ..functions.timefmt import parse_ping_time

FIELDS = ("driverId", "lat", "long", "time")

# Outcomes of one line, in the order they are checked.
OUTCOMES = ("header", "empty_field", "bad_number", "bad_time", "out_of_range", "ok")


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read headered CSV ping files as text, in the line-table shape.

    Large files are read in splits by several tasks. A line's number (the header
    is line 1) is its place in the split plus the lines of the file's splits
    before it, which are counted first. Fields are parsed with Spark's CSV
    parser, all as text, empty as null.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("id"),
        F.regexp_replace("value", "\r$", "").alias("text"),
    )
    splits = lines.groupBy("file", "split").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("file").orderBy("split")) - F.col("n")
    splits = splits.select("file", "split", (F.col("first") - before - 1).alias("zero"))
    numbered = lines.join(splits, ["file", "split"]).withColumn("line", F.col("id") - F.col("zero"))
    parsed = F.from_csv(F.col("text"), ", ".join(f"{c} string" for c in FIELDS))
    out = numbered.where((F.col("line") > 1) & (F.col("text") != "")).select("file", "line", parsed.alias("f"))
    return out.select("file", "line", *[F.col(f"f.{c}").alias(c) for c in FIELDS])


def distinct_lines(lines: DataFrame) -> DataFrame:
    return lines.dropDuplicates(["file", "line"])


def trimmed(lines: DataFrame) -> DataFrame:
    """Fields with surrounding spaces removed; empty becomes null."""
    out = lines
    for f in FIELDS:
        t = F.trim(F.col(f))
        out = out.withColumn(f, F.when(t != "", t))
    return out


def is_header(df: DataFrame):
    return (
        (F.col("driverId") == "driverId")
        & (F.col("lat") == "lat")
        & (F.col("long") == "long")
        & (F.col("time") == "time")
    )


def typed_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct line: file, line, driver_id, lat, lon, ts, outcome.

    Fields that do not parse are null; a repeated header gives four nulls.
    Out-of-range values are kept; the outcome tells.
    """
    t = trimmed(distinct_lines(lines))
    header = F.coalesce(is_header(t), F.lit(False))
    lat = plain_decimal(F.col("lat"))
    lon = plain_decimal(F.col("long"))
    ts = parse_ping_time(F.col("time"))
    any_empty = F.col("driverId").isNull() | F.col("lat").isNull() | F.col("long").isNull() | F.col("time").isNull()
    outcome = (
        F.when(header, "header")
        .when(any_empty, "empty_field")
        .when(lat.isNull() | lon.isNull(), "bad_number")
        .when(ts.isNull(), "bad_time")
        .when((F.abs(lat) > 90.0) | (F.abs(lon) > 180.0), "out_of_range")
        .otherwise("ok")
    )
    return t.select(
        "file",
        "line",
        F.when(~header, F.col("driverId")).alias("driver_id"),
        F.when(~header, lat).alias("lat"),
        F.when(~header, lon).alias("lon"),
        F.when(~header, ts).alias("ts"),
        outcome.alias("outcome"),
    )
