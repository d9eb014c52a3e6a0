"""The snapped pings as a stored table, which reports read instead of snapping again.

The table lies in buckets of driver, hour of the week and minute. That is how
the ordered scan of trajectories deals its rows, so reports that read the table
neither snap nor shuffle pings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.grid import point_label
from ..operators.sequence import time_slice
from ..operators.trajectory import BUCKET, MINUTE, snapped_pings as snap_pings
from ..session import new_run_dir, path_exists
from ..sources.tables import read_pings


def _setting(data_dir: str) -> str:
    return f"movegraph.snapped_pings.{data_dir.rstrip('/')}"


def store_snapped_pings(spark: SparkSession, data_dir: str, path: str | None = None, buckets: int | None = None) -> DataFrame:
    """Snap the valid pings of ``data_dir`` once and store them as a table.

    It lies at ``path``, by default in a new folder of the shared scratch
    folder, in ``buckets`` files (by default as many as shuffles have
    partitions). Reports of this session that ask for the pings of ``data_dir``
    read it from now on; store it again when the pings have changed.
    """
    path = path or new_run_dir(spark, "snapped-pings")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = ["driver_id", BUCKET, MINUTE]
    name = "snapped_pings_" + path.rstrip("/").rsplit("-", 1)[-1].rsplit("/", 1)[-1]
    snapped = snap_pings(read_pings(spark, data_dir)).withColumn(MINUTE, time_slice(F.col("ts")))
    # Dealt as the buckets are, so that each bucket is one file.
    dealt = snapped.repartition(buckets, *keys)
    dealt.write.mode("overwrite").bucketBy(buckets, *keys).sortBy(*keys, "ts", "seq").option("path", path).saveAsTable(name)
    spark.conf.set(_setting(data_dir), f"{name} {path}")
    return spark.table(name)


def stored_snapped_pings(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """The stored table for ``data_dir``, or None where this session has none."""
    known = spark.conf.get(_setting(data_dir), None)
    if not known or not path_exists(spark, known.split(" ", 1)[1]):
        return None
    return spark.table(known.split(" ", 1)[0])


def snapped_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid ping with its bucket, grid point and snap distance, stored for the other reports."""
    return store_snapped_pings(spark, data_dir).select(
        "seq",
        "driver_id",
        "lat",
        "lon",
        "ts",
        BUCKET,
        F.col("point_id").cast("int").alias("point_id"),
        point_label(F.col("point_id")).alias("point"),
        "metres",
    )
