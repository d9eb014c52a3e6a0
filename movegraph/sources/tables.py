"""Reading the stored tables and the common validity rules for pings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table: ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def usable_position(lat: Column, lon: Column) -> Column:
    """Non-null, finite latitude in [-90, 90] and longitude in [-180, 180]."""
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lon)
        & (lat >= -90.0)
        & (lat <= 90.0)
        & (lon >= -180.0)
        & (lon <= 180.0)
    )


def valid_ping_condition(driver: str = "driver_id", ts: str = "ts", lat: str = "lat", lon: str = "lon") -> Column:
    return F.col(driver).isNotNull() & F.col(ts).isNotNull() & usable_position(F.col(lat), F.col(lon))


def valid_pings(pings: DataFrame) -> DataFrame:
    """Pings with a driver, a time and a usable position. Repeated pings stay."""
    return pings.where(valid_ping_condition())


def read_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed ping table: seq, driver_id, lat, lon, ts."""
    return read_table(spark, data_dir, "pings")
