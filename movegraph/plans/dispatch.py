"""Sending cars to requests: which free drivers are nearest at a departure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.geodesy import with_geodesic_metres
from ..operators.sequence import time_slice, with_previous
from ..session import stored
from ..sources.tables import read_pings, read_table, usable_position, valid_pings
from .driving import CELL
from .trips import requests_with_departure

REACH = 5 * 60  # seconds for which a ping tells where its driver is
SQUARES = (0.02, 0.2, None)  # degrees; requests search the squares around them, then the next size, at last everywhere
LEAST_RADIUS = 6_330_000.0  # metres; the Earth curves no tighter anywhere


def positions(pings: DataFrame) -> DataFrame:
    """Each valid ping with the time span in which it is its driver's position: ``from_us`` up to ``until_us``."""
    at = pings.select("driver_id", "seq", "lat", "lon", F.unix_micros("ts").alias("from_us"), time_slice(F.col("ts")).alias("minute"))
    at = at.withColumns({"back_us": -F.col("from_us"), "back_seq": -F.col("seq")})  # backwards, the ping before is the next
    spans = with_previous(at, ["driver_id"], ["back_us", "back_seq"], -F.col("minute"), F.col("from_us"), "next_us")
    until = F.least("next_us", F.col("from_us") + REACH * 1_000_000)
    return spans.select("driver_id", "seq", "lat", "lon", "from_us", until.alias("until_us")).where("until_us > from_us")


def without_busy(met: DataFrame, trips: DataFrame) -> DataFrame:
    """Drop drivers who are on a trip at ``departure``."""
    cell = lambda ts: time_slice(ts, CELL)
    driven = trips.where("ended_at > started_at").select(F.col("driver_id").alias("busy"), "started_at", "ended_at").distinct()
    driven = driven.withColumn("cell", F.explode(F.sequence(cell(F.col("started_at")), cell(F.col("ended_at")))))
    on_trip = (
        (F.col("driver_id") == F.col("busy"))
        & (cell(F.col("departure")) == F.col("cell"))
        & (F.col("departure") >= F.col("started_at"))
        & (F.col("departure") < F.col("ended_at"))
    )
    return met.join(driven, on_trip, "left_anti")


def _square(degrees: Column, size: float) -> Column:
    return F.floor((degrees + 180) / size)


def _clear_metres(size: float) -> Column:
    """No point outside the squares around a request is nearer than this."""
    beside = F.asin(F.cos(F.radians("origin_lat")) * F.sin(F.radians(F.lit(size))))
    return F.floor(0.99 * LEAST_RADIUS * F.least(beside, F.radians(F.lit(size))))


def nearest_free(requests: DataFrame, spans: DataFrame, trips: DataFrame, count: int = 3) -> DataFrame:
    """The ``count`` nearest drivers in reach and not busy for each of ``requests
    (request_id, departure, origin_lat, origin_lon)``, with ``rank`` and whole ``metres``.

    A request meets the drivers in the squares around it. It is answered if the
    last of its drivers is nearer than any beyond those squares can be; the
    others search larger squares, so few requests ever meet a whole city.
    """
    minute = 60_000_000
    last = F.floor((F.col("until_us") - 1) / minute)
    spans = stored(spans.withColumn("minute", F.explode(F.sequence(F.floor(F.col("from_us") / minute), last))), "positions")
    left = requests.withColumns({"us": F.unix_micros("departure"), "minute": time_slice(F.col("departure"))})
    left, answers = stored(left, "requests"), []
    nearest = Window.partitionBy("request_id").orderBy("metres", "driver_id")
    for size in SQUARES:
        asked, there, keys = left, spans, ["minute"]
        if size:
            around = round(360 / size)
            near = F.explode(F.array(*[F.struct(F.lit(r).alias("r"), F.lit(c).alias("c")) for r in (-1, 0, 1) for c in (-1, 0, 1)]))
            asked = asked.withColumn("by", near).withColumns(
                {"row": _square(F.col("origin_lat"), size) + F.col("by.r"), "col": F.pmod(_square(F.col("origin_lon"), size) + F.col("by.c"), F.lit(around))}
            )
            there = there.withColumns({"row": _square(F.col("lat"), size), "col": F.pmod(_square(F.col("lon"), size), F.lit(around))})
            keys += ["row", "col"]
        met = asked.join(there, keys).where((F.col("us") >= F.col("from_us")) & (F.col("us") < F.col("until_us")))
        free = with_geodesic_metres(without_busy(met, trips), "exact", "lat", "lon", "origin_lat", "origin_lon")
        ranked = free.withColumn("metres", F.floor("exact").cast("long")).withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count)
        clear = F.col("metres") < _clear_metres(size) if size else F.lit(True)
        found = stored(ranked.select("request_id", "rank", "driver_id", "seq", "metres", clear.alias("clear")), "nearest")
        if not size:
            answers.append(found)
            break
        done = found.where((F.col("rank") == count) & F.col("clear")).select("request_id")
        answers.append(found.join(done, "request_id", "left_semi"))
        left = stored(left.join(done, "request_id", "left_anti"), "requests")
    whole = answers[0]
    for more in answers[1:]:
        whole = whole.unionByName(more)
    return whole.drop("clear")


def nearest_free_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three nearest free drivers for each trip request at its departure."""
    requests = requests_with_departure(read_table(spark, data_dir, "trip_requests"))
    requests = requests.where(usable_position(F.col("origin_lat"), F.col("origin_lon")))
    return nearest_free(
        requests.select("request_id", "departure", "origin_lat", "origin_lon"),
        positions(valid_pings(read_pings(spark, data_dir))),
        read_table(spark, data_dir, "trips"),
    )
