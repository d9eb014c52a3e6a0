"""Tracks of single phones in the pings of devices that several phones share.

Two pings are linked if each is the first that the other can reach at a
possible speed, one looking ahead and one looking back. Chains of links are
tracks. Links are found in parts of a driver's time that overlap by the longest
wait, and pieces of tracks are joined across parts afterwards, so a busy device
is spread over as many tasks as its time has parts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geodesy import geodesic_metres
from ..session import stored
from .sequence import time_slice

WAIT = 60  # seconds between linked pings at most
SPEED = 50  # metres per second at most
PART = 3600  # seconds of a driver's time in one part
PART_PINGS = 50_000  # in an hour of a driver; beyond, parts are shorter


def first_reachable(us: np.ndarray, lat: np.ndarray, lon: np.ndarray, seq: np.ndarray) -> np.ndarray:
    """For each ping, ordered by time ``us``, the first later one it can reach (-1: none).

    Among pings of one time the nearest in whole metres counts, then the least
    ``seq``. Every pass looks one ping farther, for those still searching.
    """
    best, least = np.full(len(us), -1), np.zeros(len(us))
    searching, step = np.arange(len(us)), 1
    while len(searching := searching[: np.searchsorted(searching, len(us) - step)]):
        other, held = searching + step, best[searching]
        going = (us[other] - us[searching] <= WAIT * 1_000_000) & ((held < 0) | (us[other] == us[held]))
        searching, other, held = searching[going], other[going], held[going]
        gap = us[other] - us[searching]
        metres = np.floor(geodesic_metres(lat[searching], lon[searching], lat[other], lon[other]))
        nearer = (held < 0) | (metres < least[searching]) | ((metres == least[searching]) & (seq[other] < seq[held]))
        taken = (gap > 0) & (metres * 1_000_000 <= SPEED * gap) & nearer
        best[searching[taken]], least[searching[taken]] = other[taken], metres[taken]
        step += 1
    return best


def linked_before(us: np.ndarray, lat: np.ndarray, lon: np.ndarray, seq: np.ndarray) -> np.ndarray:
    """The earlier ping that each ping is linked with (-1: none)."""
    after = first_reachable(us, lat, lon, seq)
    back = first_reachable(-us[::-1], lat[::-1], lon[::-1], seq[::-1])[::-1]
    before = np.where(back >= 0, len(us) - 1 - back, -1)
    return np.where((before >= 0) & (after[before] == np.arange(len(us))), before, -1)


def _pieces(part: pd.DataFrame) -> pd.DataFrame:
    """The pieces of tracks within one part; ``before`` is the ping of another part that leads to a piece."""
    part = part.sort_values(["us", "seq"])
    seq, own = part["seq"].to_numpy(), part["own"].to_numpy()
    before = linked_before(part["us"].to_numpy(), part["lat"].to_numpy(), part["lon"].to_numpy(), seq)
    inside = (before >= 0) & own[before]
    head = np.where(inside, before, np.arange(len(seq)))
    position = inside.astype(np.int64)
    while (head[head] != head).any():
        position, head = position + position[head], head[head]
    outside = pd.Series(seq[before], dtype="Int64").mask((before < 0) | inside)
    out = pd.DataFrame({"seq": seq, "driver_id": part["driver_id"].to_numpy(), "piece": seq[head], "place": position + 1, "before": outside})
    return out[own]


def phone_tracks(pings: DataFrame) -> DataFrame:
    """``seq, driver_id, track, position`` for each of the valid ``pings (seq, driver_id, lat, lon, ts)``.

    ``track`` is the ``seq`` of the track's first ping, ``position`` counts from
    1. Of pings that repeat driver, time and place only the first to arrive counts.
    """
    distinct = pings.groupBy("driver_id", "ts", "lat", "lon").agg(F.min("seq").alias("seq"))
    hours = pings.groupBy("driver_id", time_slice(F.col("ts"), 3600)).count().groupBy("driver_id").agg(F.max("count").alias("most"))
    dense = F.ceil(F.col("most") / PART_PINGS)
    length = F.when(dense <= 1, PART).when(dense <= 10, PART // 10).otherwise(WAIT).cast("long") * 1_000_000
    timed = distinct.join(hours.select("driver_id", length.alias("length")), "driver_id").withColumn("us", F.unix_micros("ts"))
    part_of = lambda seconds: F.floor((F.col("us") + seconds * 1_000_000) / F.col("length"))
    parts = timed.withColumn("part", F.explode(F.array_distinct(F.array(part_of(-WAIT), part_of(0), part_of(WAIT)))))
    parts = parts.select("driver_id", "part", "seq", "us", "lat", "lon", (F.col("part") == part_of(0)).alias("own"))
    found = parts.groupBy("driver_id", "part").applyInPandas(_pieces, "seq long, driver_id string, piece long, place long, before long")
    found = stored(found, "track-pieces")

    pieces = found.groupBy("piece").agg(F.count(F.lit(1)).alias("size"), F.max_by("seq", "place").alias("tail"), F.max("before").alias("up"))
    pieces = stored(pieces.select("piece", "size", "tail", "up", F.col("piece").alias("track"), F.lit(0).cast("long").alias("prior")), "tracks")
    while not pieces.filter("up is not null").isEmpty():  # each round looks twice as far back
        earlier = pieces.select(
            F.col("tail").alias("up"), F.col("track").alias("first"), (F.col("size") + F.col("prior")).alias("more"), F.col("up").alias("next")
        )
        pieces = stored(
            pieces.join(earlier, "up", "left").select(
                "piece", "size", "tail", F.col("next").alias("up"), F.coalesce("first", "track").alias("track"),
                (F.col("prior") + F.coalesce("more", F.lit(0))).alias("prior"),
            ),
            "tracks",
        )
    return found.join(pieces.select("piece", "track", "prior"), "piece").select(
        "seq", "driver_id", "track", (F.col("prior") + F.col("place")).alias("position")
    )
