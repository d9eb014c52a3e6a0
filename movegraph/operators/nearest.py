"""The nearest of any set of points, however irregular, for every coordinate.

As on grids, the nearest point is the one at the least geodesic distance
truncated to whole metres, the first of the points winning ties.

Coordinates are compared as places in space, where the straight line between
two of them bounds the distance along the ground from both sides. A batch is
halved again and again; for each half only those points are kept that can be
nearest to one of its coordinates, by the triangle inequality. What is left,
mostly a point or two, is measured along the ellipsoid.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geodesy import WGS84_A, WGS84_F, geodesic_metres

# The least and greatest radius of curvature of the ellipsoid, with some slack.
SHARPEST, FLATTEST = 6_335_000.0, 6_400_000.0
FEW, FEW_POINTS = 64, 16  # coordinates or points that are compared one by one
POINTS_TOGETHER = 1_000_000  # points that one search holds in memory


def in_space(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Metres from the centre of the earth along three axes."""
    lat, lon = np.radians(lat), np.radians(lon)
    e2 = WGS84_F * (2 - WGS84_F)
    n = WGS84_A / np.sqrt(1 - e2 * np.sin(lat) ** 2)
    return np.stack([n * np.cos(lat) * np.cos(lon), n * np.cos(lat) * np.sin(lon), n * (1 - e2) * np.sin(lat)], axis=1)


def may_tie(line: np.ndarray) -> np.ndarray:
    """How long the straight line to a point may be that is as near, in whole metres, as one at the end of ``line``."""
    ground = 2 * SHARPEST * np.arcsin(np.minimum(line / (2 * SHARPEST), 1)) + 1.01
    return 2 * FLATTEST * np.sin(np.minimum(ground / (2 * FLATTEST), np.pi / 2))


def lines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(sum((a[:, None, i] - b[None, :, i]) ** 2 for i in range(3)))


def nearest_of(lat: np.ndarray, lon: np.ndarray, point_lat: np.ndarray, point_lon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest point and whole metres to it; -1 where a coordinate is unusable."""
    found, metres = np.full(len(lat), -1), np.full(len(lat), -1)
    with np.errstate(invalid="ignore"):
        usable = np.flatnonzero((np.abs(lat) <= 90) & (np.abs(lon) <= 180))
    if not len(usable) or not len(point_lat):
        return found, metres
    places, points = in_space(lat, lon), in_space(point_lat, point_lon)
    pairs = []
    todo = [(usable, np.arange(len(points)))]
    while todo:
        mine, near = todo.pop()
        if len(mine) <= FEW or len(near) <= FEW_POINTS:
            between = lines(places[mine], points[near])
            a, b = np.nonzero(between <= may_tie(between.min(axis=1))[:, None])
            pairs.append((mine[a], near[b]))
            continue
        low, high = places[mine].min(axis=0), places[mine].max(axis=0)
        axis = np.argmax(high - low)
        order = mine[np.argpartition(places[mine, axis], len(mine) // 2)]
        for half in (order[: len(mine) // 2], order[len(mine) // 2 :]):
            centre = places[half].mean(axis=0, keepdims=True)
            radius = lines(centre, places[half]).max()
            away = lines(centre, points[near])[0]
            todo.append((half, near[away <= radius + may_tie(away.min() + radius)]))
    mine, near = (np.concatenate(side) for side in zip(*pairs))
    exact = np.floor(geodesic_metres(lat[mine], lon[mine], point_lat[near], point_lon[near])).astype(int)
    order = np.lexsort((near, exact, mine))
    first = order[np.unique(mine[order], return_index=True)[1]]
    found[mine[first]], metres[mine[first]] = near[first], exact[first]
    return found, metres


def snap_to_points(df: DataFrame, points: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Add ``point_id`` and ``metres`` of the nearest of ``points`` (``point_id, lat, lon``).

    Ties go to the smaller id. Both are null for unusable coordinates. The
    points are held by every task; tables of over a million are searched a
    million at a time, and the best of all searches counts.
    """
    known = points.select("point_id", "lat", "lon").toPandas().sort_values("point_id")

    def search(part: pd.DataFrame):
        ids, point_lat, point_lon = (part[c].to_numpy() for c in ("point_id", "lat", "lon"))

        @F.pandas_udf("metres bigint, point_id bigint")
        def snap(a: pd.Series, b: pd.Series) -> pd.DataFrame:
            found, metres = nearest_of(*(x.to_numpy(dtype=float, na_value=np.nan) for x in (a, b)), point_lat, point_lon)
            missing = found < 0
            columns = {"metres": metres, "point_id": ids[found] if len(ids) else found}
            return pd.DataFrame({c: pd.arrays.IntegerArray(v.astype(np.int64), missing) for c, v in columns.items()})

        return snap(F.col(lat).cast("double"), F.col(lon).cast("double"))

    best = [search(known[i : i + POINTS_TOGETHER]) for i in range(0, max(1, len(known)), POINTS_TOGETHER)]
    out = df.withColumn("__nearest", F.least(*best) if len(best) > 1 else best[0])
    return out.withColumns({c: F.col(f"__nearest.{c}") for c in ("point_id", "metres")}).drop("__nearest")
