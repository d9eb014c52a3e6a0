"""Snap coordinates to the nearest point of a regular grid.

The nearest point is the one at the least WGS-84 geodesic distance truncated
to whole metres, the lowest point number winning ties. There is no distance
limit: a ping thousands of kilometres away still gets its nearest point.

Comparing every ping with every grid point would cost ``rows * cols``
distances per ping. Two facts about a latitude/longitude grid avoid that:

* Along one grid row (a parallel), the distance from a fixed ping grows with
  the longitude difference. So in *every* row the nearest column is the same
  column ``c*``: the one closest in longitude to the ping.
* Along one grid column (a meridian), the distance first falls, then rises.

The answer therefore lies in column ``c*`` at the row of least distance, except
that truncation can tie a few neighbours, of which the lowest number wins. The
kernel evaluates a short window of rows in column ``c*`` around the foot of the
perpendicular from the ping, then a few columns to the left in the winning row,
and accepts the result only with a certificate: the windows reach past every
row and column that could tie. Four tiers are tried in turn:

N. three rows and one extra column, by a formula for short distances, where none
   of them is so close to a whole metre that its error could matter (most);
A. the same by geodesics: other pings inside or near the grid;
B. eleven rows and two extra columns: pings tens of kilometres away;
C. the whole column and the whole row: whatever the others left uncertified.

The kernel is vectorised NumPy inside an Arrow-batched pandas UDF, so Spark
ships column batches, not rows, and snapping stays a projection: no shuffle, no
driver round trip, and the work spreads over all partitions of the input.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..functions.geodesy import NEAR_ERROR, geodesic_metres, near_metres
from .grid import Grid

# Tiers of the window search: (rows on each side of the foot row, columns to
# the left of c*, distance). The last tier scans the whole grid column and row.
_TIERS = ((1, 1, near_metres), (1, 1, geodesic_metres), (5, 2, geodesic_metres))


def _clear(d):
    """Whether distances are known and not so close to a whole metre that ``NEAR_ERROR`` matters."""
    return np.abs(d - np.round(d)) > NEAR_ERROR


def _wrap_deg(x):
    return np.mod(x + 180.0, 360.0) - 180.0


def nearest_points(lat: np.ndarray, lon: np.ndarray, grid: Grid) -> tuple[np.ndarray, np.ndarray]:
    """Nearest grid point and truncated metres for arrays of coordinates.

    Returns ``(point_id, metres)`` as float arrays, NaN where the coordinate is
    null, not finite or out of range.
    """
    lat = np.asarray(lat, dtype=float)
    lon = np.asarray(lon, dtype=float)
    n = lat.shape[0]
    R, C = grid.rows, grid.cols
    out_pid = np.full(n, np.nan)
    out_m = np.full(n, np.nan)
    with np.errstate(invalid="ignore"):
        ok = np.isfinite(lat) & np.isfinite(lon) & (np.abs(lat) <= 90) & (np.abs(lon) <= 180)
    if not ok.any():
        return out_pid, out_m

    def lat_of(r):
        return grid.south + r * grid.lat_step

    def lon_of(c):
        return grid.west + c * grid.lon_step

    # Column nearest in longitude; on an exact half-way tie the lower one.
    if C == 1:
        cstar = np.zeros(n, dtype=np.int64)
    else:
        u = _wrap_deg(np.where(ok, lon, 0.0) - grid.west)
        fc = u / grid.lon_step
        inside = (fc >= 0) & (fc <= C - 1)
        to_first = np.abs(u)
        to_last = np.abs(_wrap_deg(np.where(ok, lon, 0.0) - grid.east))
        c_in = np.clip(np.ceil(fc - 0.5), 0, C - 1)
        c_out = np.where(to_first <= to_last, 0, C - 1)
        cstar = np.where(inside, c_in, c_out).astype(np.int64)

    # Row of the foot of the perpendicular from the ping to meridian c*, on
    # a sphere; it only centres the window, the certificate decides.
    if R == 1:
        r1 = np.zeros(n, dtype=np.int64)
    else:
        dl = np.radians(_wrap_deg(lon_of(cstar) - np.where(ok, lon, 0.0)))
        cos_l = np.cos(dl)
        phi = np.radians(np.where(ok, lat, 0.0))
        with np.errstate(divide="ignore", invalid="ignore"):
            foot = np.where(cos_l > 1e-9, np.degrees(np.arctan(np.tan(phi) / cos_l)), np.sign(lat) * 90.0)
        fr = (foot - grid.south) / grid.lat_step
        r1 = np.clip(np.round(np.nan_to_num(fr, nan=0.0)), 0, R - 1).astype(np.int64)

    # Beyond a quarter of the globe the foot is the farthest row, not the nearest.
    beyond = np.abs(_wrap_deg(lon_of(cstar) - np.where(ok, lon, 0.0))) >= 90
    pending = np.flatnonzero(ok)
    tiers = list(_TIERS) + [(R, C, geodesic_metres)]
    for half, width, distance in tiers:
        if pending.size == 0:
            break
        last, near = (half, width) == (R, C), distance is near_metres
        p_lat = lat[pending][:, None]
        p_lon = lon[pending][:, None]
        c0 = cstar[pending]
        k = R if last else min(2 * half + 1, R)
        a = np.zeros(pending.size, dtype=np.int64) if last else np.clip(r1[pending] - half, 0, R - k)
        rows = a[:, None] + np.arange(k)[None, :]
        d = distance(p_lat, p_lon, lat_of(rows), lon_of(c0)[:, None])
        clear = _clear(d).all(axis=1) if near else True
        d = np.where(np.isfinite(d), d, np.inf)
        fl = np.floor(d)
        fmin = fl.min(axis=1)
        dmin = d.min(axis=1)
        r_ans = a + np.argmax(fl == fmin[:, None], axis=1)
        cert = np.isfinite(fmin) & clear
        if not last:
            cert &= ~beyond[pending]
            cert &= (a == 0) | (fl[:, 0] > fmin)
            cert &= (a + k - 1 == R - 1) | (d[:, -1] > dmin + 2 * NEAR_ERROR * near)
        w = c0.max() if last else width
        if C > 1 and w > 0:
            cols = c0[:, None] - np.arange(1, w + 1)[None, :]
            valid = cols >= 0
            dc = distance(p_lat, p_lon, lat_of(r_ans)[:, None], lon_of(np.maximum(cols, 0)))
            if near:
                cert &= (~valid | _clear(dc)).all(axis=1)
            dc = np.where(valid & np.isfinite(dc), dc, np.inf)
            flc = np.floor(dc)
            tie = valid & (flc == fmin[:, None])
            # Ties form one run of columns ending at c*: take its far end.
            far_j = np.where(tie.any(axis=1), w - np.argmax(tie[:, ::-1], axis=1), 0)
            c_ans = c0 - far_j
            if not last:
                reach = c0 - w
                cert &= (reach <= 0) | (flc[:, -1] > fmin)
                cert &= ~(valid & ~np.isfinite(dc)).any(axis=1)
        else:
            c_ans = c0
        done = pending[cert]
        out_pid[done] = (r_ans[cert] * C + c_ans[cert]).astype(float)
        out_m[done] = fmin[cert]
        pending = pending[~cert]
    return out_pid, out_m


def _snap_udf(grid: Grid):
    @pandas_udf("point_id bigint, metres bigint")
    def snap(lat: pd.Series, lon: pd.Series) -> pd.DataFrame:
        pid, m = nearest_points(lat.to_numpy(dtype=float, na_value=np.nan), lon.to_numpy(dtype=float, na_value=np.nan), grid)
        return pd.DataFrame(
            {"point_id": pd.arrays.IntegerArray(np.nan_to_num(pid).astype(np.int64), np.isnan(pid)),
             "metres": pd.arrays.IntegerArray(np.nan_to_num(m).astype(np.int64), np.isnan(m))}
        )

    return snap


def snap_column(grid: Grid, lat: Column | str, lon: Column | str) -> Column:
    """A struct column ``<point_id bigint, metres bigint>`` with the nearest grid
    point of each coordinate; both fields null for unusable coordinates."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    return _snap_udf(grid)(lat.cast("double"), lon.cast("double"))


def snap_to_grid(
    df: DataFrame,
    grid: Grid,
    lat: str = "lat",
    lon: str = "lon",
    point_id: str = "point_id",
    metres: str = "metres",
) -> DataFrame:
    """Add the nearest grid point (``point_id``) and the truncated distance to
    it in metres (``metres``), both bigint."""
    tmp = f"__snap_{point_id}"
    out = df.withColumn(tmp, snap_column(grid, lat, lon))
    return out.withColumns({point_id: F.col(f"{tmp}.point_id"), metres: F.col(f"{tmp}.metres")}).drop(tmp)
