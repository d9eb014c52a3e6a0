"""Ellipsoidal (WGS-84) distances, vectorised over Arrow batches.

Distances follow Vincenty's inverse solution, iterated until every pair has
settled. The iteration fails for points nearly opposite each other on the
globe; for those the starting azimuth is found by bisection, as the longitude
that a geodesic reaches grows with it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# WGS-84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A

NEAR_METRES = 2_000.0
NEAR_ERROR = 1e-4


def _divide(a, b):
    """a / b, 0 where b is 0."""
    a, b = np.broadcast_arrays(a, b)
    return np.divide(a, b, out=np.zeros(a.shape), where=b != 0)


def reduced_latitude(lat_deg):
    """(sin U, cos U) of the reduced latitude, without computing U itself."""
    lat = np.radians(np.asarray(lat_deg, dtype=float))
    tan_u = (1 - WGS84_F) * np.sin(lat) / np.cos(lat)
    cos_u = 1 / np.sqrt(1 + tan_u * tan_u)
    return tan_u * cos_u, cos_u


def _longitude_excess(sigma, sin_s, cos_s, sin_a, cos2_a, cos_2sm):
    """How much longer the arc is in longitude on the sphere than on the ellipsoid."""
    c = WGS84_F / 16 * cos2_a * (4 + WGS84_F * (4 - 3 * cos2_a))
    return (1 - c) * WGS84_F * sin_a * (sigma + c * sin_s * (cos_2sm + c * cos_s * (-1 + 2 * cos_2sm * cos_2sm)))


def _metres(sigma, sin_s, cos_s, cos2_a, cos_2sm):
    """Length of an arc ``sigma`` of the auxiliary sphere."""
    u2 = cos2_a * (WGS84_A * WGS84_A - WGS84_B * WGS84_B) / (WGS84_B * WGS84_B)
    big_a = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    big_b = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    cubic = big_b / 6 * cos_2sm * (-3 + 4 * sin_s * sin_s) * (-3 + 4 * cos_2sm * cos_2sm)
    d_sigma = big_b * sin_s * (cos_2sm + big_b / 4 * (cos_s * (-1 + 2 * cos_2sm * cos_2sm) - cubic))
    return WGS84_B * big_a * (sigma - d_sigma)


def _arc(lam, su1, cu1, su2, cu2):
    """The arc between two points whose longitudes differ by ``lam`` on the auxiliary sphere."""
    sl, cl = np.sin(lam), np.cos(lam)
    sin_s = np.hypot(cu2 * sl, cu1 * su2 - su1 * cu2 * cl)
    cos_s = su1 * su2 + cu1 * cu2 * cl
    sin_a = _divide(cu1 * cu2 * sl, sin_s)
    cos2_a = 1 - sin_a * sin_a
    # On the equator cos^2(alpha) is 0 and the last term is defined as 0.
    return np.arctan2(sin_s, cos_s), sin_s, cos_s, sin_a, cos2_a, cos_s - _divide(2 * su1 * su2, cos2_a)


def _opposite_metres(su1, cu1, su2, cu2, L, halvings: int = 60):
    """Distance of nearly opposite points, by bisection of the azimuth at the first."""
    swap = np.abs(su1) < np.abs(su2)
    su1, su2 = np.where(swap, su2, su1), np.where(swap, su1, su2)
    cu1, cu2 = np.where(swap, cu2, cu1), np.where(swap, cu1, cu2)
    # Mirrored so that the first point is the one farther from the equator, to its south.
    su1, su2, L = np.minimum(-np.abs(su1), -1e-150), np.where(su1 > 0, -su2, su2), np.abs(L)
    low, high = np.zeros(L.shape), np.full(L.shape, np.pi)
    for _ in range(halvings):
        azimuth = (low + high) / 2
        sin_a, north1 = np.sin(azimuth) * cu1, np.cos(azimuth) * cu1
        north2 = np.sqrt(np.maximum(north1 * north1 + cu2 * cu2 - cu1 * cu1, 0))
        s1, s2 = np.arctan2(su1, north1), np.arctan2(su2, north2)
        sigma, cos2_a, cos_2sm = s2 - s1, 1 - sin_a * sin_a, np.cos(s1 + s2)
        lam = np.arctan2(sin_a * su2, north2) - np.arctan2(sin_a * su1, north1)
        short = lam - _longitude_excess(sigma, np.sin(sigma), np.cos(sigma), sin_a, cos2_a, cos_2sm) < L
        low, high = np.where(short, azimuth, low), np.where(short, high, azimuth)
    return _metres(sigma, np.sin(sigma), np.cos(sigma), cos2_a, cos_2sm)


def geodesic_metres(lat1, lon1, lat2, lon2, max_steps: int = 60, tol: float = 1e-12):
    """Distance in metres between coordinates in degrees (broadcasting); NaN where one is not finite."""
    with np.errstate(invalid="ignore"):
        su1, cu1 = reduced_latitude(lat1)
        su2, cu2 = reduced_latitude(lat2)
        d = np.radians(np.asarray(lon2, dtype=float) - np.asarray(lon1, dtype=float))
        parts = np.broadcast_arrays(su1, cu1, su2, cu2, np.arctan2(np.sin(d), np.cos(d)))
        *points, L = parts
        known = np.isfinite(sum(parts))
        lam = L
        for _ in range(max_steps):
            sigma, sin_s, cos_s, sin_a, cos2_a, cos_2sm = _arc(lam, *points)
            following = L + _longitude_excess(sigma, sin_s, cos_s, sin_a, cos2_a, cos_2sm)
            settled = np.abs(following - lam) < tol
            lam = following
            if (settled | ~known).all():
                break
        sigma, sin_s, cos_s, _, cos2_a, cos_2sm = _arc(lam, *points)
        metres = np.where(known, _metres(sigma, sin_s, cos_s, cos2_a, cos_2sm), np.nan)
    opposite = known & (~settled | (np.abs(lam) > np.pi))
    if opposite.any():
        metres[opposite] = _opposite_metres(*(p[opposite] for p in parts))
    return metres


def near_metres(lat1, lon1, lat2, lon2):
    """Distance in metres between points no more than ``NEAR_METRES`` apart, by the
    curvature at the latitude between them; NaN for points farther apart or near a pole.

    It differs from :func:`geodesic_metres` by less than ``NEAR_ERROR``.
    """
    with np.errstate(invalid="ignore"):
        middle = np.radians((lat1 + lat2) / 2)
        sine = np.sin(middle)
        w = 1 - WGS84_F * (2 - WGS84_F) * sine * sine
        normal = WGS84_A / np.sqrt(w)
        north = np.radians(lat2 - lat1) * normal * (1 - WGS84_F) ** 2 / w
        east = np.radians(lon2 - lon1) * normal * np.cos(middle)
        metres = np.sqrt(north * north + east * east)
        return np.where((metres <= NEAR_METRES) & (np.abs(lat1) < 70), metres, np.nan)


def with_geodesic_metres(df: DataFrame, out: str, lat1: str, lon1: str, lat2: str, lon2: str) -> DataFrame:
    """Add column ``out``: the distance in metres between two coordinates of
    the same row, null where one is null or not finite."""

    @F.pandas_udf("double")
    def metres(a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series) -> pd.Series:
        found = geodesic_metres(*(x.to_numpy(dtype=float, na_value=np.nan) for x in (a, b, c, d)))
        return pd.Series(found, dtype="Float64").mask(np.isnan(found))

    # So marked, Spark does not compute the distance again for a filter on it.
    return df.withColumn(out, metres.asNondeterministic()(*[F.col(c).cast("double") for c in (lat1, lon1, lat2, lon2)]))
