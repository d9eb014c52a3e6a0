"""Snapping equals a brute-force scan of every grid point."""

import os

import numpy as np
import pandas as pd
import pytest

from movegraph.functions.geodesy import NEAR_ERROR, geodesic_metres, near_metres
from movegraph.operators.grid import CITY_GRID, Grid
from movegraph.operators.snap import nearest_points, snap_to_grid


def brute(lat, lon, grid):
    r = np.arange(grid.rows)
    c = np.arange(grid.cols)
    la = np.repeat(grid.south + r * grid.lat_step, grid.cols)
    lo = np.tile(grid.west + c * grid.lon_step, grid.rows)
    out = []
    for a, b in zip(lat, lon):
        d = geodesic_metres(np.full(la.shape, a), np.full(lo.shape, b), la, lo)
        fl = np.floor(np.where(np.isfinite(d), d, np.inf))
        m = fl.min()
        out.append((int(np.argmax(fl == m)), int(m)))
    return out


# Coordinates chosen to stress the window search: grid corners and edges,
# exact half-way points, pings tens of km off each side, the far side of the
# globe, the poles, (0, 0) and swapped latitude and longitude.
G = CITY_GRID
ODD = [
    (G.south, G.west),
    (G.north, G.east),
    (G.south + 0.5 * G.lat_step, G.west + 0.5 * G.lon_step),
    (G.south + 50.5 * G.lat_step, G.west + 20.5 * G.lon_step),
    (35.70, 51.90),
    (35.60, 51.30),
    (35.90, 51.30),
    (35.72, 50.90),
    (35.40, 51.80),
    (0.0, 0.0),
    (51.341163, 35.706372),
    (89.9, 51.3),
    (-89.9, -128.6),
    (35.7, -179.9),
    (35.668782, 51.425666),
    (35.671891, 51.458438),
]


def test_odd_coordinates_match_brute_force():
    lat, lon = np.array(ODD).T
    pid, m = nearest_points(lat, lon, G)
    for (p, mm), got_p, got_m in zip(brute(lat, lon, G), pid, m):
        assert (int(got_p), int(got_m)) == (p, mm)


def test_upside_down_and_single_step_grids():
    grids = [
        Grid(35.77, 35.74, 51.3, 51.35, 20, 20, "upside"),
        Grid(35.712, 35.713, 51.25, 51.48, 1, 30, "one_row"),
        Grid(35.689, 35.696, 51.305, 51.33, 8, 1, "one_col"),
    ]
    rng = np.random.default_rng(3)
    lat = np.concatenate([rng.uniform(35.5, 35.9, 40), [0.0, 51.3]])
    lon = np.concatenate([rng.uniform(51.0, 51.7, 40), [0.0, 35.7]])
    for g in grids:
        pid, m = nearest_points(lat, lon, g)
        for (p, mm), got_p, got_m in zip(brute(lat, lon, g), pid, m):
            assert (int(got_p), int(got_m)) == (p, mm), g.name


def test_unusable_coordinates_give_nothing():
    pid, m = nearest_points(np.array([np.nan, 91.0, 35.7, np.inf]), np.array([51.3, 51.3, 181.0, 51.3]), G)
    assert np.isnan(pid).all() and np.isnan(m).all()


def test_spark_snap_matches_kernel_and_brute_force(spark, tiny):
    p = spark.read.parquet(os.path.join(tiny, "pings.parquet")).where("lat is not null and lon is not null")
    got = snap_to_grid(p.select("seq", "lat", "lon"), G).toPandas()
    got = got[np.isfinite(got.lat) & np.isfinite(got.lon) & (got.lat.abs() <= 90) & (got.lon.abs() <= 180)]
    off = (got.lat < G.south) | (got.lat > G.north) | (got.lon < G.west) | (got.lon > G.east)
    sample = pd.concat([got[off], got[~off].sample(min(300, int((~off).sum())), random_state=0)])
    want = brute(sample.lat.to_numpy(), sample.lon.to_numpy(), G)
    assert [tuple(map(int, x)) for x in sample[["point_id", "metres"]].to_numpy()] == want


@pytest.mark.parametrize(
    "a,b,metres",
    [
        ((G.south, G.west), (G.south + G.lat_step, G.west), 80.914),
        ((G.south, G.west), (G.south, G.west + G.lon_step), 211.529),
        ((G.south, G.west), (G.north, G.west), 8010.580),
        ((G.south, G.west), (G.south, G.east), 20941.337),
    ],
)
def test_grid_step_distances(a, b, metres):
    assert abs(geodesic_metres(a[0], a[1], b[0], b[1]) - metres) < 5e-4


def test_published_geodesic_line():
    # Flinders Peak to Buninyong, the published test line of Vincenty's method.
    def dms(d, m, s):
        return d + m / 60 + s / 3600

    d = geodesic_metres(-dms(37, 57, 3.72030), dms(144, 25, 29.52440), -dms(37, 39, 10.15610), dms(143, 55, 35.38390))
    assert abs(d - 54972.271) < 1e-3


def test_nearly_opposite_points():
    # Published distances between points on and near the equator.
    assert abs(geodesic_metres(0, 0, 0.5, 179.5) - 19936288.579) < 1e-3
    assert abs(geodesic_metres(0, 0, 0.5, 179.7) - 19944127.421) < 1e-3


def test_pings_on_the_other_side_of_the_globe_snap():
    lat = np.array([-35.72, -35.7, -36.1, -35.0, 10.0])
    lon = np.array([-128.6, -128.7, -128.2, -129.3, -100.0])
    point, metres = nearest_points(lat, lon, CITY_GRID)
    assert list(zip(point, metres)) == brute(lat, lon, CITY_GRID)


def test_short_distances_are_exact_enough_to_truncate():
    rng = np.random.default_rng(5)
    lat, lon = rng.uniform(-69, 69, 20_000), rng.uniform(-179, 179, 20_000)
    lat2, lon2 = lat + rng.uniform(-0.02, 0.02, 20_000), lon + rng.uniform(-0.02, 0.02, 20_000)
    short, exact = near_metres(lat, lon, lat2, lon2), geodesic_metres(lat, lon, lat2, lon2)
    known = np.isfinite(short)
    assert known.sum() > 5_000 and not known[exact > 2_001].any()
    assert np.abs(short - exact)[known].max() < NEAR_ERROR / 2
