"""Snapping to irregular points against a scan of all of them, and points by traffic."""

import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest

import movegraph.operators.nearest as nearest
from movegraph.functions.geodesy import geodesic_metres
from movegraph.operators.grid import CITY_GRID as G
from movegraph.operators.nearest import nearest_of, snap_to_points
from movegraph.plans.adaptive import adaptive_points, dense_points


def full_scan(lat, lon, point_lat, point_lon):
    metres = np.floor(geodesic_metres(lat[:, None], lon[:, None], point_lat[None], point_lon[None]))
    return metres.argmin(axis=1), metres.min(axis=1)


@pytest.mark.parametrize("spread", [0.001, 0.3, 20.0])
def test_equals_a_full_scan_of_random_points(spread):
    rng = np.random.default_rng(int(spread * 10))
    point_lat, point_lon = 35 + rng.normal(size=700) * spread, 51 + rng.normal(size=700) * spread
    point_lat[600:], point_lon[600:] = point_lat[:100], point_lon[:100]  # ties
    lat, lon = 35 + rng.normal(size=1_500) * spread * 1.5, 51 + rng.normal(size=1_500) * spread * 1.5
    lat[:3], lon[:3], lat[3:5], lon[3:5] = [-35, 89.9, 0], [-129, 10, 179.9], point_lat[:2], point_lon[:2]
    lat, point_lat = np.clip(lat, -90, 90), np.clip(point_lat, -90, 90)
    for found, want in zip(nearest_of(lat, lon, point_lat, point_lon), full_scan(lat, lon, point_lat, point_lon)):
        assert (found == want).all()


def test_unusable_coordinates_and_many_points(spark, monkeypatch):
    # Made-up coordinates; ids are not in order, and two points are the same.
    rows = [(0, 35.7, 51.3), (1, None, 51.3), (2, float("nan"), 51.3), (3, 95.0, 0.0), (4, 35.8, 51.4)]
    df = spark.createDataFrame(rows, "i int, lat double, lon double")
    points = spark.createDataFrame([(9, 35.7, 51.3), (4, 35.7, 51.3), (7, 35.81, 51.4)], "point_id long, lat double, lon double")
    for together in (1_000_000, 1):
        monkeypatch.setattr(nearest, "POINTS_TOGETHER", together)
        found = {r.i: (r.point_id, r.metres) for r in snap_to_points(df, points).collect()}
        assert found == {0: (4, 0), 1: (None, None), 2: (None, None), 3: (None, None), 4: (7, 1109)}
    assert [r.point_id for r in snap_to_points(df, points.limit(0)).collect()] == [None] * 5


def test_points_by_traffic(spark, tiny):
    p = pd.read_parquet(os.path.join(tiny, "pings.parquet"))
    p = p[p.driver_id.notna() & p.ts.notna() & np.isfinite(p.lat) & np.isfinite(p.lon) & (p.lat.abs() <= 90) & (p.lon.abs() <= 180)]
    inside = p[p.lat.between(G.south, G.north) & p.lon.between(G.west, G.east)]
    boxes = Counter()
    for d in range(12):
        rows = np.minimum(np.floor((inside.lat - G.south) / (G.north - G.south) * 2**d), 2**d - 1).astype(int)
        cols = np.minimum(np.floor((inside.lon - G.west) / (G.east - G.west) * 2**d), 2**d - 1).astype(int)
        boxes.update((d, r, c) for r, c in zip(rows, cols))
    fullest = {b for b, _ in sorted(boxes.items(), key=lambda x: (-x[1], x[0]))[:3_333]}
    want = ({(0, 0, 0)} | {(d + 1, 2 * r + i, 2 * c + j) for d, r, c in fullest for i in (0, 1) for j in (0, 1)}) - fullest
    found = adaptive_points(spark, tiny).collect()
    assert {(r.depth, r.row, r.col) for r in found} == want and len(found) == len(want)
    assert sum(r.pings for r in found) == len(p)
    found = sorted(found, key=lambda r: (r.lat, r.lon))
    near, _ = nearest_of(p.lat.to_numpy()[:200], p.lon.to_numpy()[:200], *(np.array([r[i] for r in found]) for i in (3, 4)))
    assert (near == full_scan(p.lat.to_numpy()[:200], p.lon.to_numpy()[:200], *(np.array([r[i] for r in found]) for i in (3, 4)))[0]).all()


def test_area_without_pings_is_one_point(spark):
    none = spark.createDataFrame([], "lat double, lon double")
    assert [(r.depth, r.row, r.col) for r in dense_points(none).collect()] == [(0, 0, 0)]
