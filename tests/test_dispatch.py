"""Nearest free drivers, phone tracks and slowdowns against plain pandas."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from movegraph.functions.geodesy import geodesic_metres
from movegraph.operators.components import connected_groups
from movegraph.operators.grid import CITY_GRID
from movegraph.operators.snap import nearest_points
from movegraph.operators.tracks import phone_tracks
from movegraph.plans import dispatch, driving

HOUR = pd.Timedelta(hours=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_root, request):
    return os.path.join(data_root, request.param)


def table(folder, name, *times):
    t = pd.read_parquet(os.path.join(folder, f"{name}.parquet"))
    for c in times:
        t[c] = t[c].dt.tz_convert("UTC").dt.tz_localize(None) if t[c].dt.tz is not None else t[c]
        t[c] = t[c].astype("datetime64[us]")
    return t


@pytest.fixture(scope="module")
def pings(folder):
    p = table(folder, "pings", "ts")
    p = p[p.driver_id.notna() & p.ts.notna() & np.isfinite(p.lat) & np.isfinite(p.lon) & (p.lat.abs() <= 90) & (p.lon.abs() <= 180)]
    return p.sort_values(["driver_id", "ts", "seq"]).reset_index(drop=True)


def test_nearest_free_drivers(spark, folder, pings):
    trips = table(folder, "trips", "started_at", "ended_at")
    want = []
    for r in table(folder, "trip_requests", "requested_at", "depart_at").itertuples():
        at = r.requested_at if pd.isna(r.depart_at) else r.depart_at
        if not (abs(r.origin_lat) <= 90 and abs(r.origin_lon) <= 180):
            continue
        here = pings[(pings.ts <= at) & (pings.ts > at - pd.Timedelta(minutes=5))].groupby("driver_id").tail(1)
        here = here[~here.driver_id.isin(trips.driver_id[(trips.started_at <= at) & (at < trips.ended_at)])]
        metres = np.floor(geodesic_metres(here.lat.to_numpy(), here.lon.to_numpy(), r.origin_lat, r.origin_lon))
        best = sorted(zip(metres.astype(int), here.driver_id, here.seq))[:3]
        want += [(r.request_id, i, d, s, m) for i, (m, d, s) in enumerate(best, 1)]
    assert sorted(map(tuple, dispatch.nearest_free_drivers(spark, folder).collect())) == sorted(want) and want


def test_nearest_free_drivers_across_the_date_line_and_far_away(spark):
    # Made-up positions: three drivers near the date line, one far off.
    at, hour = dt.datetime(2024, 3, 5, 10, 0, 30), dt.timedelta(hours=1)
    places = {"a": (10.0, 179.999), "b": (10.0, -179.998), "c": (10.01, 179.99), "d": (-40.0, 20.0)}
    rows = [(i, driver, *place, at) for i, (driver, place) in enumerate(places.items())]
    pings = spark.createDataFrame(rows, "seq long, driver_id string, lat double, lon double, ts timestamp")
    origins = {1: (10.0, -180.0), 2: (-40.0, 21.0)}
    asked = [(n, at, *origin) for n, origin in origins.items()] + [(3, at + hour, 10.0, 180.0)]
    requests = spark.createDataFrame(asked, "request_id long, departure timestamp, origin_lat double, origin_lon double")
    trips = spark.createDataFrame([("c", at - hour, at), ("b", at, None)], "driver_id string, started_at timestamp, ended_at timestamp")
    found = dispatch.nearest_free(requests, dispatch.positions(pings), trips).collect()
    near = {n: sorted(places, key=lambda d: float(geodesic_metres(*places[d], *origin)))[:3] for n, origin in origins.items()}
    assert sorted((r["request_id"], r["rank"], r["driver_id"]) for r in found) == [(n, i, d) for n in (1, 2) for i, d in enumerate(near[n], 1)]
    assert near[1] == ["a", "b", "c"]


def plain_tracks(pings):
    """Successors and predecessors by looking at every pair within a minute."""
    p = pings.sort_values("seq").drop_duplicates(["driver_id", "ts", "lat", "lon"])
    tracks = {}
    for _, g in p.sort_values(["ts", "seq"]).groupby("driver_id"):
        us, seq = g.ts.astype("int64").to_numpy(), g.seq.to_numpy()
        lat, lon = g.lat.to_numpy(), g.lon.to_numpy()
        after, before = {}, {}
        for i in range(len(g)):
            j = np.arange(np.searchsorted(us, us[i], "right"), np.searchsorted(us, us[i] + 60_000_000, "right"))
            metres = np.floor(geodesic_metres(lat[i], lon[i], lat[j], lon[j]))
            for k, m in zip(j[metres * 1e6 <= 50 * (us[j] - us[i])], metres[metres * 1e6 <= 50 * (us[j] - us[i])]):
                after[i] = min(after.get(i, (np.inf,)), (us[k], m, seq[k], k))
                before[k] = min(before.get(k, (np.inf,)), (-us[i], m, seq[i], i))
        for k in range(len(g)):
            i = before[k][3] if k in before else None
            tracks[seq[k]] = (tracks[seq[i]][0], tracks[seq[i]][1] + 1) if i is not None and after[i][3] == k else (seq[k], 1)
    return tracks


def test_phone_tracks(spark, folder, pings):
    found = driving.device_tracks(spark, folder).collect()
    assert {r.seq: (r.track, r.position) for r in found} == plain_tracks(pings) and len({r.seq for r in found}) == len(found)


def test_tracks_of_phones_that_share_a_device_run_on_across_hours(spark):
    # Made-up drives: three phones a few km apart, one device id, for five hours.
    start = dt.datetime(2024, 3, 5, 21, 30)
    rows = [(3 * i + n, "42", 35.7 + 0.04 * n + 1e-5 * (i % 50), 51.3, start + dt.timedelta(seconds=20 * i + n)) for i in range(900) for n in range(3)]
    found = phone_tracks(spark.createDataFrame(rows, "seq long, driver_id string, lat double, lon double, ts timestamp")).collect()
    assert sorted((r.track, r.position, r.seq) for r in found) == [(n, i + 1, 3 * i + n) for n in range(3) for i in range(900)]


def test_connected_groups(spark):
    chain = [(i, i + 1) for i in range(0, 40)] + [(100, 90), (90, 95), (95, 90)]
    nodes = spark.createDataFrame([(i,) for i in (*range(41), 90, 95, 100, 200)], "node long")
    found = connected_groups(nodes, spark.createDataFrame(chain, "a long, b long")).collect()
    assert dict(map(tuple, found)) == {**{i: 0 for i in range(41)}, 90: 90, 95: 90, 100: 90, 200: 200}


def test_slowdowns(spark, folder, pings):
    point, _ = nearest_points(pings.lat.to_numpy(), pings.lon.to_numpy(), CITY_GRID)
    s = pings.assign(point=point.astype(int))
    s = s.join(s.shift(-1).add_prefix("to_"))
    s = s[s.driver_id == s.to_driver_id].assign(seconds=lambda s: (s.to_ts - s.ts).dt.total_seconds(), hour=s.ts.dt.floor("h"))
    s["metres"] = geodesic_metres(*(s[c].to_numpy(float) for c in ("lat", "lon", "to_lat", "to_lon")))
    s = s[(s.seconds > 0) & (s.seconds <= 60)]
    s = s[s.metres / s.seconds <= 50]
    usual = s.groupby("point")[["metres", "seconds"]].sum()
    cell = s.groupby(["hour", "point"])[["metres", "seconds"]].sum()
    slow = {k for k, m, n in zip(cell.index, cell.metres, cell.seconds) if m / n < usual.metres[k[1]] / usual.seconds[k[1]] / 2}
    want = []
    while slow:
        group, todo = set(), [min(slow)]
        while todo:
            h, n = todo.pop()
            if (h, n) in slow:
                slow.remove((h, n))
                group.add((h, n))
                sides = [(r, c) for r in (-1, 0, 1) for c in (-1, 0, 1) if 0 <= n // 100 + r < 100 and 0 <= n % 100 + c < 100]
                todo += [(h + HOUR * d, n + 100 * r + c) for d in (-1, 0, 1) for r, c in sides]
        mine = s[[k in group for k in zip(s.hour, s.point)]]
        first, last = min(group), max(group)
        want.append((str(first[0]), f"POINT_{first[1]}", str(last[0] + HOUR), mine.point.nunique(), mine.driver_id.nunique(), len(mine), round(mine.metres.sum() / mine.seconds.sum(), 6)))
    found = driving.slowdowns(spark, folder).collect()
    assert sorted((str(r[0]), r[1], str(r[2]), *r[3:6], round(r[6], 6)) for r in found) == sorted(want) and want
