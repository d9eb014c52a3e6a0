"""Drives, driven paths, road speeds and the stored snapped pings against plain pandas."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from movegraph.functions.geodesy import geodesic_metres
from movegraph.operators.grid import CITY_GRID as G
from movegraph.operators.sequence import number_runs, time_slice
from movegraph.operators.snap import nearest_points
from movegraph.plans import driving, edges, stored


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_root, request):
    return os.path.join(data_root, request.param)


def table(folder, name, *times):
    t = pd.read_parquet(os.path.join(folder, f"{name}.parquet"))
    for c in times:
        t[c] = t[c].dt.tz_convert("UTC").dt.tz_localize(None) if t[c].dt.tz is not None else t[c]
    return t


@pytest.fixture(scope="module")
def pings(folder):
    p = table(folder, "pings", "ts")
    p = p[p.driver_id.notna() & p.ts.notna() & np.isfinite(p.lat) & np.isfinite(p.lon) & (p.lat.abs() <= 90) & (p.lon.abs() <= 180)]
    point, metres = nearest_points(p.lat.to_numpy(), p.lon.to_numpy(), G)
    bucket = ((p.ts.dt.dayofweek + 1) % 7 + 1).astype(str) + "_" + p.ts.dt.hour.astype(str)
    p = p.assign(point=point.astype(int), metres=metres.astype(int), bucket=bucket)
    return p.sort_values(["driver_id", "ts", "seq"])


def test_drives(spark, folder, pings):
    silent = (pings.driver_id != pings.driver_id.shift()) | (pings.ts.diff().dt.total_seconds() > 900)
    no = silent.groupby(pings.driver_id).cumsum().astype(int).rename("no")
    g = pings.groupby(["driver_id", no]).agg(n=("seq", "size"), a=("ts", "min"), z=("ts", "max"), o=("point", "first"), d=("point", "last"))
    want = sorted((*key, r.n, str(r.a), (r.z - r.a).total_seconds(), f"POINT_{r.o}", f"POINT_{r.d}") for key, r in zip(g.index, g.itertuples()))
    found = driving.drives(spark, folder).collect()
    assert sorted((r.driver_id, r.drive_no, r.pings, str(r.started_at), r.seconds, r.origin_point, r.dest_point) for r in found) == want
    assert sum(r.pings for r in found) == len(pings)


def test_drives_are_cut_only_by_long_silences_across_slices(spark):
    # Made-up ping times in minutes: a pause of exactly 15 minutes does not end a drive.
    start = dt.datetime(2024, 3, 5, 23, 50)
    rows = [("a", i, start + dt.timedelta(minutes=m)) for i, m in enumerate((0, 0, 15, 30, 30.1, 45.2, 46))]
    df = spark.createDataFrame(rows, "driver string, seq long, ts timestamp")
    silent = lambda before, now: F.unix_micros(now) - F.unix_micros(before) > 900_000_000
    cut = number_runs(df, ["driver"], ["ts", "seq"], time_slice(F.col("ts")), "ts", "drive", silent)
    assert [r.drive for r in cut.orderBy("seq").collect()] == [1, 1, 1, 1, 1, 2, 2]


def test_driven_paths(spark, folder, pings):
    trips = table(folder, "trips", "started_at", "ended_at").drop_duplicates("trip_id")
    trips = trips[(trips.status.str.strip(" ").str.lower() == "completed") & (trips.ended_at >= trips.started_at)]
    want = []
    for t in trips.itertuples():
        mine = pings[(pings.driver_id == t.driver_id) & pings.ts.between(t.started_at, t.ended_at)].point
        want.append((t.trip_id, t.driver_id, len(mine), [f"POINT_{n}" for n in mine[mine != mine.shift()]]))
    assert sorted(map(tuple, driving.trip_driven_path(spark, folder).collect())) == sorted(want)


def test_traffic_speeds(spark, folder, pings):
    s = pings.join(pings.shift().add_prefix("from_"))
    s = s[s.driver_id == s.from_driver_id].assign(seconds=lambda s: (s.ts - s.from_ts).dt.total_seconds())
    s["metres"] = geodesic_metres(*(s[c].to_numpy(float) for c in ("from_lat", "from_lon", "lat", "lon")))
    s = s[(s.seconds > 0) & (s.seconds <= 60)]
    s = s[s.metres / s.seconds <= 50]
    total = s.groupby("from_point")[["metres", "seconds"]].sum()
    want = {}
    for (bucket, point), g in s.groupby(["from_bucket", "from_point"]):
        usual = total.metres[point] / total.seconds[point]
        want[bucket, f"POINT_{int(point)}"] = (len(g), g.metres.sum() / g.seconds.sum(), usual)
    found = {(r[0], r[1]): tuple(r)[2:] for r in driving.traffic_speeds(spark, folder).collect()}
    assert found.keys() == want.keys() and all(np.allclose(found[k], want[k]) for k in want)


def test_move_times_by_week(spark, folder, pings):
    week = (pings.ts.dt.normalize() - pd.to_timedelta(pings.ts.dt.dayofweek, unit="D")).dt.date.astype(str)
    p = pings.assign(week=week).sort_values(["driver_id", "bucket", "week", "ts", "seq"])
    moves = []
    for (_, bucket, week), g in p.groupby(["driver_id", "bucket", "week"]):
        runs = g.groupby((g.point != g.point.shift()).cumsum()).point.agg(["first", "size"])
        moves += [(bucket, week, f"POINT_{a}", f"POINT_{b}", 5 * n) for a, b, n in zip(runs["first"], runs["first"][1:], runs["size"])]
    m = pd.DataFrame(moves, columns=["b", "w", "p1", "p2", "s"])
    overall = m.groupby(["b", "p1", "p2"]).s.mean()
    want = {k: (len(g), g.s.mean(), overall[k[0], k[2], k[3]]) for k, g in m.groupby(["b", "w", "p1", "p2"])}
    found = {(r[0], str(r[1]), r[2], r[3]): tuple(r)[4:] for r in edges.edge_time_by_week(spark, folder).collect()}
    assert found.keys() == want.keys() and all(np.allclose(found[k], want[k]) for k in want)


def test_stored_pings_serve_reports_without_snapping_or_shuffling_them(spark, folder, pings):
    snapped = edges.weighted_edges(spark, folder)
    before = sorted(map(tuple, snapped.collect()))
    found = stored.snapped_pings(spark, folder).collect()
    assert sorted((r.seq, r.point_id, r.metres, r.dayOfWeek_Hour) for r in found) == sorted(zip(pings.seq, pings.point, pings.metres, pings.bucket))
    report = edges.weighted_edges(spark, folder)
    assert sorted(map(tuple, report.collect())) == before
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (snapped, report)]
    assert "ArrowEvalPython" in plans[0] and "ArrowEvalPython" not in plans[1]
    spark.conf.unset(stored._setting(folder))  # other tests snap for themselves
    assert "Bucketed: true" in plans[1] and plans[1].count("Exchange hash") < plans[0].count("Exchange hash")


def test_driven_paths_go_on_across_cells_and_are_gathered_as_runs(spark, tmp_path):
    # A made-up trip that stands at one point over a full ten minutes, leaves it and comes back.
    start = dt.datetime(2024, 3, 5, 12, 5)
    spots = [(35.70, 51.30)] * 80 + [(35.72, 51.40)] * 3 + [(35.70, 51.30)] * 2
    rows = [(i, "a", lat, lon, start + dt.timedelta(seconds=15 * i)) for i, (lat, lon) in enumerate(spots)]
    spark.createDataFrame(rows, "seq long, driver_id string, lat double, lon double, ts timestamp").write.parquet(f"{tmp_path}/pings.parquet")
    place = "pickup_lat double, pickup_lon double, dropoff_lat double, dropoff_lon double"
    trip = (1, "a", "completed", start, start + dt.timedelta(hours=1), 35.70, 51.30, 35.70, 51.30)
    trips = spark.createDataFrame([trip], f"trip_id long, driver_id string, status string, started_at timestamp, ended_at timestamp, {place}")
    trips.write.parquet(f"{tmp_path}/trips.parquet")
    found = driving.trip_driven_path(spark, str(tmp_path))
    (row,) = found.collect()
    assert row.pings == 85 and len(row.path) == 3 and row.path[0] == row.path[2] != row.path[1]
    assert "Repartition" not in found._jdf.queryExecution().optimizedPlan().toString()
