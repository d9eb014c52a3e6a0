"""Replay round trip, streamed trip times, and the legacy and CSV edge variants."""

import os

import numpy as np
import pandas as pd

from movegraph.operators.grid import CITY_GRID as G
from movegraph.operators.snap import nearest_points
from movegraph.plans import edges as E
from movegraph.plans import ingest


def _edges(p, order, bucket_fn):
    k = ["driver_id", "b"]
    p = p.assign(b=bucket_fn(p.ts)).sort_values(k + order)
    count = p.groupby(k + ["pt"]).size().rename("w").reset_index().rename(columns={"pt": "p1"})
    p["prev"] = p.groupby(k).pt.shift()
    mv = p[p.prev.notna() & (p.prev != p.pt)].copy()
    mv["p1"] = mv.prev.astype("int64")
    mv = mv.merge(count, on=k + ["p1"])
    return sorted(zip(mv.driver_id, mv.b, "POINT_" + mv.p1.astype(str), "POINT_" + mv.pt.astype(str), mv.w))


def _utc(ts):
    return ts.dt.tz_convert("UTC").dt.tz_localize(None) if ts.dt.tz is not None else ts


def test_legacy_edges(spark, data_root):
    for folder in ("sf0.001", "odd"):
        d = os.path.join(data_root, folder)
        p = pd.read_parquet(os.path.join(d, "pings.parquet"))
        p = p[p.driver_id.notna() & p.ts.notna() & np.isfinite(p.lat) & np.isfinite(p.lon) & (p.lat.abs() <= 90) & (p.lon.abs() <= 180)].copy()
        lat32 = p.lat.astype(np.float32).astype(float).to_numpy()
        lon32 = p.lon.astype(np.float32).astype(float).to_numpy()
        p["pt"] = nearest_points(lat32, lon32, G)[0].astype("int64")
        p["ts"] = _utc(p.ts)
        want = _edges(p, ["seq"], lambda ts: ((ts.dt.dayofweek + 1) % 7 + 1).astype(str) + "_0")
        got = sorted(tuple(r) for r in E.weighted_edges_legacy(spark, d).collect())
        assert got == want, folder


def test_csv_edges(spark, data_root):
    import duckdb

    from movegraph.plans import reference_sql

    for folder in ("sf0.001", "odd"):
        d = os.path.join(data_root, folder)
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        con.execute(f"CREATE VIEW ping_lines AS SELECT * FROM read_parquet('{d}/ping_lines.parquet')")
        sql = reference_sql("csv_line_report").split("SELECT file, outcome, count(*)")[0]
        lines = con.execute(sql + " SELECT file, line, d AS driver_id, latv AS lat, lonv AS lon, tsv AS ts FROM o WHERE outcome = 'ok'").fetchdf()
        lines["pt"] = nearest_points(lines.lat.to_numpy(), lines.lon.to_numpy(), G)[0].astype("int64")
        want = _edges(lines, ["ts", "file", "line"], lambda ts: ((ts.dt.dayofweek + 1) % 7 + 1).astype(str) + "_" + ts.dt.hour.astype(str))
        got = sorted(tuple(r) for r in ingest.move_graph_batch(spark, d).collect())
        assert got == want, folder
