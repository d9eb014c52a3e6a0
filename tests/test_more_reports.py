"""Reports compared with plain pandas on the small and the odd tables."""

import json
import math
import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from movegraph.functions.text import edge_key
from movegraph.operators.grid import CITY_GRID, Grid
from movegraph.operators.snap import nearest_points
from movegraph.plans import edges, history, ingest, points
from pyspark.sql import functions as F

from .test_driving import folder, pings, table


def bucket_of(ts):
    return ((ts.dt.dayofweek + 1) % 7 + 1).astype(str) + "_" + ts.dt.hour.astype(str)


def point_of(lat, lon, grid=CITY_GRID):
    found, metres = nearest_points(lat.to_numpy(float), lon.to_numpy(float), grid)
    return found.astype(int), metres.astype(int)


def near_quantiles(values, found):
    """Whether each found value has about the rank that its share asks for."""
    values = np.sort(values)
    for q, v in found:
        low, high = np.searchsorted(values, v) + 1, np.searchsorted(values, v, "right")
        rank, slack = math.ceil(q * len(values)), max(1, 0.01 * len(values))
        assert high >= low and low - slack <= rank <= high + slack


def completed(folder):
    t = table(folder, "trips", "started_at", "ended_at").drop_duplicates("trip_id")
    t = t[(t.status.str.strip(" ").str.lower() == "completed") & (t.ended_at >= t.started_at)]
    t = t.dropna(subset=["pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon"])
    return t.assign(seconds=(t.ended_at - t.started_at).dt.total_seconds(), bucket=bucket_of(t.started_at))


def test_edge_messages(spark, folder):
    e = edges.weighted_edges(spark, folder).withColumn("key", edge_key(F.col("dayOfWeek_Hour"), F.col("p1"), F.col("p2")))
    want = sorted((r.key, r.driverId, r.dayOfWeek_Hour, r.p1, r.p2, r.edge) for r in e.collect())
    found = [(r.key, json.loads(r.value)) for r in edges.edge_messages(spark, folder).collect()]
    assert sorted((k, *v.values()) for k, v in found) == want
    assert {tuple(v) for _, v in found} == {("driverId", "dayOfWeek_Hour", "p1", "p2", "edge")}


def test_heavy_moves(spark, folder):
    moves = Counter((r.p1, r.p2) for r in edges.transitions(spark, folder).collect())
    want = {k: n for k, n in moves.items() if n >= 0.001 * sum(moves.values())}
    assert {(r.p1, r.p2): r.moves for r in edges.approx_top_edges(spark, folder).collect()} == want


def test_fine_grid_and_pings_off_the_grid(spark, folder, pings):
    g = table(folder, "grid_specs").set_index("grid_name").loc["central_fine"]
    fine = Grid(g.south, g.north, g.west, g.east, int(g.lat_steps), int(g.lon_steps))
    p = table(folder, "pings")
    p = p[np.isfinite(p.lat) & np.isfinite(p.lon) & (p.lat.abs() <= 90) & (p.lon.abs() <= 180)]
    want = sorted(zip(p.seq, *point_of(p.lat, p.lon, fine)))
    assert sorted(map(tuple, points.nearest_point_fine_grid(spark, folder).collect())) == want
    sides = {"south": pings.lat < CITY_GRID.south, "north": pings.lat > CITY_GRID.north, "west": pings.lon < CITY_GRID.west, "east": pings.lon > CITY_GRID.east}
    side = np.select(list(sides.values()), list(sides), "")
    want = sorted((r.seq, r.driver_id, s, f"POINT_{r.point}", r.metres) for r, s in zip(pings.itertuples(), side) if s)
    assert sorted(map(tuple, points.off_grid_pings(spark, folder).collect())) == want


def test_arrival_delays(spark, folder):
    m = ingest.decoded_records(spark.read.parquet(os.path.join(folder, "ping_messages.parquet"))).where("ts is not null")
    m = m.select("timestamp", "ts").toPandas()
    m = m.assign(delay=(m.timestamp - m.ts).dt.total_seconds(), hour=m.timestamp.dt.floor("h").astype(str))
    found = {str(r.hour): r for r in ingest.arrival_delay_quantiles(spark, folder).collect()}
    assert found.keys() == set(m.hour)
    for hour, g in m.groupby("hour"):
        r = found[hour]
        assert r.messages == len(g) and math.isclose(r.max_s, g.delay.max())
        near_quantiles(g.delay.to_numpy(), ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)))


def test_ping_history_counts_every_usable_record_once(spark, folder, pings, tmp_path):
    history.write_history(spark, folder, f"{tmp_path}/pings", f"{tmp_path}/rejected")
    found, rejected = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("pings", "rejected"))
    totals = found.agg(F.sum("from_table"), F.sum("from_messages"), F.sum("from_files"), F.count(F.lit(1))).first()
    ok = lambda df: df.where("outcome = 'ok' and trim(driver_id) <> ''").count()
    messages = ingest.decoded_records(spark.read.parquet(os.path.join(folder, "ping_messages.parquet")))
    lines = ingest.typed_lines(ingest.uploaded_lines(spark, folder))
    assert tuple(totals)[:3] == ((pings.driver_id.str.strip(" ") != "").sum(), ok(messages), ok(lines))
    assert totals[3] == found.select("driver_id", "ts", "lat", "lon").distinct().count()
    everything = table(folder, "pings").shape[0] + messages.count() + lines.count()
    assert sum(totals[:3]) + rejected.count() == everything


@pytest.mark.parametrize("grid", [CITY_GRID, Grid(35.69, 35.75, 51.3, 51.4, 5, 1, "few")])
def test_grid_report(spark, folder, pings, grid):
    point, metres = point_of(pings.lat, pings.lon, grid)
    p = pings.assign(point=point).sort_values(["driver_id", "bucket", "ts", "seq"])
    before = p.groupby(["driver_id", "bucket"]).point.shift()
    moved = p[before.notna() & (before != p.point)].assign(before=before)
    drivers = moved.groupby(["bucket", "before", "point"]).driver_id.nunique()
    median = int(np.sort(metres)[(len(metres) - 1) // 2])
    want = (grid.name, grid.size, len(set(point)), median, len(moved), len(drivers), int((drivers > 1).sum()))
    assert tuple(points.grid_report(spark.read.parquet(os.path.join(folder, "pings.parquet")), grid).first()) == want


def test_more_grids_do_not_sort_the_pings_again(spark, folder):
    pings = spark.read.parquet(os.path.join(folder, "pings.parquet"))
    grids = [CITY_GRID, Grid(35.69, 35.75, 51.3, 51.4, 5, 1, "few")]
    single = [points.grid_report(pings, grid) for grid in grids]
    both = points.compare_grids(pings, grids)
    sorts = [df._jdf.queryExecution().optimizedPlan().toString().count("RepartitionByExpression") for df in (*single, both)]
    assert len(set(sorts)) == 1
    assert sorted(both.collect()) == sorted(r for df in single for r in df.collect())
