"""Laws the jobs promise: symmetric distances, idempotent de-duplication,
consecutive stays at different points."""

import os

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from movegraph.functions.geodesy import geodesic_metres, with_geodesic_metres
from movegraph.plans import edges as E
from movegraph.plans.ingest import dedup_pings

lat = st.floats(min_value=-85, max_value=85, allow_nan=False)
lon = st.floats(min_value=-179, max_value=179, allow_nan=False)


@settings(max_examples=200, deadline=None)
@given(lat, lon, lat, lon)
def test_geodesic_is_symmetric(a, b, c, d):
    x = geodesic_metres(a, b, c, d)
    y = geodesic_metres(c, d, a, b)
    if np.isfinite(x) and np.isfinite(y):
        assert abs(x - y) <= 1e-6 * max(1.0, x)


def test_spark_geodesic_equals_numpy(spark):
    rng = np.random.default_rng(11)
    pdf = pd.DataFrame({
        "a": rng.uniform(-80, 80, 300), "b": rng.uniform(-180, 180, 300),
        "c": rng.uniform(-80, 80, 300), "d": rng.uniform(-180, 180, 300),
    })
    # Nearby pairs too, where whole metres matter most.
    pdf.loc[:99, "c"] = pdf.a[:100] + rng.normal(0, 0.01, 100)
    pdf.loc[:99, "d"] = pdf.b[:100] + rng.normal(0, 0.01, 100)
    got = with_geodesic_metres(spark.createDataFrame(pdf), "m", "a", "b", "c", "d").toPandas()["m"].to_numpy()
    want = geodesic_metres(pdf.a, pdf.b, pdf.c, pdf.d)
    both = np.isfinite(got) & np.isfinite(want)
    assert both[:100].all()
    assert np.allclose(got[both], want[both], rtol=0, atol=1e-6)


def test_dedup_is_idempotent(spark, data_root):
    p = spark.read.parquet(os.path.join(data_root, "odd", "pings.parquet"))
    once = dedup_pings(p)
    twice = dedup_pings(once)
    key = ["seq", "driver_id", "lat", "lon", "ts"]
    a = sorted(map(repr, once.select(*key).collect()))
    b = sorted(map(repr, twice.select(*key).collect()))
    assert a == b


def test_consecutive_stays_differ(spark, data_root):
    s = E.stays(spark, os.path.join(data_root, "odd"))
    nxt = s.select("driver_id", "dayOfWeek_Hour", (F.col("stay_no") - 1).alias("stay_no"), F.col("point").alias("next_point"))
    j = s.join(nxt, ["driver_id", "dayOfWeek_Hour", "stay_no"])
    assert j.where(F.col("point") == F.col("next_point")).count() == 0
    assert j.count() > 0


def test_times_do_not_depend_on_the_session_zone(spark):
    from movegraph.functions.timefmt import parse_ping_time, utc_text, week_hour_bucket

    df = spark.createDataFrame(
        [("2024-03-04 19:05:09.922223",), ("2024-03-04T01:02:03.5",), ("2024-02-30 10:00:00",), ("04/03/2024 10:00:00",)], "t string"
    )
    q = df.select(F.unix_micros(parse_ping_time(F.col("t"))).alias("us")).withColumn(
        "b", week_hour_bucket(F.timestamp_micros("us"))
    ).withColumn("txt", utc_text(F.timestamp_micros("us")))
    before = q.collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tehran")
        after = q.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after
    assert before[0].us == 1709579109922223 and before[0].b == "2_19" and before[0].txt == "2024-03-04 19:05:09.922223"
    assert before[2].us is None and before[3].us is None


def test_edges_do_not_depend_on_slices_or_partitions(spark, data_root):
    from movegraph.operators.trajectory import DEFAULT, MoveGraph

    p = spark.read.parquet(os.path.join(data_root, "odd", "pings.parquet"))
    base = sorted(tuple(r) for r in MoveGraph(p).edges().collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts, secs, span in (("1", 5, 1 << 8), ("13", 3600, 1 << 20)):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            for order in ("time", "arrival"):
                opts = DEFAULT.with_(order=order, slice_seconds=secs, seq_span=span)
                got = sorted(tuple(r) for r in MoveGraph(p, opts).edges().collect())
                ref = base if order == "time" else sorted(tuple(r) for r in MoveGraph(p, DEFAULT.with_(order="arrival")).edges().collect())
                assert got == ref, (parts, secs, order)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
