"""Written tables: replay messages per driver, and the ping quarantine."""

import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from movegraph.plans import writers
from movegraph.sources.replay import publish, replay_messages


def test_replay_publishes_each_driver_to_one_partition(spark, tiny, tmp_path):
    out = str(tmp_path / "msgs")
    pings = spark.read.parquet(os.path.join(tiny, "pings.parquet"))
    publish(replay_messages(pings.orderBy(F.rand(3))), 4, path=out)
    seen = {}
    for part in sorted(os.listdir(out)):
        if not part.startswith("partition="):
            continue
        for f in sorted(os.listdir(os.path.join(out, part))):
            if not f.endswith(".parquet"):
                continue
            t = pq.read_table(os.path.join(out, part, f)).to_pylist()
            for r in t:
                v = json.loads(r["value"])
                d = v["driverId"]
                seen.setdefault(d, []).append((part, v["time"]))
    sent = {}
    for r in replay_messages(pings).orderBy("seq").collect():
        v = json.loads(r["value"])
        sent.setdefault(v["driverId"], []).append(v["time"])
    for d, rows in seen.items():
        assert len({p for p, _ in rows}) == 1, d
        assert [t for _, t in rows] == sent[d]
    assert sum(len(v) for v in seen.values()) == replay_messages(spark.read.parquet(os.path.join(tiny, "pings.parquet"))).count()


def test_quarantine_tables_split_every_ping(spark, data_root, tmp_path):
    d = os.path.join(data_root, "odd")
    writers.write_quarantine(spark, d, str(tmp_path / "ok"), str(tmp_path / "bad"))
    ok = spark.read.parquet(str(tmp_path / "ok"))
    bad = spark.read.parquet(str(tmp_path / "bad"))
    total = spark.read.parquet(os.path.join(d, "pings.parquet")).count()
    assert ok.count() + bad.count() == total
    assert bad.where(F.col("reason").isNull()).count() == 0
    assert ok.where(F.col("driver_id").isNull() | F.col("ts").isNull()).count() == 0


def test_edges_and_rejected_lines_of_uploaded_files(spark, tmp_path):
    # Made-up uploads: two usable lines at different points, three that fail.
    day = tmp_path / "data" / "uploads" / "2024-03-05"
    day.mkdir(parents=True)
    lines = ["driverId,lat,long,time", "7,35.69,51.30,2024-03-05 10:00:00", "7,abc,51.30,2024-03-05 10:00:05", "driverId,lat,long,time"]
    (day / "a.csv").write_text("\n".join([*lines, "7,35.70,51.30,2024-03-05 10:00:10", "7,,51.30,2024-03-05 10:00:15"]))
    writers.write_upload_edges(spark, str(tmp_path / "data"), str(tmp_path / "edges"), str(tmp_path / "rejected"))
    edges = spark.read.parquet(str(tmp_path / "edges")).collect()
    assert [(r.driverId, r.dayOfWeek_Hour, r.edge) for r in edges] == [("7", "3_10", 1)]
    rejected = spark.read.parquet(str(tmp_path / "rejected")).collect()
    assert sorted((r.line, r.lat, r.reason) for r in rejected if r.lat) == [(3, "abc", "bad_number"), (4, "lat", "header")]
    assert len(rejected) == 3
