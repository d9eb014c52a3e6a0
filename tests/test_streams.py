"""Stream jobs, fed in several micro-batches with a restart, equal the batch jobs."""

import json
import os

import pyarrow.parquet as pq
import pytest
from movegraph.streaming.tables import ShardedTable
from pyspark.sql import functions as F


def split_table(src, folder, name, parts, sort_col):
    """Write a table as ``parts`` files ordered by ``sort_col``."""
    t = pq.read_table(src).sort_by(sort_col)
    os.makedirs(folder, exist_ok=True)
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"{name}-{i:02d}.parquet")
        pq.write_table(t.slice(i * step, step), p)
        paths.append(p)
    return paths


@pytest.fixture
def message_feed(tiny, tmp_path):
    """Three files in order of time, fed newest first: the later ones are days behind."""
    src = os.path.join(tiny, "ping_messages.parquet")
    staged = split_table(src, str(tmp_path / "staged"), "messages", 3, "timestamp")[::-1]
    return staged, str(tmp_path / "feed")


def feed(paths, folder):
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        os.link(p, os.path.join(folder, os.path.basename(p)))


def test_tables_change_in_place_and_survive_a_replay(spark, tmp_path):
    table = ShardedTable(spark, str(tmp_path / "t"), "name string, n bigint")
    add = lambda rows: rows.groupBy("name", "shard").agg(F.sum("n").alias("n"))
    for epoch in range(12):
        names = ["steady", f"name{epoch % 3}"]
        new = spark.createDataFrame([(name, 1, len(name) % 7) for name in names], "name string, n bigint, shard int")
        table.merge(new, epoch, add)
        if epoch % 4 == 3:
            table.merge(new, epoch, add)  # the same micro-batch once more
    want = {"steady": 12, "name0": 4, "name1": 4, "name2": 4}
    again = ShardedTable(spark, str(tmp_path / "t"), "name string, n bigint")
    assert {r.name: r.n for r in again.read().collect()} == want
    files = [f for _, _, files in os.walk(tmp_path) for f in files if f.endswith(".parquet")]
    assert len(files) < 12  # two shards, two versions each at most, and their lists
