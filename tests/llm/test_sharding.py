from collections import Counter

import pytest
from pyspark.sql import functions as F

from movegraph.llm.sharding import assign_shards, ring_owners


def placed(spark, n, shards):
    rows = assign_shards(spark.range(n).withColumnRenamed("id", "doc_id"), "doc_id", shards).collect()
    return {r["doc_id"]: (r["shard"], r["slot"]) for r in rows}


def test_counts_differ_by_one_and_slots_have_no_gaps(spark):
    found = placed(spark, 5003, 16)
    assert len(found) == 5003
    counts = Counter(s for s, _ in found.values())
    assert len(counts) == 16 and max(counts.values()) - min(counts.values()) <= 1
    assert set(found.values()) == {(s, i) for s, n in counts.items() for i in range(n)}


def test_few_rows_move_when_a_shard_is_added(spark):
    before, after = placed(spark, 20_000, 16), placed(spark, 20_000, 17)
    moved = sum(before[k][0] != after[k][0] for k in before)
    assert moved < 0.25 * len(before)


def test_new_nodes_take_cells_only_for_their_own_shard():
    old, new = ring_owners(16), ring_owners(17)
    assert all(a == b or b == 16 for a, b in zip(old, new))


@pytest.mark.parametrize("rows", [[], [(None, "a", 1)] * 40 + [(7, None, 2)] * 40])
def test_nulls_repeats_clashing_columns_and_no_rows(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    found = assign_shards(docs.withColumn("cell", F.lit("kept")), "doc_id", 4).collect()
    counts = Counter(r["shard"] for r in found)
    assert len(found) == len(rows)
    assert {(r["shard"], r["slot"]) for r in found} == {(s, i) for s, n in counts.items() for i in range(n)}
    assert all(n == len(rows) // 4 for n in counts.values()) and all(r["cell"] == "kept" for r in found)
