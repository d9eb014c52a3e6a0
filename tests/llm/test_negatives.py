import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import movegraph.llm.negatives as negatives
from movegraph.llm.negatives import Bucket, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, length string"


def scored_one_by_one(rows):
    rows = [r for r in rows if r[1] is not None and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[2])]
    vectors = {r[0]: (r[1], np.floor(256 * np.array(r[2], np.float32).astype(float))) for r in rows}
    out = []
    for anchor, (label, a) in vectors.items():
        if anchor % 10:
            continue
        scores = sorted((-int(a @ v), i) for i, (_, v) in vectors.items())
        for p, positive in [x for x in scores if vectors[x[1]][0] == label and x[1] != anchor][:5]:
            fitting = [(s, i) for s, i in scores if vectors[i][0] != label and 30 * -p <= 100 * -s <= 90 * -p]
            out += [(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fitting[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("sizes", [(2_048, 8_192, 4_096), (16, 64, 8)])
def test_equals_scoring_every_pair(spark, monkeypatch, sizes):
    # Made-up vectors around a few centres, with ties, odd rows and one frequent label.
    for name, size in zip(("BUCKET", "REGION", "PACK"), sizes):
        monkeypatch.setattr(negatives, name, size)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 12)) / 8
    rows = [(i, int(min(3, rng.integers(9))), (centres[rng.integers(6)] + rng.normal(size=12) / 30).tolist(), "x") for i in range(400)]
    rows += [(1000 + i, rows[i][1], rows[i][2], "x") for i in range(40)]
    rows += [(2000, None, [0.1] * 12, ""), (2010, 1, None, ""), (2020, 1, [float("nan")] * 12, ""), (2030, 1, [None] * 12, ""), (2040, 1, [0.0] * 12, "")]
    random.Random(1).shuffle(rows)
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == scored_one_by_one(rows) and len(found) > 500


def test_coordinate_lists_leave_out_rows_but_no_good_ones():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(size=(3_000, 4)) * 100)
    bucket = Bucket(1, np.arange(3_000).tobytes(), vectors.tobytes())
    anchor = vectors[0]
    least = 0.9 * np.linalg.norm(anchor) * bucket.longest
    rows = bucket.candidates(anchor, np.linalg.norm(anchor), least)
    assert len(rows) < 1_000 and set(np.flatnonzero(vectors @ anchor >= least)) <= set(rows)


def test_no_rows_and_short_vectors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    rows = [(0, 1, [1.0, 1.0], ""), (1, 1, [1.0], ""), (2, 2, [0.5, 0.0, 3.0], ""), (3, 2, [], "")]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 32768)]
