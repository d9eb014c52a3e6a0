import random
import re

import pytest

from movegraph.llm.mixing import mix_sources, subset_sum


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def shared_out(sizes, weights, share, most):
    """Share by weight; what exceeds a limit is shared again among the others."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, free = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while left > 1e-9 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in free)
        for s in list(free):
            if target[s] >= most * sizes[s]:
                target[s] = most * sizes[s]
                free.discard(s)
    return target


@pytest.mark.parametrize("seed", range(3))
def test_sources_meet_their_targets(spark, seed):
    rng = random.Random(seed)
    rows = [(i, "w " * int(rng.paretovariate(0.8)), rng.choice(["a", "a", "a", "b", "é", "zz", None])) for i in range(1500)]
    rows = [(i, t[:600], s) for i, t, s in rows]  # no document longer than its source can balance
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(1500))
    sizes = {}
    for _, t, s in rows:
        sizes[s] = sizes.get(s, 0) + words(t)
    targets = shared_out(sizes, (5, 2, 1), 1.5, 2)
    taken = dict.fromkeys(sizes, 0)
    for r in found:
        assert r["size"] == words(rows[r["doc_id"]][1]) and 0 <= r["copies"] <= 2
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(targets[r["source"]], rel=1e-6)
        taken[r["source"]] += r["size"] * r["copies"]
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= 1


def test_subset_sum_against_all_subsets():
    rng = random.Random(5)
    for _ in range(200):
        sizes = rng.sample(range(1, 30), rng.randint(1, 5))
        counts = [rng.randint(0, 3) for _ in sizes]
        budget = rng.randint(0, 80)
        sums = {0}
        for size, n in zip(sizes, counts):
            sums = {a + size * k for a in sums for k in range(n + 1)}
        taken = subset_sum(sizes, counts, budget)
        assert all(taken.get(s, 0) <= n for s, n in zip(sizes, counts))
        assert sum(s * n for s, n in taken.items()) == max(x for x in sums if x <= budget)


def test_nulls_equal_rows_clashing_columns_and_no_rows(spark):
    schema = "doc_id long, text string, source string, size string, part int"
    assert mix_sources(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, None, None, "x", 9)] * 3 + [(1, "", "a", "x", 9)] + [(2, "one two", "a", "x", 9)] * 10
    found = mix_sources(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == 14 and all(r["part"] == 9 for r in found)
    assert sum(r["size"] * r["copies"] for r in found) == 30
