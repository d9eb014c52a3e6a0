import random

import numpy as np

from movegraph.llm.passages import agreeing_stretches, compact_windows, links_between, repeated_passages


def test_windows_are_the_long_nodes_of_the_cartesian_tree():
    rng = np.random.default_rng(4)

    def nodes(values, left, right, least):
        if right - left < least:
            return []
        at = left + int(values[left:right].argmin())
        return [at, *nodes(values, left, at, least), *nodes(values, at + 1, right, least)]

    for _ in range(30):
        values = rng.integers(0, 2**63, 90, dtype=np.uint64)
        centre, first, end = compact_windows(values, 7)
        assert sorted(centre.tolist()) == sorted(nodes(values, 0, 90, 7))
        assert all(values[a:b].min() == values[c] and b - a >= 7 for c, a, b in zip(centre, first, end))


def test_stretches_reach_the_share():
    common = np.array([0] * 20 + [1] * 10 + [0] + [1] * 10 + [0] * 20 + [1] * 9, bool)
    assert [(a, b) for a, b, _ in agreeing_stretches(common, 10, 0.8)] == [(20, 41)]


def test_finds_copied_and_edited_passages_only(spark):
    rng = random.Random(6)
    fill = lambda n: ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]
    passage, short = fill(60), fill(30)
    edited = passage[:30] + fill(1) + passage[31:]
    docs = {i: fill(rng.randint(0, 300)) + passage + fill(rng.randint(0, 300)) for i in range(10, 30)}
    docs |= {i: fill(100) for i in range(30, 60)} | {i: fill(50) + short + fill(50) for i in range(60, 70)}
    docs |= {80: fill(40) + edited + fill(40), 81: passage[:50]}
    rows = [(i, " ".join(w), "x") for i, w in docs.items()] + [(90, None, "x"), (91, "", "x"), (None, " ".join(passage), "x")]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, twin string")).collect()
    assert {r["doc_id"] for r in found} | {r["twin_id"] for r in found} == {*range(10, 30), 80, 81}
    for r in found:
        own, twin = docs[r["doc_id"]][r["first_word"] : r["end_word"]], set(docs[r["twin_id"]])
        assert r["end_word"] - r["first_word"] >= 50 and r["similarity"] >= 0.8
        assert sum(w in twin for w in own) >= 0.8 * len(own)
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_holders_of_parts_do_not_hide_whole_copies(spark):
    rng = random.Random(8)
    fill = lambda n: ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]
    docs = {}
    for i in range(40):
        passage = fill(50)
        docs |= {i: fill(60) + passage[:30] + fill(60), 100 + i: fill(60) + passage[20:] + fill(60), 200 + i: passage[:35] + fill(60), 300 + i: fill(60) + passage[9:]}
        docs |= {400 + i: fill(60) + passage + fill(60), 500 + i: fill(rng.randint(0, 9)) + passage + fill(rng.randint(0, 9))}
    found = repeated_passages(spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()], "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in found} | {r["twin_id"] for r in found} >= {*range(400, 440), *range(500, 540)}
    whole = {i: w for i, w in docs.items() if i < 300 or i >= 400}
    found = repeated_passages(spark.createDataFrame([(i, " ".join(w)) for i, w in whole.items()], "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["twin_id"]) for r in found} == {(500 + i, 400 + i) for i in range(40)}


def test_edited_copies_are_linked_whoever_else_holds_parts(spark):
    rng = random.Random(9)
    fill = lambda n: ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]
    docs = {}
    for i in range(100):
        passage = fill(60)
        edited = passage[:30] + fill(1) + passage[31:]
        docs |= {i: fill(60) + passage[:32] + fill(60), 1000 + i: fill(60) + passage[28:] + fill(60)}
        docs |= {2000 + i: fill(60) + passage + fill(60), 3000 + i: fill(60) + edited + fill(60)}
    found = repeated_passages(spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()], "doc_id long, text string")).collect()
    pairs = {tuple(sorted((r["doc_id"], r["twin_id"]))) for r in found}
    assert pairs <= {(2000 + i, 3000 + i) for i in range(100)} and len(pairs) >= 98


def test_links_join_all_labels_that_agree():
    rng = np.random.default_rng(5)
    fresh = lambda n: rng.integers(0, 2**32, n, dtype=np.uint32)
    passage, line = fresh(50), fresh(20)
    edited = [np.concatenate((passage[:a], fresh(5), passage[a + 5 :])) for a in range(5, 45, 5)]
    texts = [np.concatenate((fresh(10), t, fresh(10))) for t in [passage, *edited]] + [np.concatenate((fresh(20), line, fresh(20))) for _ in range(30)]
    found = list(links_between(np.arange(len(texts)), texts, 46, 37))
    assert len(found) == 8 and {i for pair in found for i in pair} == set(range(9))
    assert not list(links_between(np.repeat([3, 4], [9, 30]), texts, 46, 37))
