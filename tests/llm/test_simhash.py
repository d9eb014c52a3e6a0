import itertools
import random

import numpy as np
import pytest
import xxhash

from movegraph.llm import simhash


def bitwise(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    parts = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \t", "One", "one TWO", "a b c", "É a b c\x0bd e f É a", "x y z " * 50])
def test_fingerprint_bit_by_bit(text):
    assert simhash.text_fingerprint(text) == bitwise(text)


def test_some_mask_leaves_out_any_three_bits():
    for bits in (list(range(64)), list(range(0, 64, 2))):
        masks = simhash.covering_masks(bits, 3)
        for off in itertools.combinations(bits, 3):
            gone = sum(1 << b for b in off)
            assert any(not m & gone for m in masks)


def groups(values, radius=3):
    """Components by comparing every pair."""
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in itertools.combinations(values, 2):
        if (a ^ b).bit_count() <= radius:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    out = {}
    for v in values:
        out.setdefault(find(v), set()).add(v)
    return sorted(map(sorted, out.values()))


@pytest.mark.parametrize("direct", [4, 2048])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, direct):
    monkeypatch.setattr(simhash, "DIRECT", direct)
    rng = random.Random(direct)
    values = {rng.getrandbits(64) for _ in range(200)}
    for center in list(values)[:8]:  # neighbours near and just beyond the radius, in chains
        for _ in range(40):
            for b in rng.sample(range(64), rng.choice([1, 2, 3, 4, 5])):
                center ^= 1 << b
            values.add(center)
    values = sorted(values)
    frame = spark.createDataFrame([(int(np.uint64(v).astype(np.int64)),) for v in values], "value long")
    links = [(r["a"] % 2**64, r["b"] % 2**64) for r in simhash.near_links(frame).collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    found = {v: {v} for v in values}
    for a, b in links:
        if found[a] is not found[b]:
            found[a] |= found[b]
            for v in found[b]:
                found[v] = found[a]
    assert sorted({tuple(sorted(g)) for g in found.values()}) == [tuple(g) for g in groups(values)]


def test_documents_get_the_smallest_id_they_reach(spark):
    long = " ".join(f"word{i}" for i in range(400))
    rows = [(9, long, 1), (4, long + " end", 1), (7, None, 1), (8, " ", 1), (None, long, 1), (2, "quite different words here", 1), (9, long, 1)]
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, fingerprint int"))
    got = sorted(((r["doc_id"] or 0), r["component_id"]) for r in found.collect())
    assert got == [(0, 4), (2, 2), (4, 4), (7, 7), (8, 7), (9, 4), (9, 4)]
    assert simhash.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"word{i}" for i in range(400))
    rows = [
        (9, long, "a"), (4, long + " end", "b"), (4, "another text under the same id", "c"), (None, long, "d"),
        (None, "only known without an id", "e"), (None, "only known without an id", "e"), (7, None, "f"), (8, "", None),
    ]
    kept = simhash.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, name string"))
    assert kept.columns == ["doc_id", "text", "name"]
    assert sorted(r["name"] for r in kept.collect()) == ["b", "c", "e", "f"]
    assert simhash.one_of_each_group(spark.createDataFrame([], "doc_id long, text string")).count() == 0
