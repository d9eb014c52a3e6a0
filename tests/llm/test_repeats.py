import random
from collections import Counter

import pytest

from movegraph.llm import repeats


def by_counting(texts, length):
    """Removed spans from the count of every string of the length."""
    counts = Counter(t[p : p + length] for t in texts for p in range(len(t) - length + 1))
    for t in texts:
        covered = set()
        for p in range(len(t) - length + 1):
            if counts[t[p : p + length]] > 1:
                covered.update(range(p, p + length))
        yield bytes(b for i, b in enumerate(t) if i not in covered), sum(i not in covered or i + 1 not in covered for i in covered if i + 1 not in covered)


@pytest.mark.parametrize(("together", "piece"), [(2_048, 1 << 20), (1, 64)])
def test_removes_what_counting_every_string_finds(spark, monkeypatch, together, piece):
    monkeypatch.setattr(repeats, "TOGETHER", together)
    monkeypatch.setattr(repeats, "PIECE", piece)
    rng = random.Random(together)
    letters = lambda n: "".join(rng.choices("abé", k=n))
    shared = [letters(n) for n in (19, 20, 21, 45, 90)]
    texts = [letters(rng.randint(0, 60)) + rng.choice(shared) + letters(rng.randint(0, 30)) + rng.choice(shared) for _ in range(60)]
    edited = [shared[4][:k] + "x" + shared[4][k + 1 :] for k in range(0, 90, 7)]
    texts += edited + ["a" * 70, "ab" * 40, "", None, shared[3], shared[3]]
    rows = [(None if i % 9 == 0 else i, t, "clash") for i, t in enumerate(texts)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, row string"), 20).collect()
    data = [(t or "").encode() for t in texts]
    expected = sorted(((t, k, n) for t, (k, n) in zip(data, by_counting(data, 20))))
    assert sorted((((r["text"] or "").encode(), bytes(r["kept"]), len(r["removed"])) for r in found)) == expected


def test_no_rows(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
