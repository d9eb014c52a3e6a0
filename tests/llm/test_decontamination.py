import random

import movegraph.llm.decontamination as decontamination
from movegraph.llm.decontamination import align, find_leaks


def reference_alignment(passage, item):
    """Smith-Waterman cell by cell."""
    best, above = 0.0, [0.0] * (len(passage) + 1)
    for w in item:
        row = [0.0]
        for j, v in enumerate(passage):
            row.append(max(0.0, above[j] + (1 if v == w else -0.25), above[j + 1] - 0.5, row[j] - 0.5))
        best, above = max(best, *row), row
    return best / len(item)


def test_alignment_cell_by_cell():
    rng = random.Random(1)
    for _ in range(100):
        passage, item = ([rng.choice("abcd") for _ in range(rng.randint(1, 30))] for _ in range(2))
        assert abs(align(passage, item)[0] - reference_alignment(passage, item)) < 1e-9


def test_finds_copies_and_edited_copies_only(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    fill = lambda n: [word() for _ in range(n)]
    items = [(i, fill(40)) for i in range(5)]
    edited = items[1][1][:12] + [word()] + items[1][1][13:25] + items[1][1][26:]
    docs = [
        (1, fill(300) + items[0][1] + fill(20)),
        (2, edited),
        (3, fill(400)),
        (4, items[2][1][:15] + fill(100)),  # too little of the item
        (5, items[3][1] + fill(500) + items[3][1]),
    ]
    rows = [(i, " ".join(w)) for i, w in docs] + [(6, None), (7, ""), (None, " ".join(items[0][1]))]
    tests = [(i, ", ".join(w).upper()) for i, w in items] + [(8, "too short"), (9, None)]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(tests, "item_id long, text string")).collect()
    spans = sorted((r["doc_id"], r["item_id"], r["first_word"], r["end_word"]) for r in found)
    assert spans == [(1, 0, 300, 340), (2, 1, 0, 39), (5, 3, 0, 40), (5, 3, 540, 580)]
    assert find_leaks(spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_finds_an_edited_copy_beside_a_whole_one(spark):
    item = "ab cd ef gh ij kl mn op qr st uv wx yz ba dc".split()
    edited = [*item[:5], "new", *item[6:11], "new", *item[12:]]
    docs = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(edited))], "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert sorted(r["doc_id"] for r in found) == [1, 2]


def test_a_common_phrase_hides_no_leak_and_pairs_no_strangers(spark, monkeypatch):
    # Made-up items that all begin with one stock phrase, and texts that all hold it.
    rng = random.Random(12)
    fill = lambda n: ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]
    phrase = fill(12)
    items = {i: phrase + fill(rng.randint(5, 30)) for i in range(60)}
    items |= {100 + i: phrase[: 10 + i % 3] for i in range(12)}  # nothing but the phrase
    docs = {}
    for i in range(120):
        copy = list(items[i % 60])
        for at in rng.sample(range(len(copy)), int(0.16 * len(copy)) if i % 2 else 0):
            copy[at] = fill(1)[0]
        docs[i] = fill(rng.randint(0, 80)) + (copy if i < 60 else phrase) + fill(rng.randint(0, 80))
    compared = []
    whole = decontamination.stored
    monkeypatch.setattr(decontamination, "stored", lambda df, name: (compared.append(df.count()) if name == "pairs" else None, whole(df, name))[1])
    text = lambda rows: [(i, " ".join(w)) for i, w in rows.items()]
    found = find_leaks(spark.createDataFrame(text(docs), "doc_id long, text string"), spark.createDataFrame(text(items), "item_id long, text string"))
    want = {(d, i) for d, words in docs.items() for i, item in items.items() if reference_alignment(words, item) >= 0.8}
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == want and len(want) > 1_200
    assert compared and compared[0] < len(want) + 200  # of 8,640 pairs that share the phrase
