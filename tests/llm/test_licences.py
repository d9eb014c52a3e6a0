import random
import re

from movegraph.llm.licences import NOTICES, PHRASES, find_licences

SCHEMA = "doc_id long, text string, word string"
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def every_place(text):
    """All places of the short phrases, by trying every word."""
    words = WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return len(words), sorted(
        (label, i) for label, phrase in PHRASES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
    )


def test_phrases_match_a_search_at_every_word(spark):
    # Made-up texts from words that nearly make up licence phrases.
    rng = random.Random(5)
    parts = ["CC", "by", "cc-by", "General", "public\n", "LICENSE,", "all", "rights", "reserved", "É", "the", "all rights reserved", "x_y"]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(200)] + [None, "", "   ", "cc by", "CC by " * 20_000]
    found = find_licences(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)).collect()
    assert len(found) == len(texts)
    for r in found:
        assert (r["n_words"], sorted((p["label"], p["word"]) for p in r["phrases"])) == every_place(texts[r["doc_id"]])


def test_notices_are_found_in_edited_wording_and_not_in_parts(spark):
    # Made-up files with licence notices.
    texts = [n.text for n in NOTICES]
    texts[2] = texts[2].replace("this software", "the Example Toolkit")
    others = ["permission is hereby granted free of charge", "version 3 of the gnu manual", "the public domain", None, ""]
    rows = [(i, f"Some file. {t} More text.", "") for i, t in enumerate(texts)] + [(100 + i, t, "") for i, t in enumerate(others)]
    found = {r["doc_id"]: r["notices"] for r in find_licences(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, n in enumerate(NOTICES):
        best = max(found[i], key=lambda x: x["score"])
        assert n.label in [x["label"] for x in found[i]] and 0.8 < best["score"] <= 1
    assert not any(found[100 + i] for i in range(len(others)))


def test_repeated_and_missing_ids_and_no_rows(spark):
    rows = [(1, "all rights reserved", ""), (1, "all rights reserved", ""), (None, "CC BY", "")]
    assert find_licences(spark.createDataFrame(rows, SCHEMA)).count() == 3
    assert find_licences(spark.createDataFrame([], SCHEMA)).count() == 0
