import hashlib
import random

from pyspark.sql import functions as F

from movegraph.llm import merkle
from movegraph.llm.queries import document_fingerprints


def test_edited_texts_and_likeness(spark, tmp_path):
    texts = ["First line. More of it.\nSecond line here.\nThird!", None, "ä", "", "First line. More of it.\nSecond line here.\nThird!", "One. Two. Three. Four. " * 30]
    ids = [3, 2000, 5000, 5001, 90_000, 90_001]
    rows = [(i, t) for i, t in zip(ids, texts)]
    spark.createDataFrame(rows[::-1], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in document_fingerprints(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    plain = [t or "" for t in texts]
    for k, (i, own) in enumerate(zip(ids, plain)):
        half = len(own) // 2
        edited = own[: len(own) - half] + plain[(k + 1) % len(plain)][:half]
        assert found[i]["n_chars"] == len(own)
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= found[i]["near_edited"] <= 1 and 0 <= found[i]["near_next"] <= 1
    assert found[3]["fingerprint"] == found[90_000]["fingerprint"] != found[90_001]["fingerprint"]
    assert found[2000]["fingerprint"] == found[5001]["fingerprint"]
    assert found[90_001]["near_edited"] > found[90_001]["near_next"] == 0


def test_an_edit_changes_its_section_and_no_later_one(spark):
    lines = [f"paragraph number {i}\n" for i in range(200)]
    edited = lines[:100] + ["an inserted paragraph\n"] + lines[100:]
    rows = merkle.with_tree(merkle.with_tree(spark.createDataFrame([("".join(lines), "".join(edited))], ["a", "b"]), "a", "a_"), "b", "b_")
    r = rows.select("a_sections", "b_sections", merkle.changed_sections(F.col("a_sections"), F.col("b_sections")).alias("at"), merkle.likeness(F.col("a_root"), F.col("a_leaves"), F.col("b_root"), F.col("b_leaves")).alias("near")).first()
    assert 1 <= len(r["at"]) <= 2 and len(r["b_sections"]) > 10
    assert 0.99 < r["near"] < 1


def test_next_row_over_nulls_repeats_and_no_rows(spark):
    schema = "doc_id long, text string"
    assert merkle.with_next(spark.createDataFrame([], schema), "doc_id", ["text"]).count() == 0
    rows = [(None, "n"), (1, "a"), (1, "a"), (1, "b"), (70_000_000, "c")]
    found = merkle.with_next(spark.createDataFrame(rows, schema), "doc_id", ["text"]).collect()
    assert len(found) == 5
    after = {r["text"]: r["next"]["text"] for r in found if r["doc_id"] != 1}
    assert after["c"] == "n" and after["n"] in "ab"


def test_next_row_of_hashed_ids_and_far_outliers(spark):
    rng = random.Random(9)
    ids = sorted({-(2**63), 2**63 - 1, 2**62, *range(3_000), *(rng.randrange(-(2**63), 2**63) for _ in range(3_000))})
    rows = spark.createDataFrame([(i, str(i), "x") for i in rng.sample(ids, len(ids))], "doc_id long, text string, before string")
    found = {r["doc_id"]: int(r["next"]["text"]) for r in merkle.with_next(rows, "doc_id", ["text"]).collect()}
    assert found == dict(zip(ids, ids[1:] + ids[:1])) and "before" in merkle.with_next(rows, "doc_id", ["text"]).columns


def test_long_texts_without_sentences_share_what_is_equal(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(1000)]
    text, same = " ".join(words), "word " * 300
    rows = [(text, "put before " + text), (text, text[: len(text) // 2] + same), (same, same[:700] + text), ("x" * 3000, "x" * 1500 + text), (text, text[:-1] + "!")]
    trees = merkle.with_tree(merkle.with_tree(spark.createDataFrame(rows, ["a", "b"]), "a", "a_"), "b", "b_")
    near = [r[0] for r in trees.select(merkle.likeness(F.col("a_root"), F.col("a_leaves"), F.col("b_root"), F.col("b_leaves"))).collect()]
    assert near[0] > 0.8 and near[1] > 0.3 and min(near) > 0 and near[4] < 1
