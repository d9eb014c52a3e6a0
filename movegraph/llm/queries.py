"""Corpus jobs over the tables of a folder: one function ``(spark, data_dir)`` each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from movegraph.llm import decontamination, html, language, licences, merkle, mixing, passages, repeats, sharding, simhash


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash and the smallest document id of its group of near copies."""
    found = simhash.near_duplicate_groups(table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from every document, by source weights 5, 2, 1."""
    mixed = mixing.mix_sources(table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by id, from which nothing is learnt."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled documents that are not held out."""
    docs = table(spark, data_dir, "documents")
    model = language.learn_languages(docs.filter(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language.identify(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or edited."""
    return decontamination.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edited form, with their likeness.

    The edited form ends in the beginning of the next document instead of its
    own second half, to show how the fingerprint follows an edit.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    tree = merkle.with_next(merkle.with_tree(docs), "doc_id", ["text", "leaves", "root"], F.xxhash64("text"))
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = tree.withColumn("edited", F.concat(F.substring("text", F.lit(1), F.char_length("text") - half), F.substring("next.text", F.lit(1), half)))
    both = merkle.with_tree(edited, "edited", "edited_")
    return both.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        merkle.fingerprint(F.col("root"), F.col("leaves")).alias("fingerprint"),
        merkle.fingerprint(F.col("edited_root"), F.col("edited_leaves")).alias("edited_fingerprint"),
        merkle.likeness(F.col("root"), F.col("leaves"), F.col("edited_root"), F.col("edited_leaves")).alias("near_edited"),
        merkle.likeness(F.col("root"), F.col("leaves"), F.col("next.root"), F.col("next.leaves")).alias("near_next"),
        merkle.changed_sections(F.col("sections"), F.col("edited_sections")).alias("edited_at"),
    )


def near_duplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share, word for word or nearly."""
    return passages.repeated_passages(table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once."""
    found = repeats.remove_repeats(table(spark, data_dir, "documents"))
    lengths = F.transform("removed", lambda s: s["end"] - s["start"])
    return found.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", html.main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in one of 16 shards whose row counts differ by one at most."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )
    placed = sharding.assign_shards(docs, "doc_id", 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document, with their labels and places."""
    found = licences.find_licences(table(spark, data_dir, "documents"))
    names = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    at = F.col("phrases.word")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(at).alias("first_word"),
        F.array_max(at).alias("last_word"),
        names(F.col("phrases.label")).alias("base_labels"),
        names(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.score"), F.lit(0.0))).alias("score"),
    )
