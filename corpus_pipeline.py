"""Corpus preparation from raw documents to training shards.

Each stage takes what the one before it kept, and returns the columns of the
documents; the last one adds the shard and the place in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from movegraph.llm import decontamination, language, mixing, sharding, simhash
from movegraph.llm.queries import held_out, table
from movegraph.llm.storage import stored

SHARDS = 16


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language at all; fill in the language where none is given.

    Where no document tells a language, those with letters stay without one.
    Repeated rows are judged each for itself; an empty table stays empty.
    """
    model = language.learn_languages(docs.filter(~held_out(F.col("doc_id"))))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("__found", language.identify(docs, model)["lang"]).filter(F.col("__found") != language.UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "__found")).select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, once."""
    return simhash.one_of_each_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, edited or not.

    Documents are told apart by id and text, so one without an id is searched
    too, and one that shares its id with a dropped document stays.
    """
    own = F.xxhash64("doc_id", "text")
    leaks = decontamination.find_leaks(docs.select(own.alias("doc_id"), "text"), table(spark, sf_dir, "benchmark"))
    found = leaks.select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(found, own == F.col("leak"), "left_anti")


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights.

    Rows that repeat others count as documents of their own; an empty table
    stays empty.
    """
    mixed = mixing.mix_sources(docs).filter("copies > 0")
    return mixed.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*docs.columns)


def training_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents out to shards of equal row counts, repeated rows like others."""
    return sharding.assign_shards(docs, "doc_id", SHARDS)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_near_copies),
    ("decontamination", without_benchmarks),
    ("mixing", weighted_sources),
    ("sharding", training_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder, each written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
