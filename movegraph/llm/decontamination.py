"""Benchmark decontamination by seeds and local alignment.

Word n-grams of the test items are looked up in the corpus. One that few items
have is a seed by itself, wherever it occurs: an edited copy may have kept no
other. One that many items share, such as a stock phrase, is a seed only
together with a shorter run near it that few items have. So a common phrase
does not bring every text together with every item. Passages that share a seed
with an item are aligned with it word by word (Smith-Waterman), which also
scores edited copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movegraph.llm.storage import stored
from movegraph.llm.words import gram_hashes, normalized

FILTER_BITS = 24
MISMATCH, GAP = 0.25, 0.5
FEW = 8  # items that may share an n-gram that is rare
SHORT = (2, 3)  # words in the runs that go with a common n-gram


def filter_bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two places in the filter for each hash."""
    return hashes >> np.uint64(64 - FILTER_BITS), (hashes & np.uint64((1 << FILTER_BITS) - 1)) + np.uint64(1 << FILTER_BITS)


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """A filter of fixed size, however many hashes there are: a fuller one only lets more through."""
    one, two = F.shiftrightunsigned("gram", 64 - FILTER_BITS), F.col("gram").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) + (1 << FILTER_BITS)
    places = hashes.select(F.explode(F.array(one, two)).alias("bit")).distinct().toArrow()["bit"]
    table = np.zeros(2 << FILTER_BITS, bool)
    table[places.to_numpy()] = True
    return np.packbits(table)


def item_seeds(grams: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Seeds ``item_id, words, gram, at``, and the common n-grams that are none by themselves.

    A common n-gram and a short run make one seed, whose hash joins both. Items
    without a rare run keep their common n-grams.
    """
    known = grams.groupBy("gram").agg(F.countDistinct("item_id").alias("items"))
    counted = stored(grams.join(known, "gram"), "counted-grams")
    whole, rare = F.col("size") == size, F.col("items") <= FEW
    common = counted.filter(whole & ~rare).select("item_id", "words", "gram", "at")
    beside = counted.filter(~whole & rare).select("item_id", F.col("gram").alias("short")).distinct()
    joined = common.join(beside, "item_id", "left").withColumn("gram", F.coalesce(F.col("gram").bitwiseXOR(F.col("short")), "gram"))
    columns = ["item_id", "words", "gram", "at"]
    return counted.filter(whole & rare).select(*columns).unionByName(joined.select(*columns)), common.select("gram")


def align(passage: list[str], item: list[str]) -> tuple[float, int, int]:
    """Best local alignment of the item: score per item word, and the passage words it spans."""
    ids: dict[str, int] = {}
    text = np.array([ids.setdefault(w, len(ids)) for w in passage])
    steps = np.arange(len(text) + 1) * GAP
    row, best, end = np.zeros(len(text) + 1), 0.0, 0
    begin = np.arange(len(text) + 1)  # where the alignment that ends in a cell began
    first = 0
    for word in item:
        step = np.where(text == ids.get(word, -1), 1.0, -MISMATCH)
        diagonal, above = row[:-1] + step, row[1:] - GAP
        now = np.concatenate(([0.0], np.maximum(np.maximum(diagonal, above), 0.0)))
        origin = np.concatenate(([0], np.where(now[1:] == 0, np.arange(1, len(text) + 1), np.where(diagonal >= above, begin[:-1], begin[1:]))))
        raised = now + steps  # gaps along the passage: the best cell before, less the gap
        top = np.maximum.accumulate(raised)
        source = np.maximum.accumulate(np.where(raised == top, np.arange(len(top)), 0))
        row, begin = top - steps, origin[source]
        at = int(row.argmax())
        if row[at] > best:
            best, end, first = float(row[at]), at, int(begin[at])
    return best / max(1, len(item)), first, end


def find_leaks(docs: DataFrame, items: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id, item_id, similarity, first_word, end_word`` for each document that holds a test item.

    ``docs`` has ``doc_id, text``, ``items`` has ``item_id, text``; other columns
    are ignored. Words are compared in lower case without punctuation. Items
    of fewer than ``size`` words are too short to tell from chance and match
    nothing, and so do null and empty texts. An edited copy is found if it kept
    ``size`` words of the item in a row. A document that holds an item
    several times gives one row for each separate passage.
    """
    spark = docs.sparkSession

    def item_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["item_id"], batch["text"]):
                words = normalized(text)
                for n in (size, *SHORT) if len(words) >= size else ():
                    found = gram_hashes(words, n).view(np.int64)
                    yield pd.DataFrame({"item_id": item, "size": n, "at": np.arange(len(found)), "gram": found, "words": len(words)})

    known = items.filter("item_id is not null").select("item_id", "text")
    grams = known.mapInPandas(item_grams, "item_id long, size int, at int, gram long, words int")
    seeds, common = item_seeds(stored(grams, "item-grams"), size)
    seeds = stored(seeds, "seeds")
    longest = seeds.agg(F.max("words")).first()[0] or 0
    shared = spark.sparkContext.broadcast((hash_filter(seeds), hash_filter(common)))

    def seeds_in(words: list[str], held: np.ndarray, spread: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and places of what may be seeds: n-grams, and common ones with a short run near them."""

        def among(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
            one, two = filter_bits(hashes)
            return table[one] & table[two]

        found = gram_hashes(words, size)
        places = np.flatnonzero(among(held, found))
        hashes, at = [found[places]], [places]
        wide = np.flatnonzero(among(spread, found))
        for n in SHORT if len(wide) else ():
            short = gram_hashes(words, n)
            for i in range(0, len(wide), 4_096):
                part = wide[i : i + 4_096]
                near = np.clip(part[:, None] + np.arange(-longest, longest + 1), 0, len(short) - 1)
                both = found[part][:, None] ^ short[near]
                row, column = np.nonzero(among(held, both))
                hashes.append(both[row, column])
                at.append(part[row])
        places = np.concatenate(at)
        order = np.argsort(places, kind="stable")
        return np.concatenate(hashes)[order], places[order]

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, spread = (np.unpackbits(table).view(bool) for table in shared.value)
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                words = normalized(text)
                found, hits = seeds_in(words, held, spread)
                if not len(hits):
                    continue
                cuts = np.flatnonzero(np.diff(hits) > 2 * longest) + 1
                for part, seeded in zip(np.split(hits, cuts), np.split(found, cuts)):
                    low = max(0, int(part[0]) - longest)
                    end = int(part[-1]) + size + longest
                    out.append((doc, low, " ".join(words[low:end]), seeded.view(np.int64).tolist(), (part - low).tolist()))
            yield pd.DataFrame(out, columns=["doc_id", "low", "passage", "grams", "places"])

    found = docs.filter("doc_id is not null").select("doc_id", "text").mapInPandas(
        passages, "doc_id long, low int, passage string, grams array<long>, places array<int>"
    )
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "passages")
    hits = found.select("row", F.explode(F.arrays_zip("grams", "places")).alias("hit")).select("row", F.col("hit.grams").alias("gram"), F.col("hit.places").alias("place"))
    pairs = stored(
        hits.join(seeds, "gram").groupBy("row", "item_id").agg(
            F.min(F.col("place") - F.col("at")).alias("first"), F.max(F.col("place") - F.col("at") + F.col("words")).alias("last")
        ),
        "pairs",
    )

    @F.pandas_udf("similarity double, first_word int, end_word int")
    def aligned(passage: pd.Series, item: pd.Series, first: pd.Series, last: pd.Series) -> pd.DataFrame:
        out = []
        for text, test, low, high in zip(passage, item, first, last):
            words = normalized(test)
            low = max(0, low - len(words) // 2)
            score, begin, end = align(text.split(" ")[low : high + len(words) // 2], words)
            out.append((score, low + begin, low + end))
        return pd.DataFrame(out, columns=["similarity", "first_word", "end_word"])

    return (
        pairs.join(found.select("row", "doc_id", "low", "passage"), "row")
        .join(known.select("item_id", F.col("text").alias("item")), "item_id")
        .withColumn("a", aligned("passage", "item", "first", "last"))
        .filter(F.col("a.similarity") >= similarity)
        .select("doc_id", "item_id", F.col("a.similarity"), (F.col("low") + F.col("a.first_word")).alias("first_word"), (F.col("low") + F.col("a.end_word")).alias("end_word"))
    )
