"""Mix sources to target weights by fitting word budgets exactly.

Documents are counted by exact length. Each source's target is met by whole
passes over the source, then by taking an even share of every length, and a
bounded knapsack over the length counts closes what is left of the budget.
Seeded hashes choose which documents of a length are taken.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPLITS = 256  # parts of one length, so that many equal documents do not meet in one task


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Weights repeat over the sources in code point order, null last. The targets
    share ``share`` times all words by weight; none exceeds ``most`` times its
    source, and the excess goes to the others by weight. One row per source
    passes through one task.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    # With the sources up to some point at their limit, the others share the rest;
    # the largest such level is the one at which no other exceeds its limit.
    level = (budget - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))
    )


def subset_sum(sizes: list[int], counts: list[int], budget: int) -> dict[int, int]:
    """How many of each size to take so that the sum comes closest to ``budget`` from below."""
    reach, steps, full = 1, [], (1 << (budget + 1)) - 1
    for size, count in zip(sizes, counts):
        if not 0 < size <= budget:
            continue
        left, part = min(count, budget // size), 1
        while left and not reach >> budget & 1:
            part = min(part, left)
            steps.append((size, part, reach))
            reach |= (reach << size * part) & full
            left, part = left - part, part * 2
        if reach >> budget & 1:
            break
    at, taken = reach.bit_length() - 1, {}
    for size, part, before in reversed(steps):
        if not before >> at & 1:
            taken[size] = taken.get(size, 0) + part
            at -= size * part
    return taken


def close_gap(size: np.ndarray, taken: np.ndarray, free: np.ndarray, rest: int) -> np.ndarray:
    """Change ``taken`` (documents of each size) so that its words grow by ``rest``, or as near as they can."""

    def some(counts: np.ndarray, budget: int) -> np.ndarray:
        found = subset_sum(size[::-1].tolist(), counts[::-1].tolist(), budget)
        return np.array([found.get(s, 0) for s in size.tolist()], np.int64)

    sign, need = (1, rest) if rest >= 0 else (-1, -rest)
    forward, back = (free, taken) if rest >= 0 else (taken, free)
    change = some(forward, need)
    larger = np.flatnonzero((forward > 0) & (size > need))
    if int((size * change).sum()) < need and len(larger):
        # Small documents do not suffice: move one that is too long, and others the opposite way.
        longer = -some(back, int(size[larger[0]]) - need)
        longer[larger[0]] += 1
        change = min(change, longer, key=lambda x: abs(int((size * x).sum()) - need))
    return taken + sign * change


def fit_lengths(lengths: pd.DataFrame) -> pd.DataFrame:
    """For one source: how often all documents of a size are taken, and how many of them once more."""
    lengths = lengths.sort_values("size", ignore_index=True)
    size, count = lengths["size"].to_numpy(np.int64), lengths["n"].to_numpy(np.int64)
    total, target, most = int((size * count).sum()), float(lengths["target"].iloc[0]), int(lengths["most"].iloc[0])
    passes = int(target // total) if total else 0
    budget = round(target - passes * total)
    extra = np.zeros(len(size), np.int64)
    if budget > 0:
        ends = np.floor(np.cumsum(count) * (budget / total) + 0.5).astype(np.int64)
        extra = np.minimum(np.diff(ends, prepend=0), count)
        rest, before = budget - int((size * extra).sum()), None
        while rest and (before is None or abs(rest) < before):
            before, last = abs(rest), extra
            extra = close_gap(size, extra, count * (most - passes) - extra, rest)
            rest = budget - int((size * extra).sum())
        if before is not None and abs(rest) > before:
            extra = last
    return lengths[["source_key", "size"]].assign(passes=passes + extra // count, extra=extra % count)


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Add ``size, source_size, target, copies`` to every document.

    ``copies`` (0 to ``most``) is how often the mix takes the document. Input
    columns of those names are replaced, all others stay. A null source is a
    source of its own; null and empty texts have size 0 and change no sum. The
    choice follows from ``doc_id``, the source and the length, so reruns agree;
    rows equal in all of these are told apart by a hash of the whole row.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    whole = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        # Null becomes a key no name can have, so joins need no null-safe comparison.
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source_key"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("order"),
        whole.alias("whole"),
    ).withColumn("part", F.pmod("order", F.lit(SPLITS)).cast("int"))
    keys = ["source_key", "size", "part"]
    parts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    lengths = parts.groupBy("source_key", "size").agg(F.sum("n").alias("n"))
    sizes = lengths.groupBy("source_key").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    named = sizes.withColumn("source", F.expr("if(source_key = '', null, substring(source_key, 2))"))
    targets = source_targets(named.select("source", "source_size"), weights, share, most).withColumn(
        "source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    ).drop("source")
    fitted = lengths.join(targets, "source_key").withColumn("most", F.lit(most)).groupBy("source_key").applyInPandas(
        fit_lengths, "source_key string, size long, passes long, extra long"
    )
    earlier = Window.partitionBy("source_key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    quota = (
        parts.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .join(fitted, ["source_key", "size"])
        .join(targets, "source_key")
        .select(*keys, "source_size", "target", "passes", (F.col("extra") - F.col("earlier")).alias("quota"))
    )
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("order", "whole"))
    return rows.join(quota, keys).select(
        "row.*", "size", "source_size", "target", (F.col("passes") + (rank <= F.col("quota")).cast("long")).alias("copies")
    )
