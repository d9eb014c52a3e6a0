"""Hard negatives: rows of another label that an anchor scores nearly as high as its own.

Scores are inner products of whole numbers, so they are exact. Vectors lie in
buckets of one label and like length. A score of at least ``t`` with a bucket's
vectors asks for a certain least angle, and so for a range of values in each
coordinate. The ranges of an anchor's largest coordinates are looked up in the
bucket's sorted coordinate lists; only vectors in all of them are scored.
Thresholds rise as better rows are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from movegraph.llm.storage import stored

FOCUS = 3  # coordinates whose lists are intersected
BUCKET = 2_048  # vectors with shared coordinate lists
REGION = 8_192  # vectors that meet a pack of anchors in one task
PACK = 4_096  # anchors


def matrix(vectors: list[np.ndarray], width: int = 0) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    found = np.zeros((len(vectors), max([width, *map(len, vectors)])))
    for row, v in zip(found, vectors):
        row[: len(v)] = v
    return found


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, smaller ids first among equals."""
    at = np.arange(len(scores))
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


class Bucket:
    """Vectors of one label, with a sorted list of each coordinate of their directions."""

    def __init__(self, label: int, ids: bytes, vectors: bytes):
        self.label, self.ids = label, np.frombuffer(ids, np.int64)
        self.vectors = np.frombuffer(vectors).reshape(len(self.ids), -1)
        lengths = np.linalg.norm(self.vectors, axis=1)
        self.longest = lengths.max()
        directions = self.vectors / np.maximum(lengths, 1e-9)[:, None]
        self.order = np.argsort(directions, axis=0)
        self.sorted = np.take_along_axis(directions, self.order, axis=0)

    def candidates(self, anchor: np.ndarray, length: float, least: float) -> np.ndarray | slice:
        """Rows that may score ``least`` or more with the anchor."""
        if least <= 0:
            return slice(None)
        if length * self.longest < least:
            return slice(0)
        angle = np.arccos(least / (length * self.longest)) + 1e-6
        width = min(len(anchor), self.sorted.shape[1])
        found, lists = None, 0
        for f in np.argsort(-np.abs(anchor[:width]))[:FOCUS]:
            own = np.arccos(np.clip(anchor[f] / length, -1, 1))
            low = np.searchsorted(self.sorted[:, f], np.cos(min(np.pi, own + angle)) - 1e-9)
            high = np.searchsorted(self.sorted[:, f], np.cos(max(0, own - angle)) + 1e-9, "right")
            if high - low < len(self.ids):
                found = np.zeros(len(self.ids), np.int8) if found is None else found
                found[self.order[low:high, f]] += 1
                lists += 1
        return slice(None) if found is None else np.flatnonzero(found == lists)

    def scores(self, anchor: np.ndarray, length: float, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of all rows that score ``least`` or more."""
        rows, width = self.candidates(anchor, length, least), min(len(anchor), self.vectors.shape[1])
        found = self.vectors[rows, :width] @ anchor[:width]
        good = found >= least
        return self.ids[rows][good], found[good]


class Leaders:
    """The best rows so far with scores from ``low`` to ``high``."""

    def __init__(self, k: int, low: float = -np.inf, high: float = np.inf):
        self.k, self.low, self.high = k, low, high
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0)

    @property
    def least(self) -> float:
        return self.scores[-1] if len(self.scores) == self.k else self.low

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = (scores >= self.least) & (scores <= self.high)
        if good.any():
            ids, scores = np.concatenate([self.ids, ids[good]]), np.concatenate([self.scores, scores[good]])
            at = best(scores, ids, self.k)
            self.ids, self.scores = ids[at], scores[at]


def in_buckets(rows: DataFrame, regions: int) -> DataFrame:
    """One row per bucket: vectors of one label that follow each other by length."""

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for (region, label), mine in batch.groupby(["region", "label"]):
                for i in range(0, len(mine), BUCKET):
                    part = mine[i : i + BUCKET]
                    out.append((region, label, part["length"].max(), part["id"].to_numpy(np.int64).tobytes(), matrix(part["vector"].tolist()).tobytes()))
            yield pd.DataFrame(out, columns=["region", "label", "longest", "ids", "vectors"])

    order = ["label", F.desc("length"), "id"]
    spread = rows.repartitionByRange(regions, *order).sortWithinPartitions(*order).withColumn("region", F.spark_partition_id())
    return spread.mapInPandas(fill, "region int, label long, longest double, ids binary, vectors binary")


def mine_hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256
) -> DataFrame:
    """The best-scored rows of other labels, for each anchor and each of its best rows of its own.

    ``vectors`` has ``vec_id, label, embedding``; ``anchor`` says which rows are
    anchors. A component ``x`` counts as ``floor(scale * x)`` and should stay
    below a million. An anchor's positives are its ``positives`` highest-scored
    other rows of the same label; the negatives of each score from ``low`` to
    ``high`` per cent of the positive. Ties go to the smaller id. Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows without id, label or vector, or with a component that is null or not
    finite, take no part; shorter vectors count as ending in zeros. Rows with one
    id are never each other's positives, and only the first of them by label and
    vector is an anchor. Other columns are ignored, and an
    empty table gives an empty result.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = usable.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
        F.coalesce(anchor, F.lit(False)).alias("asks"),
    ).withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)))
    n, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    regions, packs = max(1, ceil(n / REGION)), max(1, ceil(asking / PACK))
    buckets = stored(in_buckets(rows, regions), "vector-buckets")
    regions = (buckets.agg(F.max("region")).first()[0] or 0) + 1
    tasks = min(packs * regions, 8 * rows.sparkSession.sparkContext.defaultParallelism)
    asks = rows.filter("asks").groupBy("id").agg(F.min(F.struct("label", "vector", "length")).alias("anchor"))
    anchors = asks.select("id", "anchor.*", F.pmod(F.xxhash64("id"), F.lit(packs)).cast("int").alias("pack"))

    def search(asked: DataFrame, leaders, schema: str, own_label: bool) -> DataFrame:
        """Meet packs of anchors with regions of vectors, in tasks of bounded size."""

        def meet(asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
            wanted = [leaders(row) for row in asked.itertuples()]
            asked_vectors = matrix(asked["vector"].tolist()) if len(asked) else ()
            for b in found.sort_values("longest", ascending=False).itertuples() if len(asked) else ():
                bucket = Bucket(b.label, b.ids, b.vectors)
                for own, label, length, vector, boards in zip(asked["id"], asked["label"], asked["length"], asked_vectors, wanted):
                    if (label == bucket.label) == own_label:
                        ids, scores = bucket.scores(vector, length, min(board.least for _, _, board in boards))
                        if own_label:
                            ids, scores = ids[ids != own], scores[ids != own]
                        for _, _, board in boards:
                            board.add(ids, scores)
            out = [
                (own, positive, score, i, int(s))
                for own, boards in zip(asked["id"], wanted)
                for positive, score, board in boards
                for i, s in zip(board.ids, board.scores)
            ]
            return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "id", "score"])[schema.replace(" long", "").split(", ")]

        # New names for both sides' common columns, so that Spark can tell them apart.
        everywhere = buckets.toDF(*buckets.columns).withColumn("pack", F.explode(F.sequence(F.lit(0), F.lit(packs - 1))))
        sides = [side.repartition(tasks, "pack", "region").groupBy("pack", "region") for side in (asked, everywhere)]
        return sides[0].cogroup(sides[1]).applyInPandas(meet, schema)

    # Anchors go only to regions that hold their label.
    homes = buckets.select("region", "label").distinct()
    own = search(anchors.join(homes, "label"), lambda row: [(0, 0, Leaders(positives))], "anchor_id long, id long, score long", True)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    chosen = own.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= positives)
    chosen = chosen.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("id", "score")).alias("positives"), F.min("score").alias("least")
    )
    # Anchors go only to regions with vectors long enough for their lowest threshold.
    longest = buckets.groupBy("region").agg(F.max("longest").alias("longest"))
    asked = anchors.join(stored(chosen, "positives"), "id").withColumn("region", F.explode(F.sequence(F.lit(0), F.lit(regions - 1))))
    asked = asked.join(longest, "region").filter(F.col("length") * F.col("longest") * 100 >= F.col("least") * low - 1).drop("longest")

    def bands(row) -> list[tuple[int, int, Leaders]]:
        return [(p["id"], p["score"], Leaders(negatives, -(-p["score"] * low // 100), p["score"] * high // 100)) for p in row.positives]

    found = search(asked, bands, "anchor_id long, positive_id long, positive_score long, id long, score long", False)
    within = (F.col("score") * 100).between(F.col("positive_score") * low, F.col("positive_score") * high)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    ranked = found.filter(within).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
