"""Connected components of large graphs by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movegraph.llm.storage import stored


def _to_smallest(pairs: DataFrame, only_larger: bool) -> DataFrame:
    """Hang the neighbours ``v`` of each ``u`` onto the smallest of ``u`` and its neighbours.

    Minima are aggregated before the join back, so a node with very many
    neighbours is split by adaptive execution rather than gathered.
    """
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    hung = pairs.join(least, "u")
    if only_larger:
        return hung.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return hung.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.select("u", F.col("m").alias("v")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges (a, b)``; the root is the component's smallest node.

    Rounds grow with the logarithm of the longest path. Each round is written
    to the shared folder, so the plan stays short and lost executors cost one
    round at most. Repeated edges, loops and an empty table are fine.
    """
    pairs = edges.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    pairs, before = stored(pairs, "edges"), None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both, only_larger=True).filter("u <> v").distinct()
        small = _to_smallest(large, only_larger=False).filter("u <> v").distinct()
        pairs = stored(small, "edges")
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        pairs.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )
