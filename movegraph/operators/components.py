"""Connected groups of a graph of any size, by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def connected_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node, root`` for every row of ``nodes (node)``: the least node connected with it.

    ``links (a, b)`` go either way and may repeat; nodes may be of any type with
    an order. Each round, what points at a root follows that root, and roots hang
    on the least root next to any of their nodes, so paths shorten by halves.
    Rounds are written to the shared scratch folder; no task holds a group.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    roots = stored(nodes.select("node", F.col("node").alias("root")).distinct(), "roots")
    while True:
        above = roots.select(F.col("node").alias("up"), F.col("root").alias("top"))
        near = roots.join(above, F.col("root") == F.col("up")).select("node", F.col("root").alias("was"), F.col("top").alias("root"))
        seen = both.join(near, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("least"))
        lower = near.join(seen, F.col("node") == F.col("a"), "left").select("node", "was", F.least("root", "least").alias("root"))
        moved = lower.groupBy(F.col("was").alias("old")).agg(F.min("root").alias("to"))
        found = stored(lower.join(moved, F.col("was") == F.col("old")).select("node", "was", F.least("root", "to").alias("root")), "roots")
        roots = found.select("node", "root")
        if found.filter("root < was").isEmpty():
            return roots
