"""Shards by consistent hashing with bounded loads.

Shards own virtual nodes on a ring of hash cells. A row belongs to the shard
of the next node clockwise; when that shard is full, the row goes on clockwise
to the next shard with room. Without slack every shard is filled exactly, so
row counts differ by one at most. Only the rows that overflow, and those near
a new shard's nodes, move when a shard is added.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL_BITS = 14
VIRTUAL_NODES = 128


def ring_owners(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[int]:
    """The shard that owns each cell of the ring."""
    cells = 1 << CELL_BITS
    nodes: dict[int, int] = {}
    for shard in range(shards):
        for replica in range(virtual_nodes):
            nodes.setdefault(zlib.crc32(f"{shard}/{replica}".encode()) >> (32 - CELL_BITS), shard)
    owners, owner = [0] * cells, nodes[min(nodes)]
    for cell in reversed(range(cells)):
        owner = nodes.get(cell, owner)
        owners[cell] = owner
    return owners


def fill_ring(counts: dict[int, int], owners: list[int], slack: float = 0.0) -> list[dict[str, int]]:
    """Which ranks of each cell go to which shard, and from which slot on.

    The work depends on the number of cells, not on the rows they hold.
    """
    shards, total, cells = max(owners) + 1, sum(counts.values()), len(owners)
    room = [total // shards + (s < total % shards) + int(slack * total / shards) for s in range(shards)]
    used = [0] * shards
    pieces: list[dict[str, int]] = []
    waiting = [(cell, cell, 0, n) for cell, n in sorted(counts.items())]
    while waiting:
        overflow = []
        for at, cell, low, high in waiting:
            shard = owners[at]
            taken = min(room[shard] - used[shard], high - low)
            if taken:
                pieces.append({"cell": cell, "low": low, "high": low + taken, "shard": shard, "slot": used[shard]})
                used[shard] += taken
            if low + taken < high:
                overflow.append((at, cell, low + taken, high))
        waiting = []
        for at, cell, low, high in overflow:
            while used[owners[at]] >= room[owners[at]]:
                at = (at + 1) % cells
            waiting.append((at, cell, low, high))
    return pieces


def assign_shards(rows: DataFrame, key: str, shards: int, slack: float = 0.0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    All other columns stay; input columns named ``shard`` or ``slot`` are
    replaced. Rows with a null key are placed by a hash of the whole row, so
    many of them do not meet in one cell. Rows that repeat a key are placed
    one by one like any others. An empty table gives an empty result.
    """
    rows = rows.drop("shard", "slot")
    whole = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns])
    place = F.when(F.col(key).isNull(), whole).otherwise(F.xxhash64(key))
    columns = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(rows.columns)]
    placed = rows.select(*columns, place.alias("place"), whole.alias("whole")).withColumn(
        "cell", F.shiftrightunsigned("place", 64 - CELL_BITS).cast("int")
    )
    # At most one row per cell of the ring reaches the driver.
    counts = {r["cell"]: r["count"] for r in placed.groupBy("cell").count().collect()}
    pieces = json.dumps(fill_ring(counts, ring_owners(shards), slack))
    schema = "array<struct<cell:int,low:bigint,high:bigint,shard:int,slot:bigint>>"
    table = rows.sparkSession.range(1).select(F.inline(F.from_json(F.lit(pieces), schema)))
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("place", "whole")).cast("long") - 1
    # The broadcast table has a few rows per cell of the ring, whatever the input.
    joined = placed.withColumn("rank", rank).alias("r").join(
        F.broadcast(table).alias("p"),
        (F.col("r.cell") == F.col("p.cell")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")),
    )
    return joined.select(
        *[F.col(f"c{i}").alias(c) for i, c in enumerate(rows.columns)],
        F.col("shard"),
        (F.col("slot") + F.col("rank") - F.col("low")).alias("slot"),
    )
