"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation is an optional system turn followed by user and
assistant turns in alternation, or nothing. Each turn is kept, deleted or given
another role, and missing turns are inserted empty. Edits have costs, and the
cheapest repair is a shortest path through a graph whose nodes are a place in
the conversation and the last role written.

A path's length is one big integer. Its high digits are the cost, its low
digits the edits' letters from the first to the last, with zeros behind them.
So the least integer is the cheapest repair and, among equally cheap ones, the
first in the alphabet.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DELETE, REROLE, INSERT, CUT_OFF = 2, 1, 5, 5  # costs; the last is that of leaving a cut-off turn in
LETTERS = " DIKR"  # an edit's digit is its place here: delete, insert, keep, give another role
BITS = 3  # per letter
BLOCK = 256  # turns whose letters share one integer

# What was written last, and what may come next: after nothing or a system turn
# a user's, then an assistant's and a user's in turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = (None, "system", "user", "assistant")

# A turn as one number: its role, plus what is wrong with it.
CUT, USELESS = 4, 8
SPACE = " \t\n\v\f\r"


@lru_cache(maxsize=1 << 14)
def cheapest(turns: bytes, after: tuple[int, ...] | None) -> tuple[tuple[int, str], ...]:
    """Cost and letters of the best repair of ``turns`` from each node before them.

    ``after`` holds the costs of what follows the turns; without it they are the
    conversation's last. Letters beyond these turns need not be compared: the
    edits open to a node have different letters, so the first one decides.
    """
    low = BITS * 3 * (len(turns) + 1)  # up to two inserted turns beside each
    letters = (1 << low) - 1

    def then(letter: str, cost: int, rest: int) -> int:
        """The length of a path that starts with this edit."""
        return ((rest >> low) + cost << low) + (LETTERS.index(letter) << low - BITS) + ((rest & letters) >> BITS)

    def with_inserts(best: list[int]) -> list[int]:
        for _ in range(2):
            best = [min(v, then("I", INSERT, best[NEXT[node]])) for node, v in enumerate(best)]
        return best

    if after is None:
        never = 1 << low + 32
        best = with_inserts([0, never, never, 0])
    else:
        best = [cost << low for cost in after]
    for turn in reversed(turns):
        role, extra = turn & 3, CUT_OFF if turn & CUT else 0
        here = []
        for node in range(4):
            options = [then("D", DELETE, best[node])]
            if not turn & USELESS:
                if role and (role == NEXT[node] or (node == NOTHING and role == SYSTEM)):
                    options.append(then("K", extra, best[role]))
                if role != NEXT[node]:
                    options.append(then("R", REROLE + extra, best[NEXT[node]]))
            here.append(min(options))
        best = with_inserts(here)
    spelt = lambda v: "".join(LETTERS[v >> at & 7] for at in range(low - BITS, -1, -BITS)).rstrip()
    return tuple((v >> low, spelt(v & letters)) for v in best)


def written(audit: str, turns: Iterable[int], node: int = NOTHING) -> Iterator[tuple[str, int, int]]:
    """Follow the edits: letter, role after it, and the turn's number (-1 for inserted ones)."""
    at, turns = -1, iter(turns)
    for letter in audit:
        turn = -1
        if letter != "I":
            at, turn = at + 1, at + 1
            role = next(turns) & 3
        if letter != "D":
            node = role if letter == "K" else NEXT[node]
        yield letter, node, turn


def repair(turns: bytes) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a whole conversation."""
    parts = [turns[i : i + BLOCK] for i in range(0, len(turns), BLOCK)] or [b""]
    solved, after, base = [], None, 0
    for part in reversed(parts):
        found = cheapest(part, after)
        least = min(cost for cost, _ in found)
        base, after = base + least, tuple(cost - least for cost, _ in found)
        solved.append(found)
    audit, node = [], NOTHING
    for part, found in zip(parts, reversed(solved)):
        audit.append(found[node][1])
        for _, node, _ in written(found[node][1], part, node):
            pass
    return base + after[NOTHING], "".join(audit)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def ordered(turns: DataFrame) -> DataFrame:
    """Turns with their order in the conversation and, as one number, role and faults."""
    left = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACE))
    role = F.substring(F.coalesce("role", F.lit("")), 1, 1)
    return turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
        (
            F.when(role == "s", SYSTEM).when(role == "u", USER).when(role == "a", ASSISTANT).otherwise(0)
            + F.when(left == "", USELESS).when(F.right(left, F.lit(1)).isin(".", "!", "?"), 0).otherwise(CUT)
        ).alias("code"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


ORDER = [F.asc_nulls_first, F.asc, F.asc]


def together(df: DataFrame, *first: str) -> DataFrame:
    """Each conversation's rows one after another, in order, in one partition."""
    order = [by(c) for by, c in zip(ORDER, ("turn", "role", "text_hash"))]
    return df.repartition("conv_id").sortWithinPartitions("conv_id", *first, *order)


def repair_plans(turns: DataFrame) -> DataFrame:
    """What is wrong with every conversation, and the cheapest edits that mend it.

    Takes rows of ``conv_id, turn, role, text`` and returns for each ``conv_id``:
    ``gaps`` in the turn numbers, turns that are ``blank``, a ``duplicate`` of an
    earlier one or ``truncated`` (each turn counts once, in this order), pairs of
    neighbours with ``illegal`` roles, and the repair's ``cost`` and ``audit``
    (one letter per edit).

    Turns without a number come first; those with the same number are ordered by
    role and a hash of the text. Null texts are empty, null roles no role, and
    turns without a conversation make up one. Other columns are ignored. A
    conversation passes as a stream that keeps nine bytes of a turn, so even one
    with a large share of all turns fits a task.
    """

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for conv, rows in groupby(rows_of(batches), itemgetter(0)):
            codes, contents, numbers, low, high, last = bytearray(), array("q"), 0, None, 0, None
            for _, turn, _, _, code, content in rows:
                codes.append(code)
                contents.append(content)
                if turn is not None:
                    low, high = turn if low is None else low, turn
                    numbers += turn != last
                    last = turn
            marks = np.frombuffer(codes, np.uint8).copy()
            again = np.ones(len(marks), bool)
            again[np.unique(np.frombuffer(contents, np.int64), return_index=True)[1]] = False
            blank = (marks & USELESS) > 0
            marks[again] = marks[again] & 3 | USELESS
            roles = marks & 3
            pairs = np.isin(roles[:-1] * 4 + roles[1:], [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER])
            cost, audit = repair(marks.tobytes())
            gaps = 0 if low is None else high - low + 1 - numbers
            counts = (blank.sum(), (again & ~blank).sum(), ((marks & CUT) > 0).sum(), (~pairs).sum())
            out.append((conv, gaps, *map(int, counts), cost, audit))
            if len(out) == 10_000:
                yield batch_of(out)
                out = []
        yield batch_of(out)

    schema = StructType(turns.select("conv_id").schema.fields)
    for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"):
        schema.add(name, "long")
    schema.add("audit", "string")
    batch_of = batches_for(schema)
    small = ordered(turns).select("conv_id", "turn", "role", "text_hash", "code", F.xxhash64("role", "text").alias("content"))
    return together(small).mapInArrow(plan, schema)


def batches_for(schema: StructType) -> Callable[[list[tuple]], pa.RecordBatch]:
    arrow = to_arrow_schema(schema)
    return lambda rows: pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], f.type) for i, f in enumerate(arrow)], schema=arrow
    )


def edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """``conversation, role, text`` of every repaired turn from a plan followed by its turns."""
    for conv, mine in groupby(rows, itemgetter(0)):
        audit, node = next(mine)[1], NOTHING
        for letter in audit:
            role, code, text = (None, 0, "") if letter == "I" else next(mine)[2:5]
            if letter != "D":
                node = code & 3 if letter == "K" else NEXT[node]
                yield conv, role if letter == "K" else ROLES[node], text


def with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's plan, then its turns: no conversation is gathered to edit it."""
    rows = ordered(turns).withColumn("audit", F.lit(None).cast("string"))
    first = plans.select("conv_id", "audit")
    mixed = together(rows.unionByName(first, allowMissingColumns=True).withColumn("later", F.col("audit").isNull()), "later")
    return mixed.select("conv_id", "audit", "role", "code", "text")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that the plans leave, insert or give another role: ``conv_id, place, role, text``."""
    schema = StructType([*turns.select("conv_id").schema.fields]).add("place", "long").add("role", "string").add("text", "string")
    batch_of = batches_for(schema)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for conv, mine in groupby(edited(rows_of(batches)), itemgetter(0)):
            for place, (_, role, text) in enumerate(mine):
                out.append((conv, place, role, text))
                if len(out) == 1_000:
                    yield batch_of(out)
                    out = []
        yield batch_of(out)

    return with_plans(turns, plans).mapInArrow(edit, schema)


def repaired_hashes(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of every repaired conversation, written as lines ``role:text``.

    Conversations of which nothing is left have no row.
    """
    schema = StructType([*turns.select("conv_id").schema.fields]).add("sha256", "string")
    batch_of = batches_for(schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for conv, mine in groupby(edited(rows_of(batches)), itemgetter(0)):
            sha = hashlib.sha256()
            for i, (_, role, text) in enumerate(mine):
                sha.update(f"{chr(10) if i else ''}{role}:{text}".encode())
            out.append((conv, sha.hexdigest()))
            if len(out) == 10_000:
                yield batch_of(out)
                out = []
        yield batch_of(out)

    return with_plans(turns, plans).mapInArrow(digest, schema)
