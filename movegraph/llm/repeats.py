"""Exact removal of long repeated strings, by prefix-free parsing.

A rolling hash picks an anchor for every start of a string of the given
length: the smallest hash in the string's first part. Starts with one anchor
form a phrase, so equal strings lie in phrases with equal anchors wherever
they occur. Phrases are counted in a dictionary: of one that occurs twice, all
starts are repeated. Only dictionary phrases that share their anchor's context
but differ elsewhere have their suffixes compared, each phrase once however
often it occurs, which keeps highly repetitive text cheap.

Suffixes are ordered by a hash of their first ``length`` bytes: equality, not
the alphabet, decides what is removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movegraph.llm.frames import in_batches
from movegraph.llm.storage import stored

BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
LOW = np.uint64(0xFFFFFFFF)
BYTES = np.random.Generator(np.random.PCG64(7)).integers(0, 2**64, 256, dtype=np.uint64)
PIECE = 1 << 18  # starts of a long text that are looked at together
TOGETHER = 2_048  # phrases with one context that are compared in one task


@lru_cache(maxsize=None)  # a few sizes: powers of two up to that of the longest piece
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (BASE, pow(BASE, -1, 2**64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


class Rolling:
    """Hashes of any substring of ``data``, equal for equal substrings."""

    def __init__(self, data: bytes):
        self.up, down = powers(1 << max(17, len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTES[np.frombuffer(data, np.uint8)] * down[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        found = (self.sums[end] - self.sums[start]) * self.up[start]
        return (found ^ (found >> np.uint64(32))) * MIX


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def phrases(data: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """First and last start, context and whole hash of each phrase of the text."""
    context = max(1, length * 3 // 8)
    for offset in range(0, len(data) - length + 1, PIECE):
        part = data[offset : offset + PIECE + length - 1]
        rolling, places = Rolling(part), np.arange(len(part) - context + 1)
        hashes = rolling(places, places + context)
        anchor = smallest_in_windows(hashes & ~LOW | places.astype(np.uint64), length - context + 1) & LOW
        cuts = np.flatnonzero(np.diff(anchor)) + 1
        first, last = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(anchor)])) - 1
        at = anchor[first].astype(np.int64)
        shape = ((at - first) * length + last - first).astype(np.uint64)
        yield first + offset, last + offset, hashes[at], rolling(first, last + length) ^ (shape * MIX)


def shared_starts(pieces: list[bytes], counts: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
    """Runs of starts (piece, first, last) whose string occurs again, in phrases that occur once."""
    sizes = np.array([len(p) for p in pieces])
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(pieces)), sizes - length + 1)
    starts = np.concatenate([np.arange(b, b + s - length + 1) for b, s in zip(begins, sizes)])
    _, group = np.unique(Rolling(b"".join(pieces))(starts, starts + length), return_inverse=True)
    again = (np.bincount(group, weights=counts[owner])[group] > 1) & (counts[owner] == 1)
    found = np.flatnonzero(again)
    if len(found):
        for run in np.split(found, np.flatnonzero((np.diff(found) > 1) | np.diff(owner[found]).astype(bool)) + 1):
            piece = int(owner[run[0]])
            yield piece, int(starts[run[0]] - begins[piece]), int(starts[run[-1]] - begins[piece])


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that starts twice or more in the corpus.

    Returns ``doc_id``, ``text``, ``kept`` (the bytes left, which may cut a
    character) and ``removed`` (spans ``start, end`` in bytes). Both starts may
    lie in one document and overlap. Null texts are empty; null and repeated
    ids are treated like others, every row counting as a document.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from in_batches(
            {"row": np.full(len(first), row), "first": first, "last": last, "context": context.view(np.int64), "whole": whole.view(np.int64)}
            for batch in batches
            for row, text in zip(batch["row"], batch["text"])
            for first, last, context, whole in phrases((text or "").encode(), length)
        )

    place = "row long, first long, last long"
    parsed = stored(keyed.select("row", "text").mapInPandas(parse, f"{place}, context long, whole long"), "phrases")
    # Read from a table, the contexts leave Spark free to split the join where one is everywhere.
    twice = stored(parsed.groupBy("context").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("context"), "contexts")
    repeated = stored(parsed.join(twice, "context"), "phrases")
    counted = repeated.groupBy("context", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "first", "last")).alias("at"))
    dictionary = stored(counted, "dictionary")
    kinds = dictionary.groupBy("context").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1")
    wanted = dictionary.join(kinds, "context").groupBy(F.col("at.row").alias("row")).agg(
        F.collect_list(F.struct("context", "n", "kinds", "at.first", "at.last")).alias("wanted")  # no more than the text has phrases
    )
    everywhere = repeated.join(dictionary.filter("n > 1").select("context", "whole"), ["context", "whole"]).select("row", "first", "last")

    # The same columns on both uses, so that Spark shuffles the texts once.
    texts = keyed.repartition("row")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row, text, asked in zip(batch["row"], batch["text"], batch["wanted"]):
                data = (text or "").encode()
                out += [(w["context"], w["n"], w["kinds"], row, w["first"], data[w["first"] : w["last"] + length]) for w in asked]
            yield pd.DataFrame(out, columns=["context", "n", "kinds", "row", "first", "piece"])

    pieces = texts.join(wanted, "row").select("row", "doc_id", "text", "wanted").mapInPandas(
        cut, "context long, n long, kinds long, row long, first long, piece binary"
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        row, first = group["row"].to_numpy(), group["first"].to_numpy()
        found = shared_starts(group["piece"].tolist(), group["n"].to_numpy(), length)
        return pd.DataFrame([(row[i], first[i] + a, first[i] + b) for i, a, b in found], columns=["row", "first", "last"])

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def of(context: int, n: int, row: int, first: int, piece: bytes) -> dict[str, np.ndarray]:
            starts = np.arange(len(piece) - length + 1)
            same = {name: np.full(len(starts), x) for name, x in (("context", context), ("n", n), ("row", row))}
            return same | {"suffix": Rolling(piece)(starts, starts + length).view(np.int64), "first": first + starts}

        yield from in_batches(of(*r) for batch in batches for r in zip(*(batch[c] for c in ("context", "n", "row", "first", "piece"))))

    some = pieces.filter(F.col("kinds") <= TOGETHER).groupBy("context").applyInPandas(compare, place)
    # Contexts with very many phrases are counted suffix by suffix, across tasks.
    many = pieces.filter(F.col("kinds") > TOGETHER).mapInPandas(suffixes, "context long, suffix long, n long, row long, first long")
    again = many.groupBy("context", "suffix").agg(F.sum("n").alias("total")).filter("total > 1").select("context", "suffix")
    spread = many.join(again, ["context", "suffix"]).select("row", "first", F.col("first").alias("last"))

    spans = everywhere.unionByName(some).unionByName(spread).groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("starts"))

    def strip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text, starts in zip(batch["doc_id"], batch["text"], batch["starts"]):
                data, removed = (text or "").encode(), []
                for first, last in sorted((s["first"], s["last"] + length) for s in (starts if starts is not None else ())):
                    if removed and first <= removed[-1][1]:
                        removed[-1][1] = max(removed[-1][1], last)
                    else:
                        removed.append([first, last])
                ends = [0, *(x for span in removed for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2]))
                out.append((doc, text, kept, [{"start": a, "end": b} for a, b in removed]))
            yield pd.DataFrame(out, columns=["doc_id", "text", "kept", "removed"]).astype({"doc_id": "Int64"})

    return texts.join(spans, "row", "left").select("row", "doc_id", "text", "starts").mapInPandas(
        strip, "doc_id long, text string, kept binary, removed array<struct<start:long,end:long>>"
    )
