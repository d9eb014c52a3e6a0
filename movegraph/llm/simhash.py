"""SimHash near-duplicates by covering locality-sensitive hashing.

Every bit of a fingerprint gets a non-zero code of ``radius + 1`` bits, and
every non-zero vector of that length gives a mask: the bits whose code has an
odd inner product with it. For any ``radius`` bits some vector is orthogonal
to all their codes, so two fingerprints that differ in no more bits agree
under some mask. Pairs beyond the radius are told apart by counting bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movegraph.llm.components import connected_components
from movegraph.llm.storage import stored

BITS = 64
DIRECT = 2_048  # fingerprints of one bucket that are compared at once; larger buckets are masked again


def text_fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the word shingles of one text, repeats included; 0 without words."""
    words = text.encode().lower().split() if text else []  # bytes: only ASCII letters and white space count
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts.tolist(), ends[size - 1 :].tolist())], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for low in range(0, len(hashes), 65_536):
        part = hashes[low : low + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def simhash(text: Column, shingle: int = 3) -> Column:
    """The fingerprint as a signed 64-bit number."""

    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        found = np.fromiter((text_fingerprint(t, shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return run(text)


def covering_masks(bits: list[int], radius: int) -> list[int]:
    """Masks over the given bit positions that cover every ``radius`` of them."""
    codes = {bit: i % (2 ** (radius + 1) - 1) + 1 for i, bit in enumerate(bits)}
    return [
        sum(1 << bit for bit, code in codes.items() if (code & vector).bit_count() % 2)
        for vector in range(1, 2 ** (radius + 1))
    ]


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def spanning_links(prints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that join the fingerprints within the radius of each other, one fewer than each group has."""
    rest = prints.view(np.uint64)  # bits of negative numbers are counted by their absolute value
    while len(rest):
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            at = frontier.pop()
            near = np.bitwise_count(rest ^ at) <= radius
            if near.any():
                frontier.extend(rest[near])
                yield from ((int(at.view(np.int64)), x) for x in rest[near].view(np.int64).tolist())
                rest = rest[~near]


def _bucket_links(radius: int, direct: int | None):
    """Read rows sorted by bucket; emit links, or for buckets beyond ``direct`` each row as a link to itself."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket, held, large = None, [], False  # the bucket that may go on in the next batch
        out: list[tuple[int, int, int]] = []

        def close() -> None:
            if large:
                out.extend((bucket[0], x, x) for part in held for x in part.tolist())
            elif sum(map(len, held)) > 1:
                out.extend((bucket[0], a, b) for a, b in spanning_links(np.concatenate(held), radius))

        for batch in batches:
            if not len(batch):
                continue
            table, key, value = (batch[c].to_numpy() for c in ("mask", "key", "value"))
            cuts = np.flatnonzero((table[1:] != table[:-1]) | (key[1:] != key[:-1])) + 1
            starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(key)]))
            inner = ends - starts > 1
            inner[0] = inner[-1] = True
            for a, b in zip(starts[inner].tolist(), ends[inner].tolist()):
                if (int(table[a]), int(key[a])) != bucket:
                    close()
                    bucket, held, large = (int(table[a]), int(key[a])), [], False
                held.append(value[a:b])
                if direct and sum(map(len, held)) > direct:
                    large = True
                if large:
                    close()
                    held = []
            if out:
                yield pd.DataFrame(out, columns=["mask", "a", "b"])
                out = []
        close()
        yield pd.DataFrame(out, columns=["mask", "a", "b"])

    return run


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``a, b`` that connect the distinct fingerprints ``value`` lying within ``radius`` bits.

    A bucket with very many fingerprints is dealt out again by masks over the
    bits that it does not fix. Those sub-buckets leave at most 14 bits of 64
    free for a radius of 3, so each holds 16,384 fingerprints at most.
    """
    masks = covering_masks(list(range(BITS)), radius)

    def dealt(rows: DataFrame, options: Column) -> DataFrame:
        keyed = rows.select("value", F.explode(options).alias("o")).select("value", "o.mask", "o.key")
        return keyed.repartition("mask", "key").sortWithinPartitions("mask", "key")

    def option(i: int, mask: int, *more: Column) -> Column:
        return F.struct(F.lit(i).alias("mask"), F.xxhash64(F.col("value").bitwiseAND(F.lit(signed(mask))), *more).alias("key"))

    schema = "mask int, a long, b long"
    first = dealt(prints, F.array(*[option(i, m) for i, m in enumerate(masks)]))
    found = stored(first.mapInPandas(_bucket_links(radius, DIRECT), schema), "links")
    inner = []
    for i, mask in enumerate(masks):
        fixed = F.col("value").bitwiseAND(F.lit(signed(mask)))
        free = [bit for bit in range(BITS) if not mask >> bit & 1]
        options = [option(j, m, fixed, F.lit(i)) for j, m in enumerate(covering_masks(free, radius))]
        inner.append(F.when(F.col("mask") == i, F.array(*options)))
    large = found.filter("a = b").select("mask", F.col("a").alias("value"))
    second = dealt(large, F.coalesce(*inner)).mapInPandas(_bucket_links(radius, None), schema)
    return found.filter("a <> b").select("a", "b").unionByName(second.select("a", "b"))


def _grouped(prints: DataFrame, least: Column, radius: int) -> DataFrame:
    """``fingerprint, root, first`` for each distinct fingerprint; ``first`` is the least value among its rows."""
    distinct = prints.groupBy("fingerprint").agg(F.min(least).alias("first"))
    roots = connected_components(near_links(distinct.select(F.col("fingerprint").alias("value")), radius))
    return distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first"
    )


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id, fingerprint (long), component_id`` for every document.

    Documents are linked if their fingerprints differ in ``radius`` bits or
    fewer; ``component_id`` is the smallest ``doc_id`` that links reach. Null
    texts and texts without words have fingerprint 0. Null ids get the
    component of their text and name none. Rows that repeat an id are kept.
    """
    prints = stored(docs.select("doc_id", simhash(F.col("text"), shingle).alias("fingerprint")), "simhash")
    placed = _grouped(prints, F.col("doc_id"), radius)
    named = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = placed.join(named, "root").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest id stays.

    All columns are kept. Different texts under one id are told apart, so that
    none is lost to a repeated id. A document without an id stays only if its
    group has none with one. Rows with equal id and text count once.
    """
    name, content = F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.xxhash64("text")
    least = F.struct(F.col("name") == "", "doc_id", "name", "content")
    prints = docs.select("doc_id", name.alias("name"), content.alias("content"), simhash(F.col("text"), shingle).alias("fingerprint"))
    first = _grouped(stored(prints, "simhash"), least, radius).groupBy("root").agg(F.min("first").alias("first"))
    # Equal rows merge before the shuffle, so many copies of one do not meet in a task.
    others = F.to_json(F.struct(F.lit(0), *(c for c in docs.columns if c != "text")))  # orders rows of any column types
    rows = docs.select(name.alias("name"), content.alias("content"), F.struct("*").alias("row"), others.alias("others"))
    distinct = rows.groupBy("name", "content").agg(F.min_by("row", "others").alias("row"))
    return distinct.join(first.select("first.name", "first.content"), ["name", "content"], "left_semi").select("row.*")
