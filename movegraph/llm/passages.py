"""Near-duplicate passages by compact windows.

For a hash function over word shingles, the Cartesian tree of a text's hashes
splits it into compact windows: stretches whose sub-sequences around a centre
all have the same smallest hash. Texts whose windows share it for some hash
functions are candidates; the shingles that they have in common then show
where, if anywhere, the passages agree.

Texts that share a window may hold no more than a part of the passage around
it. So that such a text does not stand between whole copies, long exact runs
link texts too: whoever shares one holds enough of the passage.

Each group of windows is first compared with one of its texts. What is left
unlinked is then compared with every different text of the group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movegraph.llm.frames import in_batches
from movegraph.llm.repeats import LOW, smallest_in_windows
from movegraph.llm.storage import Scratch, stored
from movegraph.llm.words import MIX, gram_hashes, normalized

MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)
FILTER_BITS = 24
TOGETHER = 1 << 13  # windows of one group that are compared in one task, at least


def bit_filter(hashes: DataFrame) -> Broadcast[np.ndarray]:
    """One bit for each value of the first bits of the hashes: set where there is one."""
    places = hashes.toDF("hash").select(F.shiftrightunsigned("hash", 64 - FILTER_BITS).alias("place")).distinct().toPandas()["place"]
    table = np.zeros(1 << FILTER_BITS, bool)
    table[places.to_numpy(np.int64)] = True
    return hashes.sparkSession.sparkContext.broadcast(np.packbits(table))


def compact_windows(values: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``centre, first, end`` of the tree's nodes that span at least ``least`` values.

    Those are the nodes that are smallest in some run of ``least`` values;
    ``first`` and ``end`` bound the runs.
    """
    places = np.arange(len(values), dtype=np.uint64)
    centre = (smallest_in_windows(values & ~LOW | places, least) & LOW).astype(np.int64)
    cuts = np.flatnonzero(np.diff(centre)) + 1
    first = np.concatenate(([0], cuts))
    return centre[first], first, np.concatenate((cuts, [len(centre)])) - 1 + least


def function_values(shingles: np.ndarray, number: int) -> np.ndarray:
    mixed = shingles * np.uint64(MULTIPLIERS[number])
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(MULTIPLIERS[number - 1])
    return mixed ^ (mixed >> np.uint64(29))


def exact_runs(shingles: np.ndarray, wanted: np.ndarray, least: int, kept: int, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """``key, place`` of runs of ``kept`` shingles, one or more in each wanted run of ``least``.

    The text alone decides which, so equal runs of ``least`` have one in common.
    """
    places = np.arange(len(shingles) - kept + 1, dtype=np.uint64)
    chosen = smallest_in_windows(function_values(shingles[: len(places)], 1) & ~LOW | places, least - kept + 1) & LOW
    place = np.unique(chosen[wanted]).astype(np.int64)
    key = np.zeros(len(place), np.uint64)
    for step in sorted({*range(0, kept, shingle), kept - 1}):  # these hold every word of the run
        key = (key ^ shingles[place + step]) * MIX
        key ^= key >> np.uint64(29)
    return key, place


def agreeing_stretches(common: np.ndarray, least: int, similarity: float) -> Iterator[tuple[int, int, float]]:
    """Longest stretches, first to last, of at least ``least`` values of which the share is true."""
    if len(common) < least:
        return
    # Sums that rise with agreement: a stretch qualifies if the sum does not fall over it.
    sums = np.concatenate(([0.0], np.cumsum(common - similarity))) + 1e-9 * np.arange(len(common) + 1)
    highest = np.maximum.accumulate(sums[::-1])[::-1]
    end = 0
    for start in np.flatnonzero(common[: len(common) - least + 1] & (highest[least:] >= sums[: len(common) - least + 1])).tolist():
        if start >= end:
            end = start + least + int(np.flatnonzero(sums[start + least :] >= sums[start])[-1])
            end = max(start + least, start + int(np.flatnonzero(common[start:end])[-1]) + 1)
            yield start, end, float(common[start:end].mean())


def links_between(labels: np.ndarray, texts: list[np.ndarray], least: int, kept: int) -> Iterator[tuple[int, int]]:
    """Pairs of texts under different labels: a run of ``least`` values of the first has ``kept`` of them in the second.

    The labels of a pair count as one from then on, so there are fewer pairs than texts.
    """
    sizes = np.array([len(t) for t in texts])
    begins, owner = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(texts)), sizes)
    value = np.unique(np.concatenate(texts), return_inverse=True)[1]
    labels = np.unique(labels, return_inverse=True)[1]
    own = [value[b : b + n] for b, n in zip(begins, sizes)]

    def agrees(common: np.ndarray) -> bool:
        sums = np.concatenate(([0], np.cumsum(common)))
        return len(common) >= least and bool((sums[least:] - sums[:-least]).max() >= kept)

    order = np.lexsort((labels[owner], value))
    starts = np.searchsorted(value[order], np.arange(value.max() + 2))
    under = labels[owner[order]]
    shared = (under[starts[:-1]] != under[starts[1:] - 1])[value]
    # Whatever has too little in common with all others together has so with each.
    able = np.array([agrees(shared[b : b + n]) for b, n in zip(begins, sizes)])
    order = order[(shared & able[owner])[order]]
    starts, holders = np.searchsorted(value[order], np.arange(value.max() + 2)), owner[order]
    most = np.bincount(labels[able]).argmax() if able.any() else 0
    for one in np.flatnonzero(able & (labels != most)).tolist():
        values, times = np.unique(own[one], return_counts=True)
        found = np.concatenate([holders[starts[v] : starts[v + 1]] for v in values])
        common = np.bincount(found, minlength=len(texts)) + (times - 1).sum()
        for other in np.flatnonzero((common >= kept) & (labels != labels[one])).tolist():
            if labels[other] == labels[one]:
                continue
            if agrees(np.isin(own[one], own[other])):
                yield one, other
            elif agrees(np.isin(own[other], own[one])):
                yield other, one
            else:
                continue
            labels[labels == labels[other]] = labels[one]


def repeated_passages(docs: DataFrame, words: int = 50, shingle: int = 5, similarity: float = 0.8, functions: int = 3) -> DataFrame:
    """Passages of ``words`` words or more that near-duplicate one in another document.

    Returns ``doc_id, first_word, end_word, twin_id, similarity``: the share of
    the passage's shingles that the twin holds. Documents that share a passage
    are linked directly or through others, not pair by pair, so the result grows
    with the corpus also where a passage is everywhere.
    One of the hash ``functions`` has to agree on a pair; more of them find more
    of the pairs near the least similarity. A passage that another document
    holds word for word is always found. Null texts and texts shorter than a
    passage have none; rows without an id are left out, and rows that repeat an
    id count as one document.
    """
    least = words - shingle + 1
    kept = math.ceil(similarity * least)  # shingles in common that make a passage similar
    known = docs.filter("doc_id is not null").select("doc_id", "text")
    columns = "key long, doc_id long, first int, end int"

    def shingled(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, np.ndarray]]:
        texts = ((doc, gram_hashes(normalized(text), shingle)) for batch in batches for doc, text in zip(batch["doc_id"], batch["text"]))
        return ((doc, shingles) for doc, shingles in texts if len(shingles) >= least)

    def keyed_windows(shingles: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values = function_values(shingles, number)
        centre, first, end = compact_windows(values, least)
        # The last bits tell the hash functions apart.
        return values[centre] >> np.uint64(3) << np.uint64(3) | np.uint64(number), first, end

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def of(doc: int, shingles: np.ndarray, number: int) -> dict[str, np.ndarray]:
            key, first, end = keyed_windows(shingles, number)
            return {"key": key.view(np.int64), "doc_id": np.full(len(key), doc), "first": first, "end": end}

        yield from in_batches(of(doc, shingles, number) for doc, shingles in shingled(batches) for number in range(functions))

    def grouped(found: DataFrame) -> DataFrame:
        groups = found.groupBy("key").agg(F.min("doc_id").alias("twin_id"), F.max("doc_id").alias("last")).filter("last > twin_id")
        # Read from a table, the groups leave Spark free to split the join where one window is everywhere.
        return stored(groups.select("key", "twin_id"), "groups")

    scratch = Scratch(docs.sparkSession)
    found = scratch.stored(known.mapInPandas(windows, columns), "windows")
    groups = grouped(found)
    # Equal passages share their windows for every function. The filter has a fixed size; a fuller one only lets more runs through.
    shared = bit_filter(groups.select("key"))

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.unpackbits(shared.value).view(bool)

        def of(doc: int, shingles: np.ndarray) -> dict[str, np.ndarray]:
            wanted = np.ones(len(shingles) - least + 1, bool)
            for number in range(functions):
                key, first, _ = keyed_windows(shingles, number)
                wanted &= np.repeat(held[key >> np.uint64(64 - FILTER_BITS)], np.diff(first, append=len(wanted)))
            key, place = exact_runs(shingles, wanted, least, kept, shingle)
            first, end = np.maximum(place + kept - least, 0), np.minimum(place + least, len(shingles))
            return {"key": key.view(np.int64), "doc_id": np.full(len(key), doc), "first": first, "end": end}

        yield from in_batches(of(doc, shingles) for doc, shingles in shingled(batches))

    exact = scratch.stored(known.mapInPandas(runs, columns), "runs")
    members = stored(found.join(groups, "key").filter("doc_id <> twin_id"), "members")
    alike = exact.join(grouped(exact), "key").filter("doc_id <> twin_id")

    def texts_of(ids: DataFrame) -> DataFrame:
        """The texts of these documents, and of few others, so that no more are shuffled."""
        held = bit_filter(ids.select(F.xxhash64("doc_id")))

        @F.pandas_udf("boolean")
        def among(place: pd.Series) -> pd.Series:
            return pd.Series(held.value[place.to_numpy() >> 3] >> (7 - (place.to_numpy() & 7)) & 1 == 1)

        return known.filter(among(F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - FILTER_BITS))).repartition("doc_id")

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text, twins in zip(batch["doc_id"], batch["text"], batch["twins"]):
                own = normalized(text)
                out += [(doc, t["twin_id"], t["first"], " ".join(own[t["first"] : t["end"] + shingle - 1])) for t in twins]
            yield pd.DataFrame(out, columns=["doc_id", "twin_id", "first", "passage"])

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out, last, held = [], None, np.zeros(0, np.uint64)
            for doc, first, passage, twin, other in zip(*(batch[c] for c in ("doc_id", "first", "passage", "twin_id", "twin"))):
                if twin != last:
                    last, held = twin, np.unique(gram_hashes(normalized(other), shingle))
                own = gram_hashes(passage.split(" "), shingle)
                common = held[np.minimum(np.searchsorted(held, own), len(held) - 1)] == own
                stretches = list(agreeing_stretches(common, least, similarity))
                if not stretches and common[-least:].sum() >= kept:  # no room for one that begins in agreement
                    stretches = [(len(common) - least, len(common), float(common[-least:].mean()))]
                out += [(doc, first + a, first + b + shingle - 1, twin, share) for a, b, share in stretches]
            yield pd.DataFrame(out, columns=["doc_id", "first_word", "end_word", "twin_id", "similarity"])

    def verified(pairs: DataFrame) -> DataFrame:
        merged = stored(pairs.groupBy("doc_id", "twin_id").agg(F.min("first").alias("first"), F.max("end").alias("end")), "pairs")
        texts = texts_of(merged.select("doc_id").union(merged.select("twin_id")))
        twins = texts.select(F.col("doc_id").alias("twin_id"), F.col("text").alias("twin"))
        wanted = merged.groupBy("doc_id").agg(F.collect_list(F.struct("twin_id", "first", "end")).alias("twins"))  # no more than the text has windows
        candidates = texts.join(wanted, "doc_id").select("doc_id", "text", "twins").mapInPandas(
            passages, "doc_id long, twin_id long, first int, passage string"
        )
        return candidates.join(twins, "twin_id").mapInPandas(
            verify, "doc_id long, first_word int, end_word int, twin_id long, similarity double"
        )

    linked = stored(verified(members.unionByName(alike)), "linked")
    scratch.remove()

    # A window goes by the twin that its text is linked to there. Copies of a twin add nothing to it.
    spans = linked.groupBy("doc_id").agg(F.collect_list(F.struct("twin_id", "first_word", "end_word", "similarity")).alias("spans"))
    last = F.col("end") + shingle - 1
    over = F.filter("spans", lambda s: F.least(s["end_word"], last) - F.greatest(s["first_word"], F.col("first")) >= words)
    copied = F.exists("spans", lambda s: (s["similarity"] == 1) & (s["first_word"] <= F.col("first")) & (s["end_word"] >= last))
    label = F.coalesce(F.array_min(F.transform(over, lambda s: s["twin_id"])), "doc_id")
    different = members.join(spans, "doc_id", "left").filter(~F.coalesce(copied, F.lit(False))).select("key", "doc_id", "first", "end", label.alias("label"))
    different = stored(different, "different")
    several = different.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("label").alias("a"), F.max("label").alias("b")).filter("a < b")
    parts = F.ceil(F.col("n") / TOGETHER).cast("int")
    asked = different.join(stored(several.select("key", parts.alias("parts")), "several"), "key")
    asked = stored(asked.groupBy("doc_id").agg(F.collect_list(F.struct("key", "parts", "label", "first", "end")).alias("windows")), "asked")

    def contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text, windows in zip(batch["doc_id"], batch["text"], batch["windows"]):
                codes = gram_hashes(normalized(text), shingle).astype(np.uint32)
                out += [(w["key"], w["parts"], w["label"], doc, w["first"], w["end"], codes[w["first"] : w["end"]].tobytes()) for w in windows]
            yield pd.DataFrame(out, columns=["key", "parts", "label", "doc_id", "first", "end", "codes"])

    # Large groups are compared part by part, each pair of parts in a task of its own.
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: (i != part) | (F.col("parts") == 1))
    compared = texts_of(asked).join(asked, "doc_id").select("doc_id", "text", "windows").mapInPandas(
        contents, "key long, parts int, label long, doc_id long, first int, end int, codes binary"
    )
    compared = compared.withColumn("other", F.explode(others)).withColumns({"a": F.least(part, "other"), "b": F.greatest(part, "other")})

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        codes = [np.frombuffer(c, np.uint32) for c in group["codes"]]
        doc, first, end = (group[c].to_numpy() for c in ("doc_id", "first", "end"))
        found = links_between(group["label"].to_numpy(), codes, least, kept)
        return pd.DataFrame([(doc[i], doc[j], first[i], end[i]) for i, j in found if doc[i] != doc[j]], columns=["doc_id", "twin_id", "first", "end"])

    further = compared.groupBy("key", "a", "b").applyInPandas(compare, "doc_id long, twin_id long, first int, end int")
    return linked.unionByName(verified(stored(further, "further")))
