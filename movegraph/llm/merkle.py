"""Document fingerprints: a Merkle tree over paragraphs and sections.

Leaves are hashes of paragraphs, a long paragraph being cut after its
sentences and a long sentence after short words, so that the cuts move with
the text. A section ends after a leaf whose hash has three zero bits, so an
insertion changes the sections it touches and no later one. The root hashes
the sections. Equal roots mean equal texts; where roots differ, the sections
and leaves that differ show where the texts were edited.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF_END = r"(?<=\n)|(?<=[.!?] )"
LONG_LEAF = 100
# From a long leaf: up to a short word, else to the last word that ends in reach, else what is left.
PIECE = rf"(?s).{{{LONG_LEAF},256}}?(?<=\s\S{{1,3}}\s)|.{{{LONG_LEAF},256}}(?<=\s)|.{{1,256}}"
RANGE, MOST_RANGES = 512, 16_384  # rows in a range of ids, and ranges


def leaves(text: Column) -> Column:
    """Hashes of the text's paragraphs, in order; null counts as empty."""
    whole = F.split(F.coalesce(text, F.lit("")), LEAF_END)
    cut = F.transform(whole, lambda x: F.when(F.char_length(x) > LONG_LEAF, F.regexp_extract_all(x, F.lit(PIECE), F.lit(0))).otherwise(F.array(x)))
    return F.transform(F.flatten(cut), lambda piece: F.xxhash64(piece))


def sections(leaf: Column) -> Column:
    """Hashes of the runs of leaves that make up the sections."""
    ends = F.filter(F.sequence(F.lit(1), F.size(leaf)), lambda i: (F.element_at(leaf, i) % 8 == 0) | (i == F.size(leaf)))
    return F.transform(
        ends,
        lambda end, i: F.md5(
            F.array_join(F.slice(leaf, F.when(i == 0, 1).otherwise(F.get(ends, i - 1) + 1), end - F.when(i == 0, 0).otherwise(F.get(ends, i - 1))).cast("array<string>"), ",")
        ),
    )


def root(section: Column) -> Column:
    return F.md5(F.array_join(section, ","))


def fingerprint(tree_root: Column, leaf: Column) -> Column:
    """The tree as text: the root, then eight hex digits of each leaf."""
    return F.concat(tree_root, F.lit(":"), F.array_join(F.transform(leaf, lambda x: F.right(F.lpad(F.hex(x), 16, "0"), F.lit(8))), ""))


def likeness(root_a: Column, leaf_a: Column, root_b: Column, leaf_b: Column) -> Column:
    """1 for equal roots, else the share of leaves in common (0 to 1)."""
    a, b = F.array_distinct(leaf_a), F.array_distinct(leaf_b)
    shared = 2.0 * F.size(F.array_intersect(leaf_a, leaf_b)) / (F.size(a) + F.size(b))
    return F.when(root_a == root_b, F.lit(1.0)).otherwise(shared)


def changed_sections(section_a: Column, section_b: Column) -> Column:
    """Positions (from 0) of the second tree's sections that the first lacks: where it was edited."""
    return F.filter(F.sequence(F.lit(0), F.size(section_b) - 1), lambda i: ~F.array_contains(section_a, F.get(section_b, i)))


def with_tree(docs: DataFrame, text: str = "text", prefix: str = "") -> DataFrame:
    """Add ``leaves``, ``sections`` and ``root`` of a text column, each with the prefix."""
    return (
        docs.withColumn(f"{prefix}leaves", leaves(F.col(text)))
        .withColumn(f"{prefix}sections", sections(F.col(f"{prefix}leaves")))
        .withColumn(f"{prefix}root", root(F.col(f"{prefix}sections")))
    )


def range_number(key: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are not above the key, by halving."""
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    known = F.from_json(F.lit(str(bounds)), "array<bigint>")  # one constant, however many there are
    higher = lambda at, step: F.when(F.coalesce(F.get(known, at + step - 1) <= key, F.lit(False)), at + step).otherwise(at)
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), higher)


def with_next(docs: DataFrame, key: str, columns: list[str], content: Column | None = None) -> DataFrame:
    """Add ``next``, a struct of ``columns`` of the row that follows by ``key``; the first follows the last.

    Rows are dealt out by ranges of the key that hold about as many rows each,
    however the keys are spread, and the first row of each range also goes to
    the range before it, so each row travels once. Null keys come last. Rows
    that repeat a key are ordered by ``content``, a hash that tells them apart
    (by default of ``columns``).
    """
    shares = docs.agg(F.count(key)).first()[0] // RANGE
    ranges = min(shares, MOST_RANGES - 1)
    cuts = [i / (ranges + 1) for i in range(1, ranges + 1)]
    bounds = docs.agg(F.percentile_approx(key, cuts, 4 * MOST_RANGES)).first()[0] if cuts else []
    part = F.when(F.col(key).isNull(), MOST_RANGES).otherwise(range_number(F.col(key), bounds))
    rows = docs.withColumns({"__range": part, "__content": F.xxhash64(*columns) if content is None else content})
    firsts = rows.groupBy("__range").agg(F.min(F.struct(F.col(key), "__content")).alias("at"))
    # One row per range: a proven bound for the single task and the broadcast.
    in_order = Window.orderBy("__range")
    firsts = firsts.select(
        F.coalesce(F.lag("__range").over(in_order), F.max("__range").over(Window.partitionBy())).alias("__before"),
        F.col("__range").alias("__first_range"),
        F.col("at.__content").alias("__first_content"),
        F.col(f"at.{key}").alias("__first_key"),
    )
    match = (
        (F.col("__range") == F.col("__first_range"))
        & (F.col("__content") == F.col("__first_content"))
        & F.col(key).eqNullSafe(F.col("__first_key"))
    )
    once, twice = F.array(F.lit(False)), F.array(F.lit(False), F.lit(True))
    placed = (
        rows.join(F.broadcast(firsts), match, "left")
        .withColumn("__guest", F.explode(F.when(F.col("__before").isNull(), once).otherwise(twice)))
        .withColumn("__range", F.when(F.col("__guest"), F.col("__before")).otherwise(F.col("__range")))
    )
    order = Window.partitionBy("__range").orderBy("__guest", F.col(key).asc_nulls_last(), "__content")
    following = placed.withColumn("next", F.lead(F.struct(*columns)).over(order)).filter(~F.col("__guest"))
    return following.drop(*(c for c in following.columns if c.startswith("__")))
