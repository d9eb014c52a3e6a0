"""Preference pairs as one prompt with two masked completions.

The turns that a chosen and a rejected conversation have in common at their
start are rendered once, as the prompt. What follows on either side is its
completion, with spans that mark the assistant's words: only they are learnt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def rendered(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit("<|end|>\n"))


def learnt_spans(turns: Column) -> Column:
    """``start`` and ``length`` (code points) of the assistant's text and end marks in the rendered turns."""
    header = F.char_length(F.lit("<||>\n"))
    lengths = F.transform(turns, lambda t: F.char_length(rendered(t)))
    spans = F.transform(
        turns,
        lambda t, i: F.struct(
            t["role"].alias("role"),
            (F.aggregate(F.slice(lengths, F.lit(1), i), F.lit(0), lambda total, n: total + n) + header + F.char_length(t["role"])).alias("start"),
            (F.char_length(t["text"]) + F.char_length(F.lit("<|end|>"))).alias("length"),
        ),
    )
    learnt = F.filter(spans, lambda s: s["role"] == "assistant")
    return F.transform(learnt, lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length")))


def format_preferences(turns: DataFrame, pair: str = "pair_id") -> DataFrame:
    """One row per pair from rows of ``pair, chosen (boolean), turn, role, text``.

    Returns the pair's key, ``prompt``, ``prompt_turns``, and for each side the
    completion and its learnt spans. Turns count as equal if role and text are.
    Null texts are empty; a null role reads ``unknown`` and is never learnt;
    turns with the same number are ordered by role and text. A side without
    turns, or equal to the other, has an empty completion. Rows with a null
    ``chosen`` or pair belong to no side and are left out; other columns are
    ignored. One conversation is one row of output, so its turns meet in a task.
    """
    turn = F.struct(
        F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    rows = turns.filter(F.col(pair).isNotNull() & F.col("chosen").isNotNull())
    sides = rows.groupBy(F.col(pair)).agg(
        F.sort_array(F.collect_list(F.when(F.col("chosen"), turn))).alias("a"),
        F.sort_array(F.collect_list(F.when(~F.col("chosen"), turn))).alias("b"),
    )
    same = F.transform(F.arrays_zip("a", "b"), lambda z: F.coalesce((z["a"]["role"] == z["b"]["role"]) & (z["a"]["text"] == z["b"]["text"]), F.lit(False)))
    first_difference = F.array_position(same, F.lit(False)).cast("int")
    common = F.when(first_difference == 0, F.size("a")).otherwise(first_difference - 1)
    split = sides.withColumn("n", common).select(
        F.col(pair),
        F.col("n").alias("prompt_turns"),
        F.slice("a", F.lit(1), F.col("n")).alias("shared"),
        F.slice("a", F.col("n") + 1, F.size("a")).alias("a"),
        F.slice("b", F.col("n") + 1, F.size("b")).alias("b"),
    )
    text = lambda name: F.array_join(F.transform(name, rendered), "")
    return split.select(
        pair,
        "prompt_turns",
        text("shared").alias("prompt"),
        text("a").alias("chosen"),
        learnt_spans(F.col("a")).alias("chosen_learnt"),
        text("b").alias("rejected"),
        learnt_spans(F.col("b")).alias("rejected_learnt"),
    )
