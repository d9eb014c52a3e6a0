"""Runs of equal values along an ordered sequence, without one task per group.

A trajectory is the ordered pings of one key (driver and bucket). Numbering its
runs of equal grid points needs each ping's predecessor, which a plain window
``partitionBy(key).orderBy(time)`` provides, but that sends all pings of a key
to one task. One shared device can carry a large share of all pings, so its
trajectories would not fit one task.

The scan here works in two levels instead:

1. The sequence is cut into *slices* by a value that grows with the order
   (a time window, or a range of arrival numbers). Windows over
   ``(key, slice)`` find predecessors and count run starts inside each slice.
2. One summary row per slice (its first and last value and its local count) is
   windowed over ``key``, ordered by slice, to carry the last value and the
   running count across slice boundaries. Per key there are only as many
   summary rows as slices, a number bounded by the time span, not the volume.
3. The summary is joined back on ``(key, slice)``: the data side is already
   partitioned by those columns, so only the small summary moves.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_slice(ts: Column, seconds: int = 60) -> Column:
    """Slice number for ordering by time: whole ``seconds`` windows since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))


def number_slice(n: Column, span: int = 1 << 16) -> Column:
    """Slice number for ordering by an arrival number: ranges of ``span`` numbers,
    so a slice never holds more than ``span`` rows, whatever the volume."""
    return F.floor(n / F.lit(span))


def number_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_expr: Column,
    value: str,
    run_no: str = "run_no",
    breaks: Callable[[Column, Column], Column] = lambda before, now: before != now,
) -> DataFrame:
    """Add ``run_no``: the 1-based number of the maximal run of equal ``value``
    that each row belongs to, along ``order`` within ``keys``.

    ``breaks`` may give another rule for where a run ends, from the values of
    two neighbouring rows. ``slice_expr`` must be non-decreasing along ``order``
    within a key. ``value`` must not be null.
    """
    keys = list(keys)
    order_cols = [F.col(c) for c in order]
    s = "__slice"
    # One explicit shuffle by (key, slice): the windows need exactly this
    # partitioning, and both branches below (rows and slice summary) read it.
    d = df.withColumn(s, slice_expr).repartition(*keys, s)
    w = Window.partitionBy(*keys, s).orderBy(*order_cols)
    d = d.withColumns(
        {
            "__prev": F.lag(value).over(w),
            "__pos": F.row_number().over(w),
        }
    )
    # A run starts inside the slice where the value changes from the row before.
    d = d.withColumn("__start", ((F.col("__pos") > 1) & breaks(F.col("__prev"), F.col(value))).cast("int"))
    d = d.withColumn(
        "__local",
        F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    order_struct = F.struct(*order_cols)
    summary = d.groupBy(*keys, s).agg(
        F.min_by(F.col(value), order_struct).alias("__first"),
        F.max_by(F.col(value), order_struct).alias("__last"),
        F.sum("__start").alias("__starts"),
    )
    ws = Window.partitionBy(*keys).orderBy(s)
    summary = summary.withColumn("__before", F.lag("__last").over(ws))
    summary = summary.withColumn(
        "__opens",
        (F.col("__before").isNull() | breaks(F.col("__before"), F.col("__first"))).cast("long"),
    )
    summary = summary.withColumn(
        "__offset",
        F.coalesce(
            F.sum(F.col("__opens") + F.col("__starts")).over(ws.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select(*keys, s, "__opens", "__offset")
    out = d.join(summary, on=[*keys, s], how="inner")
    out = out.withColumn(run_no, (F.col("__offset") + F.col("__opens") + F.col("__local")).cast("long"))
    return out.drop(s, "__prev", "__pos", "__start", "__local", "__opens", "__offset")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_expr: Column,
    value: Column,
    prev: str = "prev",
) -> DataFrame:
    """Add ``prev``: ``value`` of the row just before, along ``order`` within
    ``keys`` (null for the first row of a key). Two-level like
    :func:`number_runs`; ``slice_expr`` must not decrease along ``order``."""
    keys = list(keys)
    order_cols = [F.col(c) for c in order]
    s = "__slice"
    d = df.withColumns({s: slice_expr, "__val": value})
    w = Window.partitionBy(*keys, s).orderBy(*order_cols)
    d = d.withColumns({"__lag": F.lag("__val").over(w), "__pos": F.row_number().over(w)})
    summary = d.groupBy(*keys, s).agg(F.max_by("__val", F.struct(*order_cols)).alias("__last"))
    ws = Window.partitionBy(*keys).orderBy(s)
    summary = summary.select(*keys, s, F.lag("__last").over(ws).alias("__before"))
    out = d.join(summary, on=[*keys, s], how="inner")
    out = out.withColumn(prev, F.when(F.col("__pos") == 1, F.col("__before")).otherwise(F.col("__lag")))
    return out.drop(s, "__val", "__lag", "__pos", "__before")


def with_max_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_expr: Column,
    value: str,
    out_name: str = "max_before",
) -> DataFrame:
    """Add ``out_name``: the greatest ``value`` among rows strictly earlier along
    ``order`` within ``keys`` (all rows when ``keys`` is empty). The slice
    summary holds one row per slice, so even a keyless scan only gathers a
    table as long as the number of slices."""
    keys = list(keys)
    order_cols = [F.col(c) for c in order]
    s = "__slice"
    d = df.withColumn(s, slice_expr)
    w = Window.partitionBy(*keys, s).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("__local", F.max(value).over(w))
    summary = d.groupBy(*keys, s).agg(F.max(value).alias("__smax"))
    ws = Window.partitionBy(*keys).orderBy(s).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, s, F.max("__smax").over(ws).alias("__before"))
    out = d.join(summary, on=[*keys, s], how="inner")
    out = out.withColumn(out_name, F.greatest("__local", "__before"))
    return out.drop(s, "__local", "__before")
