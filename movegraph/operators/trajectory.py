"""From pings to trajectories, stays, moves and weighted edges.

A *trajectory* is the ordered pings of one driver in one hour-of-week bucket
(``"<weekday>_<hour>"``, Sunday = 1); pings of different weeks with the same
bucket fall together. Each ping is snapped to its nearest grid point. A *stay*
is a maximal run of consecutive pings at one point; a *move* is the step from
one stay to the next. The *edge* of a move weighs it by how many pings the
trajectory has at the point it leaves, over all visits (the weighting of the
legacy stream job); ``run`` is the length of the stay just left.

Everything is keyed joins and aggregations:

* runs of pings are found within short slices of a trajectory and joined to
  stays by a summary of the slices (no task holds a whole trajectory);
* every stay carries the point and time of the next, so moves need no join;
* per-point counts are a grouped count, joined back to the moves (adaptive
  execution splits a skewed join partition).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefmt import utc_date, week_hour_bucket, week_start, weekday_bucket
from ..sources.tables import valid_pings
from .grid import CITY_GRID, Grid, point_label
from .sequence import number_slice, time_slice
from ..session import new_run_dir, stored
from .snap import snap_to_grid

BUCKET = "dayOfWeek_Hour"
MINUTE = "minute"


@dataclass(frozen=True)
class TrajectoryOptions:
    """How pings become trajectories.

    order: ``"time"`` sorts by (ts, seq); ``"arrival"`` by seq alone.
    tiebreak: columns that order pings of equal time (``("seq",)`` by default).
    per_date: also split trajectories by UTC calendar date.
    per_week: also split trajectories by UTC calendar week (``week_start``, a Monday).
    hour_in_bucket: ``False`` gives ``"<weekday>_0"`` buckets (times read as dates).
    float32: round coordinates to 32-bit floats before snapping.
    slice_seconds / seq_span: slice widths of the two-level scan.
    partitions: tasks that share its rows (the session's number by default).
        Where it is set, intermediate rows are written once instead of computed again.
    """

    grid: Grid = CITY_GRID
    order: str = "time"
    tiebreak: tuple[str, ...] = ("seq",)
    per_date: bool = False
    per_week: bool = False
    hour_in_bucket: bool = True
    float32: bool = False
    slice_seconds: int = 60
    seq_span: int = 1 << 16
    partitions: int | None = None

    def with_(self, **kw) -> TrajectoryOptions:
        return replace(self, **kw)

    @property
    def keys(self) -> list[str]:
        return ["driver_id", *["date"] * self.per_date, *["week_start"] * self.per_week, BUCKET]

    @property
    def order_cols(self) -> list[str]:
        # In arrival order seq is unique; ts rides along as a last key so that
        # every branch of the scan reads the same columns.
        return ["ts", *self.tiebreak] if self.order == "time" else ["seq", "ts"]

    @property
    def carried(self) -> list[str]:
        """Columns kept from the input besides driver, position and time."""
        return list(dict.fromkeys(c for c in self.order_cols if c != "ts"))


DEFAULT = TrajectoryOptions()


def snapped_pings(pings: DataFrame, opts: TrajectoryOptions = DEFAULT) -> DataFrame:
    """Valid pings with their bucket, grid point (``point_id``) and snap distance
    (``metres``)."""
    p = valid_pings(pings).select(*opts.carried, "driver_id", "lat", "lon", "ts")
    if opts.float32:
        p = p.withColumns({"lat": F.col("lat").cast("float").cast("double"), "lon": F.col("lon").cast("float").cast("double")})
    bucket = week_hour_bucket(F.col("ts")) if opts.hour_in_bucket else weekday_bucket(F.col("ts"))
    p = p.withColumn(BUCKET, bucket)
    return snap_to_grid(with_calendar_keys(p, opts), opts.grid)


def with_calendar_keys(p: DataFrame, opts: TrajectoryOptions) -> DataFrame:
    """Add the date or week by which trajectories are split as well."""
    if opts.per_date:
        p = p.withColumn("date", utc_date(F.col("ts")))
    if opts.per_week:
        p = p.withColumn("week_start", week_start(F.col("ts")))
    return p


def _runs_in_slices(snapped: DataFrame, opts: TrajectoryOptions) -> tuple[DataFrame, str]:
    """Runs of pings at one point within a slice of the trajectory, and the name of the slice column.

    Each run knows the run after it in its slice (``next_id``, ``next_ts``).
    """
    cols = list(dict.fromkeys([*opts.keys, *opts.order_cols, "point_id"]))
    if MINUTE in snapped.columns and (opts.keys, opts.order) == (DEFAULT.keys, "time"):
        part = MINUTE  # a stored table lies in buckets of these keys and minutes
        rows = snapped.select(*cols, part)
    else:
        part = "__slice"
        number = time_slice(F.col("ts"), opts.slice_seconds) if opts.order == "time" else number_slice(F.col("seq"), opts.seq_span)
        rows = snapped.select(*cols, number.alias(part)).repartition(*[opts.partitions] * bool(opts.partitions), *opts.keys, part)
    w = Window.partitionBy(*opts.keys, part).orderBy(*opts.order_cols)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumns(
        {
            "__before": F.lag("point_id").over(w),
            "__left": F.lag("ts").over(w),
            "__pos": F.row_number().over(w),
            "__rows": F.count(F.lit(1)).over(whole),
            "__end": F.last("ts").over(whole),
        }
    )
    # The first ping of a run stands for it.
    starts = rows.where(F.col("__before").isNull() | (F.col("__before") != F.col("point_id")))
    return starts.select(
        *opts.keys,
        part,
        "point_id",
        F.row_number().over(w).alias("__local"),
        (F.coalesce(F.lead("__pos").over(w), F.col("__rows") + 1) - F.col("__pos")).alias("pings"),
        F.col("ts").alias("first_ts"),
        F.coalesce(F.lead("__left").over(w), "__end").alias("last_ts"),
        F.lead("point_id").over(w).alias("next_id"),
        F.lead("ts").over(w).alias("next_ts"),
    ), part


def stays(snapped: DataFrame, opts: TrajectoryOptions = DEFAULT) -> DataFrame:
    """One row per stay: keys, stay_no (from 1), point_id, pings, first_ts and
    last_ts (the times of its first and last ping in trajectory order), and the
    point and first time of the next stay, next_id and next_ts (null for the last).

    With ``opts.partitions`` the runs of pings are written once and read by both
    branches below, so that a large table is snapped and sorted once.
    """
    keys = opts.keys

    def spread(df: DataFrame, *by: str) -> DataFrame:
        return df.repartition(opts.partitions, *by) if opts.partitions else df

    runs, part = _runs_in_slices(snapped, opts)
    if opts.partitions:
        runs = spread(stored(runs, "runs"), *keys, part)
    slices = runs.groupBy(*keys, part).agg(
        F.count(F.lit(1)).alias("__runs"),
        F.min_by("point_id", "__local").alias("__first"),
        F.min_by("first_ts", "__local").alias("__begin"),
        F.max_by("point_id", "__local").alias("__last"),
    )
    ws = Window.partitionBy(*keys).orderBy(part)
    # A stay may go on from one slice to the next.
    slices = spread(slices, *keys).withColumn("__goes_on", F.coalesce((F.lag("__last").over(ws) == F.col("__first")).cast("long"), F.lit(0)))
    begun = F.sum(F.col("__runs") - F.col("__goes_on")).over(ws.rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.select(
        *keys,
        part,
        (F.coalesce(begun, F.lit(0)) - F.col("__goes_on")).alias("__offset"),
        F.lead("__first").over(ws).alias("__next_id"),
        F.lead("__begin").over(ws).alias("__next_ts"),
    )
    numbered = runs.join(slices, [*keys, part]).withColumns(
        {
            "stay_no": F.col("__offset") + F.col("__local"),
            "next_ts": F.when(F.col("next_id").isNull(), F.col("__next_ts")).otherwise(F.col("next_ts")),
            "next_id": F.coalesce("next_id", "__next_id"),
        }
    )
    return spread(numbered, *keys, "stay_no").groupBy(*keys, "stay_no").agg(
        F.min("point_id").alias("point_id"),
        F.sum("pings").alias("pings"),
        F.min_by("first_ts", part).alias("first_ts"),
        F.max_by("last_ts", part).alias("last_ts"),
        F.max_by("next_id", part).alias("next_id"),
        F.max_by("next_ts", part).alias("next_ts"),
    )


def moves(stays_df: DataFrame, opts: TrajectoryOptions = DEFAULT) -> DataFrame:
    """One row per move: keys, move_no (= number of the stay left), p1_id,
    p2_id, run (pings of the stay left), left_ts (its last ping), ts (the
    first ping at the new point)."""
    return stays_df.where(F.col("next_id").isNotNull()).select(
        *opts.keys,
        F.col("stay_no").alias("move_no"),
        F.col("point_id").alias("p1_id"),
        F.col("pings").alias("run"),
        F.col("last_ts").alias("left_ts"),
        F.col("next_id").alias("p2_id"),
        F.col("next_ts").alias("ts"),
    )


def dwell(stays_df: DataFrame, opts: TrajectoryOptions = DEFAULT) -> DataFrame:
    """Pings and visits per trajectory and point: keys, point_id, pings, visits."""
    return stays_df.groupBy(*opts.keys, "point_id").agg(
        F.sum("pings").alias("pings"),
        F.count(F.lit(1)).alias("visits"),
    )


def weighted_moves(moves_df: DataFrame, dwell_df: DataFrame, opts: TrajectoryOptions = DEFAULT) -> DataFrame:
    """Moves with ``edge``: the trajectory's pings at p1 over all visits."""
    w = dwell_df.select(*opts.keys, F.col("point_id").alias("p1_id"), F.col("pings").alias("edge"))
    return moves_df.join(w, on=[*opts.keys, "p1_id"], how="inner")


class MoveGraph:
    """The derived tables of one ping table under one set of options.

    Each property builds a lazy plan; nothing runs until an action.
    """

    def __init__(
        self, pings: DataFrame, opts: TrajectoryOptions = DEFAULT, materialize: bool = False, snapped: DataFrame | None = None
    ):
        self.opts = opts
        self.pings = pings
        self.materialize = materialize
        self._snapped = snapped

    @property
    def snapped(self) -> DataFrame:
        """Valid pings with bucket and grid point.

        With ``materialize`` they are written once as a Parquet table under the
        shared scratch folder and read back: every later step (the two
        branches of the ordered scan, stays, per-point counts) reads them
        several times, so on large inputs writing the few snapped columns
        costs less than snapping again, and it cuts the lineage before the
        shuffles. On small inputs the write costs more than it saves.
        """
        if self._snapped is None:
            s = snapped_pings(self.pings, self.opts)
            if self.materialize:
                path = new_run_dir(s.sparkSession, "snapped-pings")
                s.write.parquet(path)
                s = s.sparkSession.read.parquet(path)
            self._snapped = s
        return self._snapped

    @property
    def stays(self) -> DataFrame:
        return stays(self.snapped, self.opts)

    def moves(self, stays_df: DataFrame | None = None) -> DataFrame:
        return moves(self.stays if stays_df is None else stays_df, self.opts)

    def weighted(self) -> DataFrame:
        s = self.stays
        return weighted_moves(moves(s, self.opts), dwell(s, self.opts), self.opts)

    def edges(self) -> DataFrame:
        """The edge list: driverId, [date,] dayOfWeek_Hour, p1, p2, edge."""
        keys = [k for k in self.opts.keys if k != "driver_id"]
        w = self.weighted()
        return w.select(
            F.col("driver_id").alias("driverId"),
            *keys,
            point_label(F.col("p1_id")).alias("p1"),
            point_label(F.col("p2_id")).alias("p2"),
            F.col("edge").cast("int").alias("edge"),
        )

    def run_edges(self) -> DataFrame:
        """Edges weighted by the length of the stay just left."""
        keys = [k for k in self.opts.keys if k != "driver_id"]
        m = self.moves()
        return m.select(
            F.col("driver_id").alias("driverId"),
            *keys,
            point_label(F.col("p1_id")).alias("p1"),
            point_label(F.col("p2_id")).alias("p2"),
            F.col("run").cast("int").alias("edge"),
        )


def edges_of_snapped(snapped: DataFrame, opts: TrajectoryOptions = DEFAULT) -> DataFrame:
    """The edge list of pings that already carry their bucket and grid point."""
    s = stays(snapped, opts)
    w = weighted_moves(moves(s, opts), dwell(s, opts), opts)
    keys = [k for k in opts.keys if k != "driver_id"]
    return w.select(
        F.col("driver_id").alias("driverId"),
        *keys,
        point_label(F.col("p1_id")).alias("p1"),
        point_label(F.col("p2_id")).alias("p2"),
        F.col("edge").cast("int").alias("edge"),
    )
