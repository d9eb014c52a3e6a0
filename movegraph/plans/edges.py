"""Edge-list jobs: each driver's moves between grid points per hour-of-week bucket.

Every job takes ``(spark, data_dir)``, reads the ping table from ``data_dir``
and returns a lazy DataFrame. Pings count when they have a driver, a time and
a usable position; repeated pings count; trajectories are ordered by time,
then arrival number, unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import edge_key
from ..operators.grid import CITY_GRID, point_label
from ..operators.trajectory import BUCKET, DEFAULT, MoveGraph, TrajectoryOptions, dwell, with_calendar_keys
from ..sources.tables import read_pings
from .stored import stored_snapped_pings

# Seconds between two pings of a phone, nominally.
PING_SECONDS = 5

# Pings that a task sorts at once; larger tables are spread over more tasks.
PINGS_PER_TASK = 500_000


def scan_partitions(pings: DataFrame) -> int | None:
    """How many tasks the pings need, or None where that is too few to keep all cores busy."""
    needed = pings.count() // PINGS_PER_TASK
    return needed if needed > pings.sparkSession.sparkContext.defaultParallelism else None


def move_graph(spark: SparkSession, data_dir: str, opts: TrajectoryOptions = DEFAULT) -> MoveGraph:
    """The move graph of the ping table, from its stored snapped pings where there are any."""
    snapped = None
    if opts.grid == CITY_GRID and opts.hour_in_bucket and not opts.float32:
        snapped = stored_snapped_pings(spark, data_dir)
    if snapped is not None:
        snapped = with_calendar_keys(snapped, opts)
    pings = read_pings(spark, data_dir)
    return MoveGraph(pings, opts.with_(partitions=scan_partitions(pings)), snapped=snapped)


def weighted_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship edge list: one row per move, weighted by the trajectory's
    pings at the point left, over all its visits. A multiset: repeated moves
    repeat. Columns: driverId, dayOfWeek_Hour, p1, p2, edge."""
    return move_graph(spark, data_dir).edges()


def weighted_edges_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves weighted by the length of the stay just left."""
    return move_graph(spark, data_dir).run_edges()


def weighted_edges_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship edges with trajectories also split by UTC date, so the same
    weekday of different weeks is not joined by a false move."""
    return move_graph(spark, data_dir, DEFAULT.with_(per_date=True)).edges()


def weighted_edges_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship edges with trajectories in arrival order (seq), as a stream
    job sees them; a late ping makes moves where it arrived."""
    return move_graph(spark, data_dir, DEFAULT.with_(order="arrival")).edges()


def weighted_edges_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy stream job's literal output, for migration checks: times
    read as dates (every bucket is ``<weekday>_0``), coordinates rounded to
    32-bit floats, trajectories in arrival order."""
    opts = DEFAULT.with_(order="arrival", hour_in_bucket=False, float32=True)
    return move_graph(spark, data_dir, opts).edges()


def transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each move in order: move_no from 1, p1, p2, the last time at p1 and the
    first time at p2."""
    m = move_graph(spark, data_dir).moves()
    return m.select(
        "driver_id",
        BUCKET,
        F.col("move_no").cast("int").alias("move_no"),
        point_label(F.col("p1_id")).alias("p1"),
        point_label(F.col("p2_id")).alias("p2"),
        "left_ts",
        "ts",
    )


def stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trajectories collapsed into stays: maximal runs of pings at one point."""
    s = move_graph(spark, data_dir).stays
    return s.select(
        "driver_id",
        BUCKET,
        F.col("stay_no").cast("int").alias("stay_no"),
        point_label(F.col("point_id")).alias("point"),
        "pings",
        "first_ts",
        "last_ts",
    )


def trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trajectory's point labels in time order, repeats kept.

    Built from stays (a run-length form), so only one small struct per stay
    is collected; the array is expanded from it.
    """
    graph = move_graph(spark, data_dir)
    s, tasks = graph.stays, graph.opts.partitions
    if tasks:
        s = s.repartition(tasks, "driver_id", BUCKET)
    g = s.groupBy("driver_id", BUCKET).agg(
        F.array_sort(F.collect_list(F.struct("stay_no", "point_id", "pings"))).alias("runs"),
        F.sum("pings").alias("pings"),
        F.max("last_ts").alias("last_time"),
    )
    points = F.flatten(
        F.transform(
            F.col("runs"),
            lambda r: F.array_repeat(point_label(r["point_id"]), r["pings"].cast("int")),
        )
    )
    return g.select("driver_id", BUCKET, points.alias("points"), "pings", "last_time")


def point_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's pings and visits (separate stays) at each point per bucket."""
    d = dwell(move_graph(spark, data_dir).stays)
    return d.select("driver_id", BUCKET, point_label(F.col("point_id")).alias("point"), "pings", "visits")


def edge_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship edges as result messages: key = MD5 of bucket, p1 and p2;
    value = the edge as JSON. Keys repeat across drivers."""
    e = weighted_edges(spark, data_dir)
    return e.select(
        edge_key(F.col(BUCKET), F.col("p1"), F.col("p2")).alias("key"),
        F.to_json(F.struct("driverId", BUCKET, "p1", "p2", "edge")).alias("value"),
    )


def edge_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean edge weight per bucket and move over all drivers, with the number of
    edges and of distinct drivers, keyed by the MD5 message key."""
    e = weighted_edges(spark, data_dir)
    g = e.groupBy(BUCKET, "p1", "p2").agg(
        F.avg("edge").alias("avg_edge"),
        F.count(F.lit(1)).alias("n_edges"),
        F.countDistinct("driverId").alias("drivers"),
    )
    return g.withColumn("key", edge_key(F.col(BUCKET), F.col("p1"), F.col("p2")))


def move_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every move with the seconds spent before it: 5 s per ping of the stay left."""
    m = move_graph(spark, data_dir).moves()
    return m.select(
        "driver_id",
        BUCKET,
        "p1_id",
        "p2_id",
        (F.col("run") * F.lit(PING_SECONDS)).cast("double").alias("seconds"),
    )


def edge_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, least and greatest seconds per move and bucket over all drivers."""
    m = move_seconds(spark, data_dir)
    g = m.groupBy(BUCKET, "p1_id", "p2_id").agg(
        F.avg("seconds").alias("mean_s"),
        F.min("seconds").alias("min_s"),
        F.max("seconds").alias("max_s"),
        F.count(F.lit(1)).alias("moves"),
    )
    return g.select(
        BUCKET,
        point_label(F.col("p1_id")).alias("p1"),
        point_label(F.col("p2_id")).alias("p2"),
        "mean_s",
        "min_s",
        "max_s",
        "moves",
    )


def edge_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of move seconds per move and bucket
    (Spark's percentile sketch, mergeable across partitions)."""
    m = move_seconds(spark, data_dir)
    g = m.groupBy(BUCKET, "p1_id", "p2_id").agg(
        F.count(F.lit(1)).alias("moves"),
        F.percentile_approx("seconds", [0.5, 0.9], 10000).alias("q"),
    )
    return g.select(
        BUCKET,
        point_label(F.col("p1_id")).alias("p1"),
        point_label(F.col("p2_id")).alias("p2"),
        "moves",
        F.col("q")[0].alias("p50_s"),
        F.col("q")[1].alias("p90_s"),
    )


def edge_time_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean seconds per move in each bucket and calendar week, beside the mean
    over all weeks. Trajectories are split by week, so no move joins two."""
    m = move_graph(spark, data_dir, DEFAULT.with_(per_week=True)).moves()
    weeks = m.groupBy(BUCKET, "week_start", "p1_id", "p2_id").agg(
        F.count(F.lit(1)).alias("moves"), (F.sum("run") * PING_SECONDS).alias("seconds")
    )
    # One row per move and week: as many as the calendar has, whatever the traffic.
    move = Window.partitionBy(BUCKET, "p1_id", "p2_id")
    return weeks.select(
        BUCKET,
        "week_start",
        point_label(F.col("p1_id")).alias("p1"),
        point_label(F.col("p2_id")).alias("p2"),
        "moves",
        (F.col("seconds") / F.col("moves")).alias("mean_s"),
        (F.sum("seconds").over(move) / F.sum("moves").over(move)).alias("all_weeks_s"),
    )


def top_edges_per_bucket(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` moves used by the most drivers in each bucket (then most moves,
    then p1 and p2 as text)."""
    m = move_graph(spark, data_dir).moves()
    g = m.groupBy(BUCKET, "p1_id", "p2_id").agg(
        F.countDistinct("driver_id").alias("drivers"),
        F.count(F.lit(1)).alias("moves"),
    )
    g = g.withColumns({"p1": point_label(F.col("p1_id")), "p2": point_label(F.col("p2_id"))})
    w = Window.partitionBy(BUCKET).orderBy(F.desc("drivers"), F.desc("moves"), F.asc("p1"), F.asc("p2"))
    r = g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return r.select(BUCKET, F.col("rank").cast("int"), "p1", "p2", "drivers", "moves")


def point_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bucket and point: distinct points left for and entered from, and the
    number of moves out and in."""
    m = move_graph(spark, data_dir).moves()
    pairs = m.groupBy(BUCKET, "p1_id", "p2_id").agg(F.count(F.lit(1)).alias("n"))
    out_ = pairs.groupBy(BUCKET, F.col("p1_id").alias("point_id")).agg(
        F.count(F.lit(1)).alias("out_degree"), F.sum("n").alias("moves_out")
    )
    in_ = pairs.groupBy(BUCKET, F.col("p2_id").alias("point_id")).agg(
        F.count(F.lit(1)).alias("in_degree"), F.sum("n").alias("moves_in")
    )
    j = out_.join(in_, on=[BUCKET, "point_id"], how="full_outer")
    return j.select(
        BUCKET,
        point_label(F.col("point_id")).alias("point"),
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
        F.coalesce("moves_out", F.lit(0)).cast("bigint").alias("moves_out"),
        F.coalesce("moves_in", F.lit(0)).cast("bigint").alias("moves_in"),
    )


def approx_top_edges(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Heavy-hitter moves: every (p1, p2) with at least ``share`` of all moves.

    Counts are exact (a partially aggregated count per pair; the number of
    pairs is bounded by the grid); the total is a one-row aggregate.
    """
    m = move_graph(spark, data_dir).moves()
    per_pair = m.groupBy("p1_id", "p2_id").agg(F.count(F.lit(1)).alias("moves"))
    total = per_pair.agg(F.sum("moves").alias("n_all"), F.lit(1).alias("__one"))
    j = per_pair.withColumn("__one", F.lit(1)).join(F.broadcast(total), on="__one")
    return j.where(F.col("moves") >= F.lit(share) * F.col("n_all")).select(
        point_label(F.col("p1_id")).alias("p1"), point_label(F.col("p2_id")).alias("p2"), "moves"
    )
