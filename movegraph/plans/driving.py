"""Jobs about how drivers really moved: drives, driven paths and speeds on the road."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.geodesy import with_geodesic_metres
from ..functions.timefmt import week_hour_bucket
from ..operators.components import connected_groups
from ..operators.grid import CITY_GRID, point_label
from ..operators.sequence import number_runs, time_slice, with_previous
from ..operators.tracks import phone_tracks
from ..operators.trajectory import BUCKET
from ..session import stored
from ..sources.tables import read_pings, read_table, valid_pings
from .edges import move_graph
from .trips import clean_trips

SILENCE = 15 * 60  # seconds without a ping that end a drive
CELL = 10 * 60  # seconds of a driver's time that one task joins with trips
MAX_WAIT, MAX_SPEED = 60.0, 50.0  # seconds and metres per second beyond which two pings are no segment


def _seconds(later: Column | str, earlier: Column | str) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


def drives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's pings cut into drives at silences of over 15 minutes.

    A drive may cross hours, days and weeks. Cuts are found by the two-level
    scan, so a driver who never pauses is still spread over many tasks.
    """
    pings = move_graph(spark, data_dir).snapped.select("driver_id", "seq", "ts", "point_id")
    silent = lambda before, now: _seconds(now, before) > SILENCE
    cut = number_runs(pings, ["driver_id"], ["ts", "seq"], time_slice(F.col("ts")), "ts", "drive_no", silent)
    order = F.struct("ts", "seq")
    found = cut.groupBy("driver_id", "drive_no").agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count(F.lit(1)).alias("pings"),
        F.min_by("point_id", order).alias("origin"),
        F.max_by("point_id", order).alias("dest"),
    )
    return found.select(
        "driver_id",
        F.col("drive_no").cast("int").alias("drive_no"),
        week_hour_bucket(F.col("started_at")).alias(BUCKET),
        "started_at",
        "ended_at",
        _seconds("ended_at", "started_at").alias("seconds"),
        "pings",
        point_label(F.col("origin")).alias("origin_point"),
        point_label(F.col("dest")).alias("dest_point"),
    )


def pings_of_trips(trips: DataFrame, pings: DataFrame) -> DataFrame:
    """Every ping of a trip's driver between its start and its end, with the ``trip_id``.

    Trips and pings meet by driver and ten-minute cell, so a busy driver's
    pings are spread over as many tasks as there are cells.
    """
    cell = lambda ts: time_slice(ts, CELL)
    asked = trips.select("trip_id", "driver_id", "started_at", "ended_at").withColumn(
        "cell", F.explode(F.sequence(cell(F.col("started_at")), cell(F.col("ended_at"))))
    )
    met = pings.withColumn("cell", cell(F.col("ts"))).join(asked, ["driver_id", "cell"])
    return met.where(F.col("ts").between(F.col("started_at"), F.col("ended_at"))).drop("started_at", "ended_at")


def trip_driven_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid points that each completed trip passed, in order, from its driver's pings.

    Pings are collapsed into runs where they meet their trips; only the first
    ping of each run is gathered by trip.
    """
    completed = clean_trips(read_table(spark, data_dir, "trips")).where(F.col("seconds").isNotNull())
    pings = move_graph(spark, data_dir).snapped.select("driver_id", "seq", "ts", "point_id")
    met = ["driver_id", "cell", "trip_id"]
    before = F.lag("point_id").over(Window.partitionBy(*met).orderBy("ts", "seq"))
    mine = pings_of_trips(completed, pings).withColumn("starts", F.coalesce(before != F.col("point_id"), F.lit(True)))
    runs = mine.groupBy(*met).agg(
        F.count(F.lit(1)).alias("pings"), F.collect_list(F.when(F.col("starts"), F.struct("ts", "seq", "point_id"))).alias("runs")
    )
    paths = runs.groupBy("trip_id").agg(F.sum("pings").alias("pings"), F.array_sort(F.flatten(F.collect_list("runs"))).alias("runs"))
    # A run may go on in the next cell.
    changes = F.filter("runs", lambda run, i: (i == 0) | (run["point_id"] != F.get("runs", i - 1)["point_id"]))
    paths = paths.select("trip_id", "pings", F.transform(changes, lambda run: point_label(run["point_id"])).alias("path"))
    return completed.select("trip_id", "driver_id").join(paths, "trip_id", "left").select(
        "trip_id",
        "driver_id",
        F.coalesce("pings", F.lit(0)).alias("pings"),
        F.coalesce("path", F.array().cast("array<string>")).alias("path"),
    )


def road_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of consecutive pings of a driver that show how fast the road was.

    Each has the point, bucket and time of its earlier ping, ``metres`` and
    ``seconds``. Longer waits are signal gaps, faster ones position jumps.
    """
    pings = move_graph(spark, data_dir).snapped.select("driver_id", "seq", "ts", "lat", "lon", "point_id", BUCKET)
    before = F.struct(*[F.col(c).alias(c) for c in ("lat", "lon", "ts", "point_id", BUCKET)])
    pairs = with_previous(pings, ["driver_id"], ["ts", "seq"], time_slice(F.col("ts")), before, "before")
    pairs = pairs.select(
        "driver_id",
        "lat",
        "lon",
        F.col("before.lat").alias("from_lat"),
        F.col("before.lon").alias("from_lon"),
        F.col("before.ts").alias("from_ts"),
        F.col("before.point_id").alias("from_id"),
        F.col(f"before.{BUCKET}").alias("from_bucket"),
        _seconds("ts", "before.ts").alias("seconds"),
    ).where((F.col("seconds") > 0) & (F.col("seconds") <= MAX_WAIT))
    found = with_geodesic_metres(pairs, "metres", "from_lat", "from_lon", "lat", "lon")
    found = found.where(F.col("metres") / F.col("seconds") <= MAX_SPEED)
    return found.select(
        "driver_id", F.col("from_ts").alias("ts"), F.col("from_id").alias("point_id"), F.col("from_bucket").alias(BUCKET), "metres", "seconds"
    )


def traffic_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed at each grid point per bucket, beside the point's usual speed."""
    hours = road_segments(spark, data_dir).groupBy(BUCKET, "point_id").agg(
        F.count(F.lit(1)).alias("segments"), F.sum("metres").alias("metres"), F.sum("seconds").alias("seconds")
    )
    point = Window.partitionBy("point_id")  # 168 rows at most
    return hours.select(
        BUCKET,
        point_label(F.col("point_id")).alias("point"),
        "segments",
        (F.col("metres") / F.col("seconds")).alias("speed_mps"),
        (F.sum("metres").over(point) / F.sum("seconds").over(point)).alias("usual_mps"),
    )


def slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of neighbouring points and hours in which traffic ran at under half its usual speed.

    Points touch their eight neighbours, in the same hour and the ones next to
    it. A slowdown is named by its first hour and the least point in it.
    """
    hour = time_slice(F.col("ts"), 3600)
    driven = road_segments(spark, data_dir).groupBy("point_id", hour.alias("hour"), "driver_id").agg(
        F.count(F.lit(1)).alias("segments"), F.sum("metres").alias("metres"), F.sum("seconds").alias("seconds")
    )
    driven = stored(driven, "road-hours")
    speed = F.sum("metres") / F.sum("seconds")
    usual = driven.groupBy("point_id").agg(speed.alias("usual"))
    cells = driven.groupBy("point_id", "hour").agg(speed.alias("speed")).join(usual, "point_id").where(F.col("speed") < F.col("usual") / 2)
    node = lambda h, point: h * CITY_GRID.size + point  # ordered by hour, then point
    slow = stored(cells.select("hour", "point_id", node(F.col("hour"), F.col("point_id")).alias("node")), "slow-hours")

    cols = CITY_GRID.cols
    steps = [(h, r, c) for h in (0, 1) for r in (-1, 0, 1) for c in (-1, 0, 1) if (h, r, c) > (0, 0, 0)]  # the others mirror these
    near = F.explode(F.array(*[F.struct(*[F.lit(x).alias(n) for n, x in zip("hrc", step)]) for step in steps]))
    around = slow.select("*", near.alias("by")).where((F.col("point_id") % cols + F.col("by.c")).between(0, cols - 1))
    beside = node(F.col("hour") + F.col("by.h"), F.col("point_id") + F.col("by.r") * cols + F.col("by.c"))
    row = F.floor(F.col("point_id") / cols) + F.col("by.r")
    links = around.where(row.between(0, CITY_GRID.rows - 1)).select(F.col("node").alias("a"), beside.alias("b"))
    links = links.join(slow.select(F.col("node").alias("b")), "b", "left_semi")

    of_group = connected_groups(slow, links).join(slow, "node").select("root", "hour", "point_id")
    start = lambda h: F.timestamp_seconds(h * 3600)
    return driven.join(of_group, ["hour", "point_id"]).groupBy("root").agg(
        F.max("hour").alias("last"),
        F.countDistinct("point_id").alias("points"),
        F.countDistinct("driver_id").alias("drivers"),
        F.sum("segments").alias("segments"),
        speed.alias("speed_mps"),
    ).select(
        start(F.floor(F.col("root") / CITY_GRID.size)).alias("started_at"),
        point_label(F.col("root") % CITY_GRID.size).alias("point"),
        start(F.col("last") + 1).alias("ended_at"),
        "points",
        "drivers",
        "segments",
        "speed_mps",
    )


def device_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pings of each device id split into tracks that one phone can have driven."""
    return phone_tracks(valid_pings(read_pings(spark, data_dir)))
