"""Jobs about grid points, snapping and activity per bucket or driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timefmt import week_hour_bucket
from ..operators.grid import CITY_GRID, Grid, expand_grid_specs, grid_from_specs, point_label, usable_grid_specs
from ..operators.sequence import time_slice, with_previous
from ..operators.snap import snap_to_grid
from ..operators.trajectory import BUCKET, MINUTE
from ..session import stored
from ..sources.tables import read_pings, read_table, usable_position, valid_pings
from .edges import move_graph, scan_partitions


def grid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point of every usable grid setting in ``grid_specs``."""
    return expand_grid_specs(read_table(spark, data_dir, "grid_specs"))


def week_hour_bucket_of_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ping's weekday-and-hour bucket (null for a null time)."""
    p = read_pings(spark, data_dir)
    return p.select("seq", week_hour_bucket(F.col("ts")).alias(BUCKET))


def nearest_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ping with a usable position, snapped to the city grid, with the
    truncated distance to its point. No distance limit."""
    p = read_pings(spark, data_dir).where(usable_position(F.col("lat"), F.col("lon"))).select("seq", "lat", "lon")
    s = snap_to_grid(p, CITY_GRID)
    return s.select(
        "seq",
        F.col("point_id").cast("int").alias("point_id"),
        point_label(F.col("point_id")).alias("point"),
        "metres",
    )


def nearest_point_on_named_grid(spark: SparkSession, data_dir: str, grid_name: str) -> DataFrame:
    """Each ping with a usable position, snapped to the named grid setting."""
    grid = grid_from_specs(read_table(spark, data_dir, "grid_specs"), grid_name)
    p = read_pings(spark, data_dir).where(usable_position(F.col("lat"), F.col("lon"))).select("seq", "lat", "lon")
    return snap_to_grid(p, grid).select("seq", "point_id", "metres")


def nearest_point_fine_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapping to the finer central grid (``central_fine``)."""
    return nearest_point_on_named_grid(spark, data_dir, "central_fine")


def off_grid_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pings outside the city grid's bounding box, the side they left
    by (south, north, west, east: the first that applies) and their snap."""
    g = CITY_GRID
    p = valid_pings(read_pings(spark, data_dir))
    side = (
        F.when(F.col("lat") < g.south, "south")
        .when(F.col("lat") > g.north, "north")
        .when(F.col("lon") < g.west, "west")
        .when(F.col("lon") > g.east, "east")
    )
    off = p.withColumn("side", side).where(F.col("side").isNotNull())
    s = snap_to_grid(off, g)
    return s.select("seq", "driver_id", "side", point_label(F.col("point_id")).alias("point"), "metres")


def snapped_valid_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return move_graph(spark, data_dir).snapped


def unvisited_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """City grid points that no valid ping snaps to."""
    used = snapped_valid_pings(spark, data_dir).select("point_id").distinct()
    pts = CITY_GRID.points(spark)
    # The grid is a fixed 10,000 rows; the used set is at most as large.
    return pts.join(used, on="point_id", how="left_anti").select(
        F.col("point_id").cast("int").alias("point_id"),
        F.col("label").alias("point"),
        "lat",
        "lon",
    )


def top_points_per_bucket(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest points of each bucket: most pings, then most drivers,
    then lowest point number."""
    s = snapped_valid_pings(spark, data_dir)
    g = s.groupBy(BUCKET, "point_id").agg(
        F.count(F.lit(1)).alias("pings"),
        F.countDistinct("driver_id").alias("drivers"),
    )
    w = Window.partitionBy(BUCKET).orderBy(F.desc("pings"), F.desc("drivers"), F.asc("point_id"))
    r = g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return r.select(BUCKET, F.col("rank").cast("int"), point_label(F.col("point_id")).alias("point"), "pings", "drivers")


def snap_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bucket: pings, the greatest snap distance and approximate 50th, 90th
    and 99th percentiles."""
    s = snapped_valid_pings(spark, data_dir)
    g = s.groupBy(BUCKET).agg(
        F.count(F.lit(1)).alias("pings"),
        F.max("metres").alias("max_m"),
        F.percentile_approx("metres", [0.5, 0.9, 0.99], 10000).alias("q"),
    )
    return g.select(
        BUCKET,
        "pings",
        "max_m",
        F.col("q")[0].cast("bigint").alias("p50_m"),
        F.col("q")[1].cast("bigint").alias("p90_m"),
        F.col("q")[2].cast("bigint").alias("p99_m"),
    )


def approx_distinct_drivers_per_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city grid point over the whole period: exact pings and an estimate of
    distinct drivers.

    The estimate is a DataSketches HLL sketch (2^14 buckets, about 0.8 %
    relative error), merged map-side; it counts exactly while a point has few
    drivers, where a plain HyperLogLog's one-off errors are large in relative
    terms."""
    s = snapped_valid_pings(spark, data_dir)
    g = s.groupBy("point_id").agg(
        F.count(F.lit(1)).alias("pings"),
        F.hll_sketch_estimate(F.hll_sketch_agg("driver_id", 14)).alias("drivers"),
    )
    return g.select(point_label(F.col("point_id")).alias("point"), "pings", "drivers")


def last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest and earliest valid ping time and ping count per driver and bucket."""
    p = valid_pings(read_pings(spark, data_dir)).withColumn(BUCKET, week_hour_bucket(F.col("ts")))
    return p.groupBy("driver_id", BUCKET).agg(
        F.max("ts").alias("last_time"),
        F.min("ts").alias("first_time"),
        F.count(F.lit(1)).alias("pings"),
    )


def bucket_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bucket: pings, drivers, moves, distinct moves and distinct points."""
    mg = move_graph(spark, data_dir)
    s = mg.snapped
    pings = s.groupBy(BUCKET).agg(
        F.count(F.lit(1)).alias("pings"),
        F.countDistinct("driver_id").alias("drivers"),
        F.countDistinct("point_id").alias("points"),
    )
    m = mg.moves()
    pairs = m.groupBy(BUCKET, "p1_id", "p2_id").agg(F.count(F.lit(1)).alias("n"))
    mv = pairs.groupBy(BUCKET).agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("distinct_moves"))
    j = pings.join(mv, on=BUCKET, how="left")
    return j.select(
        BUCKET,
        "pings",
        "drivers",
        F.coalesce("moves", F.lit(0)).cast("bigint").alias("moves"),
        F.coalesce("distinct_moves", F.lit(0)).cast("bigint").alias("distinct_moves"),
        "points",
    )


def driver_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver: pings, first and last time, active buckets, distinct points
    and moves over all its trajectories."""
    mg = move_graph(spark, data_dir)
    s = mg.snapped
    per = s.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("pings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.countDistinct(BUCKET).alias("buckets"),
        F.countDistinct("point_id").alias("points"),
    )
    mv = mg.moves().groupBy("driver_id").agg(F.count(F.lit(1)).alias("moves"))
    j = per.join(mv, on="driver_id", how="left")
    return j.select(
        "driver_id", "pings", "first_ts", "last_ts", "buckets", "points",
        F.coalesce("moves", F.lit(0)).cast("bigint").alias("moves"),
    )


def compare_grids(pings: DataFrame, grids: list[Grid], partitions: int | None = None) -> DataFrame:
    """How each grid divides the pings: points visited, the median snap distance,
    moves, distinct edges, and edges that two drivers or more made.

    The order of a driver's pings does not depend on the grid, so the pings are
    snapped to all grids, written and sorted once, in ``partitions`` tasks.
    """
    snapped = valid_pings(pings).select("seq", "driver_id", "lat", "lon", "ts", week_hour_bucket(F.col("ts")).alias(BUCKET))
    for i, grid in enumerate(grids):
        snapped = snap_to_grid(snapped, grid, point_id=f"point_{i}", metres=f"metres_{i}")
    snapped = stored(snapped.drop("lat", "lon"), "snapped-pings")

    def by_grid(df: DataFrame, **columns: str) -> DataFrame:
        """A row of each ping for every grid, with the grid's own columns."""
        each = [F.struct(F.lit(i).alias("grid"), *(F.col(f"{c}_{i}").alias(name) for name, c in columns.items())) for i in range(len(grids))]
        return df.select(*(c for c in ("driver_id", BUCKET) if c in df.columns), F.inline(F.array(*each)))

    visited = by_grid(snapped, point="point").select("grid", "point").distinct().groupBy("grid").agg(F.count(F.lit(1)).alias("visited"))
    # The lower middle one; it counts how often each whole metre occurs.
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY metres)")
    medians = by_grid(snapped, metres="metres").groupBy("grid").agg(median.cast("bigint").alias("median_m"))
    keys, points = ["driver_id", BUCKET], [f"point_{i}" for i in range(len(grids))]
    rows = snapped.select(*keys, "ts", "seq", *points, time_slice(F.col("ts")).alias(MINUTE))
    rows = rows.repartition(*[partitions] * bool(partitions), *keys, MINUTE)
    rows = with_previous(rows, keys, ["ts", "seq"], F.col(MINUTE), F.struct(*points), "before")
    rows = rows.select("*", *(F.col(f"before.point_{i}").alias(f"before_{i}") for i in range(len(grids))))
    moves = by_grid(rows, p1="before", p2="point").where("p1 <> p2")
    edges = moves.groupBy("grid", BUCKET, "p1", "p2").agg(
        F.count(F.lit(1)).alias("n"), (F.min("driver_id") != F.max("driver_id")).alias("shared")
    )
    edges = edges.groupBy("grid").agg(
        F.sum("n").alias("moves"), F.count(F.lit(1)).alias("edges"), F.count_if("shared").alias("shared_edges")
    )
    known = [(i, grid.name, grid.size) for i, grid in enumerate(grids)]
    report = pings.sparkSession.createDataFrame(known, "grid int, grid_name string, points bigint")
    for part in (visited, medians, edges):
        report = report.join(part, "grid", "left")
    counts = {c: F.coalesce(c, F.lit(0)) for c in ("visited", "moves", "edges", "shared_edges")}
    return report.withColumns(counts).select("grid_name", "points", "visited", "median_m", "moves", "edges", "shared_edges")


def grid_report(pings: DataFrame, grid: Grid) -> DataFrame:
    """How one grid divides the pings, as one row."""
    return compare_grids(pings, [grid])


def grid_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable grid settings on the real pings, to choose how finely to divide the city.

    The settings are a short, hand-entered table.
    """
    specs = usable_grid_specs(read_table(spark, data_dir, "grid_specs"))
    bounds = ["south", "north", "west", "east"]
    finite = [F.abs(c) < float("inf") for c in bounds]
    found = specs.where(finite[0] & finite[1] & finite[2] & finite[3]).collect()
    grids = [Grid(*(float(g[c]) for c in bounds), int(g["lat_steps"]), int(g["lon_steps"]), g["grid_name"]) for g in found]
    pings = read_pings(spark, data_dir)
    if not grids:
        return compare_grids(pings.limit(0), [CITY_GRID]).limit(0)
    return compare_grids(pings, grids, scan_partitions(pings))
