"""Points for the city that lie denser where cars drive more."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.grid import CITY_GRID, Grid
from ..operators.nearest import snap_to_points
from ..session import new_run_dir
from ..sources.tables import read_pings, valid_pings

DEEPEST = 11  # depth of the smallest boxes that are still quartered
QUARTERED = 3_333  # each adds three points to the first


def dense_points(pings: DataFrame, area: Grid = CITY_GRID, quartered: int = QUARTERED) -> DataFrame:
    """Centres of boxes that the area is cut into: ``point_id, depth, row, col, lat, lon``.

    Depth ``d`` cuts the area into 2^d by 2^d boxes. The boxes with the most
    pings are quartered; every box that is not itself quartered gives a point.
    Points are numbered from the south, then from the west.
    """
    size = 1 << DEEPEST
    height, width = area.north - area.south, area.east - area.west
    inside = pings.where(F.col("lat").between(area.south, area.north) & F.col("lon").between(area.west, area.east))
    row = F.least(F.floor((F.col("lat") - area.south) / height * size), F.lit(size - 1))
    col = F.least(F.floor((F.col("lon") - area.west) / width * size), F.lit(size - 1))
    smallest = inside.groupBy(row.alias("r"), col.alias("c")).agg(F.count(F.lit(1)).alias("n"))
    # The number of boxes is bounded, whatever the number of pings.
    boxes = smallest.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(DEEPEST))))
    up = F.pow(F.lit(2), DEEPEST - F.col("depth"))
    boxes = boxes.groupBy("depth", F.floor(F.col("r") / up).cast("int").alias("row"), F.floor(F.col("c") / up).cast("int").alias("col"))
    fullest = boxes.agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "depth", "row", "col").limit(quartered).select("depth", "row", "col")
    quarter = F.explode(F.array(*[F.struct(F.lit(i).alias("up"), F.lit(j).alias("right")) for i in (0, 1) for j in (0, 1)]))
    parts = fullest.select("*", quarter.alias("q")).select(
        (F.col("depth") + 1).alias("depth"),
        (F.col("row") * 2 + F.col("q.up")).alias("row"),
        (F.col("col") * 2 + F.col("q.right")).alias("col"),
    )
    whole = pings.sparkSession.createDataFrame([(0, 0, 0)], "depth int, row int, col int")
    left = whole.unionByName(parts).join(fullest, ["depth", "row", "col"], "left_anti")
    boxes_across = F.pow(F.lit(2.0), F.col("depth"))
    placed = left.select(
        "depth",
        "row",
        "col",
        (area.south + (F.col("row") + 0.5) / boxes_across * height).alias("lat"),
        (area.west + (F.col("col") + 0.5) / boxes_across * width).alias("lon"),
    )
    numbered = placed.coalesce(1).sortWithinPartitions("lat", "lon")  # at most 3 * quartered + 1 rows
    return numbered.withColumn("point_id", F.monotonically_increasing_id())


def adaptive_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """10,000 points by traffic, with the pings nearest to each.

    The points and every ping's point are stored as tables first.
    """
    out = new_run_dir(spark, "adaptive-points")
    pings = valid_pings(read_pings(spark, data_dir))
    dense_points(pings).write.parquet(f"{out}/points")
    points = spark.read.parquet(f"{out}/points")
    snap_to_points(pings, points).write.parquet(f"{out}/pings")
    counts = spark.read.parquet(f"{out}/pings").groupBy("point_id").agg(F.count(F.lit(1)).alias("pings"))
    found = points.join(counts, "point_id", "left")
    return found.select("depth", "row", "col", "lat", "lon", F.coalesce("pings", F.lit(0)).alias("pings"))
