"""Regular latitude/longitude grids and their points.

A grid has ``rows`` latitudes evenly spaced from ``south`` to ``north`` and
``cols`` longitudes evenly spaced from ``west`` to ``east``, ends included.
Point ``n = row * cols + col`` counts from the first row and column, with the
longitude varying fastest, and is labelled ``POINT_<n>``. Bounds entered
upside down (``south > north``) are used as given, so the first row is then
the northern one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Grid:
    south: float
    north: float
    west: float
    east: float
    rows: int
    cols: int
    name: str = "grid"

    def __post_init__(self):
        if self.rows < 1 or self.cols < 1:
            raise ValueError(f"grid {self.name!r} needs at least one row and one column")

    @property
    def lat_step(self) -> float:
        return (self.north - self.south) / (self.rows - 1) if self.rows > 1 else 0.0

    @property
    def lon_step(self) -> float:
        return (self.east - self.west) / (self.cols - 1) if self.cols > 1 else 0.0

    @property
    def size(self) -> int:
        return self.rows * self.cols

    def lat_of_row(self, row: Column) -> Column:
        return F.lit(self.south) + row.cast("double") * F.lit(self.lat_step)

    def lon_of_col(self, col: Column) -> Column:
        return F.lit(self.west) + col.cast("double") * F.lit(self.lon_step)

    def points(self, spark: SparkSession) -> DataFrame:
        """One row per grid point: point_id, label, row, col, lat, lon."""
        n = F.col("id")
        row = (n / F.lit(self.cols)).cast("int")
        col = (n % F.lit(self.cols)).cast("int")
        return spark.range(self.size).select(
            n.alias("point_id"),
            point_label(n).alias("label"),
            row.alias("row"),
            col.alias("col"),
            self.lat_of_row(row).alias("lat"),
            self.lon_of_col(col).alias("lon"),
        )


# The city grid of the legacy stream job: 100 x 100 points between these bounds
# (degrees, WGS-84), south-west corner first.
CITY_GRID = Grid(
    south=35.68602496156509,
    north=35.75822235875991,
    west=51.24860651228167,
    east=51.479952120431854,
    rows=100,
    cols=100,
    name="city",
)


def point_label(point_id: Column) -> Column:
    """The text label of a grid point, ``POINT_<n>``."""
    return F.concat(F.lit("POINT_"), point_id.cast("string"))


def usable_grid_specs(specs: DataFrame) -> DataFrame:
    """Grid settings that describe a grid: bounds present, at least one step each way."""
    return specs.where(
        F.col("south").isNotNull()
        & F.col("north").isNotNull()
        & F.col("west").isNotNull()
        & F.col("east").isNotNull()
        & (F.col("lat_steps") >= 1)
        & (F.col("lon_steps") >= 1)
    )


def expand_grid_specs(specs: DataFrame) -> DataFrame:
    """Every point of every usable grid setting.

    Each setting expands to ``lat_steps * lon_steps`` rows with ``sequence`` and
    ``explode``; the work is spread over the settings' partitions, and a large
    setting is split further by first exploding its rows and then its columns.
    """
    g = usable_grid_specs(specs)
    lat_step = F.when(F.col("lat_steps") > 1, (F.col("north") - F.col("south")) / (F.col("lat_steps") - 1)).otherwise(
        F.lit(0.0)
    )
    lon_step = F.when(F.col("lon_steps") > 1, (F.col("east") - F.col("west")) / (F.col("lon_steps") - 1)).otherwise(
        F.lit(0.0)
    )
    rows = g.select(
        "grid_name",
        "south",
        "west",
        "lon_steps",
        lat_step.alias("lat_step"),
        lon_step.alias("lon_step"),
        F.explode(F.sequence(F.lit(0), F.col("lat_steps") - 1)).alias("row"),
    )
    cells = rows.select("*", F.explode(F.sequence(F.lit(0), F.col("lon_steps") - 1)).alias("col"))
    point_id = F.col("row").cast("bigint") * F.col("lon_steps") + F.col("col")
    return cells.select(
        "grid_name",
        point_id.alias("point_id"),
        point_label(point_id).alias("label"),
        F.col("row").cast("int").alias("row"),
        F.col("col").cast("int").alias("col"),
        (F.col("south") + F.col("row").cast("double") * F.col("lat_step")).alias("lat"),
        (F.col("west") + F.col("col").cast("double") * F.col("lon_step")).alias("lon"),
    )


def grid_from_specs(specs: DataFrame, grid_name: str) -> Grid:
    """Read one named grid setting into a :class:`Grid`.

    The settings table is small and does not grow with the data; only the one
    matching row is brought to the driver.
    """
    rows = usable_grid_specs(specs).where(F.col("grid_name") == grid_name).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"no usable grid setting named {grid_name!r}")
    r = rows[0]
    return Grid(
        south=float(r["south"]),
        north=float(r["north"]),
        west=float(r["west"]),
        east=float(r["east"]),
        rows=int(r["lat_steps"]),
        cols=int(r["lon_steps"]),
        name=grid_name,
    )
