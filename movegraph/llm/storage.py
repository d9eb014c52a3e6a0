"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from movegraph.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so later steps neither recompute it
    nor depend on the executors that made it."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Large intermediate tables that a job removes when it has done with them."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.made: list[str] = []

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """Like :func:`stored`, until :meth:`remove`."""
        path = new_run_dir(self.spark, name)
        self.made.append(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        """Remove the tables that this object wrote."""
        while self.made:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.made.pop())
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
