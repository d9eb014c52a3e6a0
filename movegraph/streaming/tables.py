"""Tables that a stream keeps current in place.

Rows are dealt to shards. A micro-batch reads the shards that it touches, and
writes them anew; the others stay as they are. So a batch costs as much as what
it changes, and the table has as many files as its rows need, however long the
stream has been running.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ShardedTable:
    """Rows of ``schema`` under ``path``, each with an integer ``shard``.

    Every version of a shard is a folder named after the micro-batch that wrote
    it, and every micro-batch leaves the list of current versions. A batch that
    is replayed after a failure starts from the list before it, so nothing is
    counted twice. Versions that no replay can need are removed if this object
    wrote them; those of earlier runs are left.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema
        self.made: set[str] = set()

    def _files(self, path: str):
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def versions(self, epoch: int | None = None) -> dict[int, int]:
        """The micro-batch that last wrote each shard, as of ``epoch`` or of now."""
        if epoch is None:
            fs, p = self._files(f"{self.path}/versions/epoch=*/_SUCCESS")
            epoch = max((int(s.getPath().getParent().getName()[6:]) for s in fs.globStatus(p) or ()), default=-1)
        listed = f"{self.path}/versions/epoch={epoch}"
        fs, p = self._files(listed)
        if epoch < 0 or not fs.exists(p):
            return {}
        return {r["shard"]: r["written"] for r in self.spark.read.schema("shard int, written int").parquet(listed).collect()}

    def read(self, epoch: int | None = None, shards: Iterable[int] | None = None) -> DataFrame:
        """The rows of some or all shards, as of ``epoch`` or of now."""
        known = self.versions(epoch)
        folders = [self._folder(s, known[s]) for s in (known if shards is None else shards) if s in known]
        schema = f"{self.schema}, shard int"
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.path}/rows").parquet(*folders).drop("epoch")

    def _folder(self, shard: int, written: int) -> str:
        return f"{self.path}/rows/epoch={written}/shard={shard}"

    def replace(self, rows: DataFrame, epoch: int, shards: Iterable[int]) -> None:
        """Let ``rows``, which carry their ``shard``, take the place of what is in ``shards``."""
        before, shards = self.versions(epoch - 1), set(shards)
        if shards:
            # Large shards are spread over tasks, small ones share a task.
            spread = rows.hint("rebalance", "shard")
            spread.write.mode("overwrite").partitionBy("shard").parquet(f"{self.path}/rows/epoch={epoch}")
        filled = {s for s in shards if self._exists(self._folder(s, epoch))}
        now = {s: e for s, e in before.items() if s not in shards} | dict.fromkeys(filled, epoch)
        listed = f"{self.path}/versions/epoch={epoch}"
        self.spark.createDataFrame(list(now.items()), "shard int, written int").coalesce(1).write.mode("overwrite").parquet(listed)
        needed = {self._folder(*v) for v in (*before.items(), *now.items())} | {listed, f"{self.path}/versions/epoch={epoch - 1}"}
        for folder in self.made - needed:
            fs, p = self._files(folder)
            fs.delete(p, True)
        self.made = (self.made & needed) | {listed} | {self._folder(s, epoch) for s in filled}

    def _exists(self, folder: str) -> bool:
        fs, p = self._files(folder)
        return fs.exists(p)

    def merge(self, new: DataFrame, epoch: int, combine: Callable[[DataFrame], DataFrame]) -> list[int]:
        """Combine new rows, which carry their ``shard``, with those of their shards; returns the shards.

        ``combine`` sees old and new rows together and returns what stays.
        """
        touched = [r["shard"] for r in new.select("shard").distinct().collect()]
        self.replace(combine(new.unionByName(self.read(epoch - 1, touched))), epoch, touched)
        return touched
