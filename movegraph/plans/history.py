"""One history of all pings, from the typed table, the broker's messages and uploaded files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.csv_lines import typed_lines
from ..sources.messages import decoded_records
from ..sources.tables import read_pings, read_table, valid_ping_condition
from .ingest import uploaded_lines

PING = ["driver_id", "ts", "lat", "lon"]
FEEDS = ("table", "messages", "files")


def all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the three feeds once: ``feed``, where it came from, the ping's fields, and ``usable``."""
    messages = decoded_records(read_table(spark, data_dir, "ping_messages"))
    lines = typed_lines(uploaded_lines(spark, data_dir))
    place = lambda *columns: F.concat_ws(":", *columns).alias("record")
    ok = F.col("outcome") == "ok"
    feeds = [
        read_pings(spark, data_dir).select(place("seq"), *PING, F.lit(True).alias("decoded")),
        messages.select(place("partition", "offset"), *PING, ok.alias("decoded")),
        lines.select(place("file", "line"), *PING, ok.alias("decoded")),
    ]
    records = reduce(DataFrame.unionByName, (f.withColumn("feed", F.lit(name)) for name, f in zip(FEEDS, feeds)))
    records = records.withColumn("driver_id", F.trim("driver_id"))
    usable = F.col("decoded") & (F.col("driver_id") != "") & valid_ping_condition()
    return records.withColumn("usable", F.coalesce(usable, F.lit(False))).drop("decoded")


def write_history(spark: SparkSession, data_dir: str, pings_out: str, rejected_out: str) -> None:
    """Write the merged pings, and the records of every feed that are no usable ping.

    Records with one driver, time and position are one ping, whichever feeds
    they come from; how many each feed brought is kept.
    """
    records = all_records(spark, data_dir)
    counts = [F.count_if(F.col("feed") == name).alias(f"from_{name}") for name in FEEDS]
    records.where("usable").groupBy(*PING).agg(*counts).write.mode("overwrite").parquet(pings_out)
    records.where("not usable").drop("usable").write.mode("overwrite").partitionBy("feed").parquet(rejected_out)


def ping_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged pings of all feeds, stored as a table."""
    out = new_run_dir(spark, "ping-history")
    write_history(spark, data_dir, f"{out}/pings", f"{out}/rejected")
    return spark.read.parquet(f"{out}/pings")
