"""Replaying stored pings as broker messages, to feed the stream jobs.

Each ping becomes a message keyed ``{"driverId": n}`` with the value
``{"driverId": n, "time": "yyyy-MM-dd HH:mm:ss.ffffff", "lat": x, "long": y}``.
Messages of one driver go to one partition in ascending arrival number, so a
consumer sees each driver's pings in the order they first arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timefmt import utc_text


def replay_messages(pings: DataFrame) -> DataFrame:
    """``seq, key, value`` (JSON text) for every ping with a driver, a time
    and finite coordinates; repeated pings are published again."""
    finite = ~F.isnan("lat") & ~F.isnan("lon") & (F.abs("lat") != float("inf")) & (F.abs("lon") != float("inf"))
    p = pings.where(
        F.col("driver_id").isNotNull() & F.col("ts").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull() & finite
    )
    # A driver id of digits travels as a JSON number, any other as a string.
    number = F.when(F.col("driver_id").rlike(r"^(0|[1-9]\d{0,37})\z"), F.concat(F.lit('{"driverId":'), "driver_id", F.lit("}")))
    key = F.coalesce(number, F.to_json(F.struct(F.col("driver_id").alias("driverId"))))
    rest = F.to_json(F.struct(utc_text(F.col("ts")).alias("time"), F.col("lat").alias("lat"), F.col("lon").alias("long")))
    value = F.concat(key.substr(F.lit(1), F.length(key) - 1), F.lit(","), rest.substr(F.lit(2), F.length(rest)))
    return p.select("seq", key.alias("key"), value.alias("value"), "driver_id")


def publish(
    messages: DataFrame, partitions: int, format: str = "parquet", path: str | None = None, options: dict | None = None
) -> None:
    """Write replay messages: each driver's to one partition, in ascending seq.

    ``format="kafka"`` sends to the topic in ``options``; the key decides the
    partition there. Any file format writes ``partition, key, value`` files,
    one folder per partition, each sorted by seq.
    """
    m = messages.withColumn("partition", F.pmod(F.xxhash64("driver_id"), F.lit(partitions)).cast("int"))
    # Sorted by partition first: the file writer keeps an order that begins with its own.
    m = m.repartition(partitions, "partition").sortWithinPartitions("partition", "seq")
    out = m.select(
        "partition",
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
    )
    if format == "kafka":
        out.drop("partition").write.format("kafka").options(**(options or {})).save()
    else:
        out.write.mode("overwrite").format(format).partitionBy("partition").save(path)
