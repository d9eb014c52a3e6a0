"""Jobs that write tables: the de-duplicated pings, the ping quarantine, the
cleaned trip log and edge tables. Each takes an output path and overwrites it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .edges import weighted_edges
from .ingest import move_graph_from_lines, ping_dedup, ping_quarantine, uploaded_lines
from .models import trip_duration_model
from .trips import trip_log_clean
from ..sources.csv_lines import distinct_lines, typed_lines
from ..sources.tables import read_pings


def write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_dedup_pings(spark: SparkSession, data_dir: str, out: str) -> None:
    write(ping_dedup(spark, data_dir), out)


def write_quarantine(spark: SparkSession, data_dir: str, usable_out: str, quarantine_out: str) -> None:
    """Usable pings (all columns) to one table, the others with their reason
    to another."""
    q = ping_quarantine(spark, data_dir).select("seq", "reason")
    p = read_pings(spark, data_dir).join(q, on="seq")
    write(p.where(F.col("reason").isNull()).drop("reason"), usable_out)
    write(p.where(F.col("reason").isNotNull()), quarantine_out)


def write_clean_trips(spark: SparkSession, data_dir: str, out: str) -> None:
    write(trip_log_clean(spark, data_dir), out)


def write_edge_table(spark: SparkSession, data_dir: str, out: str) -> None:
    """The weighted edge list, partitioned by bucket."""
    write(weighted_edges(spark, data_dir), out, ["dayOfWeek_Hour"])


def write_upload_edges(spark: SparkSession, data_dir: str, edges_out: str, rejected_out: str) -> None:
    """The edge list of the uploaded CSV files, and the lines that failed a check with their reason."""
    lines = uploaded_lines(spark, data_dir)
    typed = typed_lines(lines)
    write(move_graph_from_lines(typed).edges(), edges_out, ["dayOfWeek_Hour"])
    failed = typed.where(F.col("outcome") != "ok").select("file", "line", F.col("outcome").alias("reason"))
    write(distinct_lines(lines).join(failed, ["file", "line"]), rejected_out)


def write_duration_predictions(spark: SparkSession, data_dir: str, model_out: str, predictions_out: str) -> None:
    """Fit the trip-duration model, save it at ``model_out`` and write its
    predictions (held-out trips and requests) to ``predictions_out``."""
    write(trip_duration_model(spark, data_dir, model_out), predictions_out, ["kind"])
