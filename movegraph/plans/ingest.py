"""Ingest jobs: decoding broker messages and CSV uploads, and checking pings.

These jobs watch the inputs of the edge jobs: what decodes, what is set aside
and why, what arrives twice, late or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geodesy import with_geodesic_metres
from ..functions.timefmt import utc_hour, week_hour_bucket
from ..operators.sequence import number_slice, time_slice, with_max_before, with_previous
from ..operators.trajectory import DEFAULT, MoveGraph
from ..session import path_exists, stored
from ..sources.csv_lines import read_csv_files, typed_lines
from ..sources.messages import decoded_records, distinct_records, with_valid_time
from ..sources.replay import replay_messages
from ..streaming.jobs import edge_message_rows, message_edges_of_pings
from ..sources.tables import read_pings, read_table, valid_pings

# Ping checks, in the order they apply.
QUARANTINE_REASONS = ("null_driver", "null_time", "null_position", "not_a_number", "out_of_range")


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ping_messages")


def ping_json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct record with its key as text and the typed payload; fields
    that do not decode are null, nothing is filtered."""
    r = decoded_records(_messages(spark, data_dir))
    return r.select(
        "partition",
        "offset",
        "_key",
        F.col("driver_id").alias("driverId"),
        "lat",
        F.col("lon").alias("long"),
        F.col("ts").alias("time"),
    )


def message_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per partition and decode outcome, with the offsets they span."""
    r = decoded_records(_messages(spark, data_dir))
    return r.groupBy("partition", "outcome").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )


def message_offset_gaps(spark: SparkSession, data_dir: str, span: int = 1 << 20) -> DataFrame:
    """Offset ranges missing inside each partition (records lost before reading).

    Offsets are compared with their predecessor by the two-level scan, in
    slices of ``span`` offsets, so no task holds a whole partition's offsets.
    """
    offs = _messages(spark, data_dir).select("partition", "offset").distinct()
    p = with_previous(offs, ["partition"], ["offset"], number_slice(F.col("offset"), span), F.col("offset"), "prev")
    gaps = p.where(F.col("offset") - F.col("prev") > 1)
    return gaps.select(
        "partition",
        (F.col("prev") + 1).alias("first_missing"),
        (F.col("offset") - 1).alias("last_missing"),
        (F.col("offset") - F.col("prev") - 1).alias("missing"),
    )


def message_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of records with identical key and value bytes at different
    offsets: the first record (by time, partition, offset), the number of
    copies and the time between the first and last."""
    r = distinct_records(_messages(spark, data_dir)).where(F.col("value").isNotNull())
    first = F.struct("timestamp", "partition", "offset")
    g = r.groupBy("key", "value").agg(
        F.min(first).alias("first"),
        F.count(F.lit(1)).alias("copies"),
        F.max("timestamp").alias("last_ts"),
    )
    g = g.where(F.col("copies") >= 2)
    span = F.unix_millis(F.col("last_ts")) - F.unix_millis(F.col("first.timestamp"))
    return g.select(
        F.col("first.partition").alias("partition"),
        F.col("first.offset").alias("offset"),
        "copies",
        span.alias("span_ms"),
    )


def watermark_late_messages(
    spark: SparkSession, data_dir: str, delay_seconds: int = 7200, slice_seconds: int = 60
) -> DataFrame:
    """Records a two-hour event-time watermark would drop: their ping time is
    more than two hours behind the newest ping time that arrived before them
    (arrival order: broker time, partition, offset)."""
    r = distinct_records(_messages(spark, data_dir))
    r = with_valid_time(r.select("partition", "offset", "timestamp", "value"), "value", "event_time").drop("value")
    r = r.where(F.col("event_time").isNotNull())
    m = with_max_before(
        r, [], ["timestamp", "partition", "offset"], time_slice(F.col("timestamp"), slice_seconds), "event_time", "max_seen"
    )
    late = m.where(F.col("event_time") < F.col("max_seen") - F.make_interval(secs=F.lit(delay_seconds)))
    return late.select(
        "partition",
        "offset",
        "event_time",
        "max_seen",
        ((F.unix_micros("max_seen") - F.unix_micros("event_time")) / F.lit(1e6)).alias("lateness_s"),
    )


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of arrival: messages, the greatest delay (broker time minus ping
    time, seconds) and approximate 50th, 90th and 99th percentiles."""
    r = distinct_records(_messages(spark, data_dir))
    r = with_valid_time(r.select("timestamp", "value"), "value", "t").drop("value").where(F.col("t").isNotNull())
    r = r.select(
        utc_hour(F.col("timestamp")).alias("hour"),
        ((F.unix_micros("timestamp") - F.unix_micros("t")) / F.lit(1e6)).alias("delay_s"),
    )
    g = r.groupBy("hour").agg(
        F.count(F.lit(1)).alias("messages"),
        F.max("delay_s").alias("max_s"),
        F.percentile_approx("delay_s", [0.5, 0.9, 0.99], 10000).alias("q"),
    )
    return g.select("hour", "messages", "max_s", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50_s", "p90_s", "p99_s"))])


def ping_csv_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded CSV lines as typed pings; fields that do not parse are null."""
    t = typed_lines(uploaded_lines(spark, data_dir))
    return t.select("file", "line", "driver_id", "lat", "lon", "ts")


def csv_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file and outcome: lines and the first and last line number."""
    t = typed_lines(uploaded_lines(spark, data_dir))
    return t.groupBy("file", "outcome").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("line").alias("first_line"),
        F.max("line").alias("last_line"),
    )


def uploaded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of the CSV files under ``uploads``, or where there is no such
    folder the table ``ping_lines`` of lines read before."""
    if path_exists(spark, f"{data_dir.rstrip('/')}/uploads"):
        return read_csv_files(spark, f"{data_dir.rstrip('/')}/uploads/*/*.csv")
    return read_table(spark, data_dir, "ping_lines")


def move_graph_from_lines(typed: DataFrame) -> MoveGraph:
    """The move graph of typed CSV lines, ordered by time, file and line.

    Checking text costs more than all that follows, so the lines are stored
    once checked: a filter on the outcome would otherwise parse them again.
    """
    return MoveGraph(stored(typed, "typed-lines").where(F.col("outcome") == "ok"), DEFAULT.with_(tiebreak=("file", "line")), materialize=True)


def move_graph_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted edge list of the uploaded CSV files. Lines that fail a check
    take no part; :func:`~movegraph.plans.writers.write_upload_edges` keeps them."""
    return move_graph_from_lines(typed_lines(uploaded_lines(spark, data_dir))).edges()


def ping_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ping with the first failing check (null when usable)."""
    p = read_pings(spark, data_dir)
    reason = (
        F.when(F.col("driver_id").isNull() | (F.trim(F.col("driver_id")) == ""), "null_driver")
        .when(F.col("ts").isNull(), "null_time")
        .when(F.col("lat").isNull() | F.col("lon").isNull(), "null_position")
        .when(
            F.isnan("lat") | F.isnan("lon") | (F.abs("lat") == float("inf")) | (F.abs("lon") == float("inf")),
            "not_a_number",
        )
        .when((F.abs("lat") > 90.0) | (F.abs("lon") > 180.0), "out_of_range")
    )
    return p.select("seq", "driver_id", reason.alias("reason"))


def _copy_keys() -> list[str]:
    return ["driver_id", "ts", "lat", "lon"]


def duplicate_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of pings repeating driver, time and position (null equals null,
    NaN equals NaN) with two or more copies."""
    p = read_pings(spark, data_dir)
    g = p.groupBy(*_copy_keys()).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    return g.where(F.col("copies") >= 2).select(*_copy_keys(), "copies", "first_seq", "last_seq")


def dedup_pings(pings: DataFrame) -> DataFrame:
    """The ping table without redelivered copies: the earliest-arrived (least
    seq) of each set of copies. Applying it twice changes nothing."""
    g = pings.groupBy(*_copy_keys()).agg(F.min("seq").alias("seq"))
    return g.select("seq", "driver_id", "lat", "lon", "ts")


def ping_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_pings(read_pings(spark, data_dir))


def late_pings(spark: SparkSession, data_dir: str, seq_span: int = 1 << 16) -> DataFrame:
    """Pings that arrived after a newer ping of the same driver, and how far
    behind the newest earlier-arrived ping they were."""
    p = read_pings(spark, data_dir).where(F.col("driver_id").isNotNull() & F.col("ts").isNotNull())
    m = with_max_before(p, ["driver_id"], ["seq"], number_slice(F.col("seq"), seq_span), "ts", "newest_before")
    late = m.where(F.col("ts") < F.col("newest_before"))
    return late.select(
        "seq",
        "driver_id",
        "ts",
        "newest_before",
        ((F.unix_micros("newest_before") - F.unix_micros("ts")) / F.lit(1e6)).alias("behind_s"),
    )


def ping_interval_stats(spark: SparkSession, data_dir: str, slice_seconds: int = 60) -> DataFrame:
    """Per driver: the intervals between consecutive distinct ping times, their
    mean and maximum, how many are on time (4-6 s) and how many are gaps (> 60 s)."""
    p = read_pings(spark, data_dir).where(F.col("driver_id").isNotNull() & F.col("ts").isNotNull())
    t = p.select("driver_id", "ts").distinct()
    t = with_previous(t, ["driver_id"], ["ts"], time_slice(F.col("ts"), slice_seconds), F.col("ts"), "prev_ts")
    iv = t.where(F.col("prev_ts").isNotNull()).select(
        "driver_id", ((F.unix_micros("ts") - F.unix_micros("prev_ts")) / F.lit(1e6)).alias("s")
    )
    return iv.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.avg("s").alias("mean_s"),
        F.max("s").alias("max_s"),
        F.sum(F.when((F.col("s") >= 4) & (F.col("s") <= 6), 1).otherwise(0)).cast("bigint").alias("on_time"),
        F.sum(F.when(F.col("s") > 60, 1).otherwise(0)).cast("bigint").alias("gaps"),
    )


def segment_speeds(spark: SparkSession, data_dir: str, slice_seconds: int = 60) -> DataFrame:
    """Implied speed between each valid ping and the one before it (by time,
    then seq) of the same driver: metres along the ellipsoid, seconds, m/s."""
    p = valid_pings(read_pings(spark, data_dir))
    prev = F.struct(F.col("seq").alias("seq"), F.col("lat").alias("lat"), F.col("lon").alias("lon"), F.col("ts").alias("ts"))
    w = with_previous(p, ["driver_id"], ["ts", "seq"], time_slice(F.col("ts"), slice_seconds), prev, "prev")
    w = w.where(F.col("prev").isNotNull()).select(
        "seq",
        F.col("prev.seq").alias("prev_seq"),
        "lat",
        "lon",
        F.col("prev.lat").alias("plat"),
        F.col("prev.lon").alias("plon"),
        ((F.unix_micros("ts") - F.unix_micros("prev.ts")) / F.lit(1e6)).alias("seconds"),
    )
    w = with_geodesic_metres(w, "metres", "plat", "plon", "lat", "lon")
    return w.select(
        "seq",
        "prev_seq",
        "metres",
        "seconds",
        F.when(F.col("seconds") != 0, F.col("metres") / F.col("seconds")).alias("speed_mps"),
    )


def ping_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pings as input messages (seq, key, value), to replay the stream
    job; :func:`movegraph.sources.replay.publish` writes them per driver."""
    return replay_messages(read_pings(spark, data_dir)).drop("driver_id")


def message_pings(messages: DataFrame) -> DataFrame:
    """Usable pings of the message table with arrival fields: partition,
    offset, arrived (broker time), driver_id, lat, lon, ts, bucket."""
    r = decoded_records(messages).where(F.col("outcome") == "ok")
    return r.select(
        "partition", "offset", F.col("timestamp").alias("arrived"), "driver_id", "lat", "lon", "ts",
        week_hour_bucket(F.col("ts")).alias("dayOfWeek_Hour"),
    )


def message_edge_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream job's edge messages computed in one batch over the whole
    message table: what the stream converges to."""
    e = message_edges_of_pings(message_pings(_messages(spark, data_dir)))
    return edge_message_rows(e).select("key", "value")
