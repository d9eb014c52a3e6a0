"""Time buckets and ping time parsing.

All calendar fields are computed from the epoch, in UTC, so results do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86400


def _epoch_seconds(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts.cast("timestamp")) / F.lit(1_000_000))


def weekday_sunday_first(ts: Column) -> Column:
    """Weekday 1-7 in UTC, Sunday = 1 (1970-01-01 was a Thursday, weekday 5)."""
    days = F.floor(_epoch_seconds(ts) / F.lit(_DAY))
    return (F.pmod(days + F.lit(4), F.lit(7)) + F.lit(1)).cast("int")


def hour_of_day(ts: Column) -> Column:
    return F.floor(F.pmod(_epoch_seconds(ts), F.lit(_DAY)) / F.lit(3600)).cast("int")


def utc_date(ts: Column) -> Column:
    days = F.floor(_epoch_seconds(ts) / F.lit(_DAY)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def week_start(ts: Column) -> Column:
    """Date of the Monday on or before the time, in UTC."""
    return F.date_sub(utc_date(ts), F.pmod(weekday_sunday_first(ts) - F.lit(2), F.lit(7)))


def week_hour_bucket(ts: Column) -> Column:
    """``<weekday>_<hour>`` with Sunday = 1 and the hour unpadded, in UTC; null
    for a null time. Recurs weekly, so at most 168 values."""
    return F.concat(weekday_sunday_first(ts).cast("string"), F.lit("_"), hour_of_day(ts).cast("string"))


def weekday_bucket(ts: Column) -> Column:
    """``<weekday>_0``: the bucket of a time read as a date (the hour is lost)."""
    return F.concat(weekday_sunday_first(ts).cast("string"), F.lit("_0"))


# Accepted ping time text: date, a space or 'T', time, and an optional fraction
# of at most six digits.
PING_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:[0-5]\d(\.\d{1,6})?\z"


def parse_ping_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.ffffff]`` (space or ``T``) as a UTC time;
    null for any other text, including impossible dates. Independent of the
    session time zone."""

    # Every part has its place in a text that fits the pattern.
    ts = F.try_make_timestamp(
        F.substring(text, 1, 4).cast("int"),
        F.substring(text, 6, 2).cast("int"),
        F.substring(text, 9, 2).cast("int"),
        F.substring(text, 12, 2).cast("int"),
        F.substring(text, 15, 2).cast("int"),
        F.substring(text, 18, 9).cast("decimal(8,6)"),
        F.lit("UTC"),
    )
    return F.when(text.rlike(PING_TIME_PATTERN), ts)


def utc_text(ts: Column, pattern: str = "yyyy-MM-dd HH:mm:ss.SSSSSS") -> Column:
    """A time written as UTC wall-clock text, whatever the session time zone."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(wall, pattern)


def utc_hour(ts: Column) -> Column:
    """The time truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))
