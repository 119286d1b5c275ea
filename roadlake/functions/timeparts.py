"""UTC calendar parts of instants, independent of the session time zone.

Spark's ``hour``/``to_date`` follow the session zone; the warehouse keys are
defined in UTC, so these helpers work on epoch seconds instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86400


def epoch_ms_to_event_time(ms: Column) -> Column:
    """Epoch milliseconds -> timestamp cut to whole seconds (floor, never rounded up)."""
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(1000)))


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / _DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_seconds(ts) / 3600), F.lit(24)).cast("int")


def utc_minute(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_seconds(ts) / 60), F.lit(60)).cast("int")


def utc_date_of_ms(ms: Column) -> Column:
    return F.date_from_unix_date(F.floor(ms / (_DAY * 1000)).cast("int"))


def date_key(d: Column) -> Column:
    """yyyymmdd integer key of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def time_key(ts: Column) -> Column:
    """15-minute slot of the UTC time of day, 0..95."""
    return (utc_hour(ts) * 4 + F.floor(utc_minute(ts) / 15)).cast("smallint")


def slot_start(ts: Column, seconds: int = 900) -> Column:
    """Start of the epoch-aligned slot of ``seconds`` containing ``ts``."""
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(seconds)))
