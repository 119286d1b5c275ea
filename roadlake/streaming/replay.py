"""Batch replay of the flow stream's watermark rule.

The silver stream fires every 15 minutes, so its micro-batch ``b`` holds the
rows that arrived (``broker_ts``) in the b-th 15-minute interval. The
watermark in force in a batch is the greatest event time of all earlier
batches minus the allowed lateness. Spark drops a row when its window ends at
or before the watermark of the preceding batch. Those rules depend only on
per-interval maxima, so the rows a stream admits can be computed in one batch job:

1. one row per arrival interval with its greatest event time (an aggregate
   whose size is bounded by the time span, 96 rows per day, not by data);
2. a running maximum over the intervals gives each interval's watermark;
3. every reading is joined to its interval's watermark and kept or dropped.

This is how late-data audits, backfills and tests state exactly what the
stream emitted, without replaying thousands of micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlake import catalog


def arrival_interval(arrival: str = "broker_ts", seconds: int = catalog.WINDOW_SECONDS):
    return F.floor(F.unix_micros(F.col(arrival)) / F.lit(seconds * 1_000_000))


def interval_maxima(rows: DataFrame, event_time: str = "event_time", arrival: str = "broker_ts",
                    interval_seconds: int = catalog.WINDOW_SECONDS) -> DataFrame:
    """The greatest event time of every arrival interval that holds rows."""
    return rows.groupBy(arrival_interval(arrival, interval_seconds).alias("interval")).agg(
        F.max(event_time).alias("_max_et"))


def interval_watermarks(rows: DataFrame, event_time: str = "event_time", arrival: str = "broker_ts",
                        interval_seconds: int = catalog.WINDOW_SECONDS,
                        delay_seconds: int = catalog.WATERMARK_SECONDS,
                        earlier: DataFrame | None = None) -> DataFrame:
    """(interval, watermark) for every arrival interval that holds rows.

    The watermark is the one late rows of the interval are judged by: that of
    the interval before, whether it holds rows or not. ``earlier`` has the
    ``interval_maxima`` of rows that a resumed run has already seen.
    """
    per = interval_maxima(rows, event_time, arrival, interval_seconds)
    if earlier is not None:
        per = per.unionByName(earlier)
    before = F.max("_max_et").over(Window.orderBy("interval").rangeBetween(Window.unboundedPreceding, -2))
    return per.select("interval", (before - F.expr(f"INTERVAL {delay_seconds} SECONDS")).alias("watermark"))


def admitted(rows: DataFrame, window_seconds: int = catalog.WINDOW_SECONDS, **kw) -> DataFrame:
    """Rows the stream counts: their window ends after the watermark that they are judged by.

    The watermarks are sent to every executor: there are 96 a day at most.
    """
    names = {k: kw[k] for k in ("event_time", "arrival", "interval_seconds") if k in kw}
    return in_time(rows, interval_watermarks(rows, **kw), window_seconds, **names)


def in_time(rows: DataFrame, wms: DataFrame, window_seconds: int = catalog.WINDOW_SECONDS, event_time: str = "event_time",
            arrival: str = "broker_ts", interval_seconds: int = catalog.WINDOW_SECONDS) -> DataFrame:
    """Rows, also of a stream, whose window ends after the watermark that ``wms`` has for their arrival interval."""
    keyed = rows.withColumn("interval", arrival_interval(arrival, interval_seconds))
    secs = F.unix_seconds(F.col(event_time))
    window_end = F.timestamp_seconds(secs - F.pmod(secs, F.lit(window_seconds)) + window_seconds)
    joined = keyed.join(F.broadcast(wms), "interval", "left")
    return (joined.filter(F.col("watermark").isNull() | (window_end > F.col("watermark")))
            .drop("interval", "watermark"))


def max_event_time(rows: DataFrame, event_time: str = "event_time") -> int | None:
    """Greatest event time in epoch microseconds (one scalar: the high-water mark a resumed run carries)."""
    return rows.agg(F.max(F.unix_micros(F.col(event_time)))).first()[0]


def micros_literal(micros: int):
    return F.timestamp_micros(F.lit(micros))


def emitted_windows(rollup: DataFrame, high_water: int | None,
                    delay_seconds: int = catalog.WATERMARK_SECONDS) -> DataFrame:
    """Windows an append-mode stream has emitted: those ending at or before the final watermark."""
    if high_water is None:
        return rollup.limit(0)
    final_wm = micros_literal(high_water - delay_seconds * 1_000_000)
    return rollup.filter(F.col("window_end") <= final_wm)


def last_batch_watermark(rows: DataFrame, event_time: str = "event_time", arrival: str = "broker_ts",
                         interval_seconds: int = catalog.WINDOW_SECONDS,
                         delay_seconds: int = catalog.WATERMARK_SECONDS) -> int | None:
    """Watermark in force in the last micro-batch (epoch microseconds): earlier batches' maximum minus lateness."""
    iv = arrival_interval(arrival, interval_seconds)
    per = rows.groupBy(iv.alias("interval")).agg(F.max(F.unix_micros(F.col(event_time))).alias("mx"))
    last = per.agg(F.max("interval")).first()[0]
    if last is None:
        return None
    before = per.filter(F.col("interval") < last).agg(F.max("mx")).first()[0]
    return None if before is None else before - delay_seconds * 1_000_000


def covered_windows(windows: DataFrame, watermark_micros: int | None) -> DataFrame:
    """Windows ending at or before the given watermark (those every run of the stream has emitted)."""
    if watermark_micros is None:
        return windows.limit(0)
    return windows.filter(F.col("window_end") <= micros_literal(watermark_micros))
