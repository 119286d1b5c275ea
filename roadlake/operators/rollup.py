"""Windowed rollups of enriched flow readings.

Every measure is an algebraic aggregate (count, sum/avg, min, max, or min
over a struct), so Spark aggregates partially before the shuffle: a hot
location costs one partial row per task, not a third of the data in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake import catalog

MEASURES = [
    ("avg_speed_kmh", "current_speed_kmh"),
    ("avg_free_flow_kmh", "free_flow_speed_kmh"),
    ("avg_congestion_ratio", "congestion_ratio"),
    ("avg_travel_time_seconds", "current_travel_time"),
    ("avg_free_flow_travel_time_seconds", "free_flow_travel_time"),
    ("avg_travel_time_delay_seconds", "travel_time_delay_seconds"),
    ("avg_travel_time_delay_minutes", "travel_time_delay_minutes"),
    ("avg_speed_drop_pct", "speed_drop_pct"),
    ("avg_congestion_severity_score", "congestion_severity_score"),
    ("avg_confidence", "confidence"),
]

FIRST_VALUES = [
    ("frc_code", "frc"),
    ("frc_label", "frc_label"),
    ("congestion_level", "congestion_level"),
    ("confidence_band", "confidence_band"),
    ("road_closed_flag", "road_closed"),
    ("lat", "lat"),
    ("lon", "lon"),
]


def window_measures() -> list[Column]:
    """Means (nulls skipped, not rounded), min/max of speed and filled ratio."""
    aggs = [F.avg(F.col(src).cast("double")).alias(name) for name, src in MEASURES]
    aggs += [
        F.min("current_speed_kmh").alias("min_speed_kmh"),
        F.max("current_speed_kmh").alias("max_speed_kmh"),
        F.min("congestion_ratio").alias("min_congestion_ratio"),
        F.max("congestion_ratio").alias("max_congestion_ratio"),
    ]
    return aggs


def earliest_non_null(value: str, order: str = "ingested_at") -> Column:
    """Value of the earliest row where it is non-null; ties go to the smallest value."""
    v = F.col(value)
    return F.min(F.when(v.isNotNull(), F.struct(F.col(order).alias("o"), v.alias("v"))))["v"]


def window_first_values() -> list[Column]:
    return [earliest_non_null(src).alias(name) for name, src in FIRST_VALUES]


def sample_count() -> Column:
    return F.count(F.lit(1)).alias("sample_count")


ROLLUP_COLUMNS = [
    "location_name", "city", "window_start", "window_end", "avg_speed_kmh", "min_speed_kmh",
    "max_speed_kmh", "avg_free_flow_kmh", "avg_congestion_ratio", "min_congestion_ratio",
    "max_congestion_ratio", "avg_travel_time_seconds", "avg_free_flow_travel_time_seconds",
    "avg_travel_time_delay_seconds", "avg_travel_time_delay_minutes", "avg_speed_drop_pct",
    "avg_congestion_severity_score", "avg_confidence", "frc_code", "frc_label",
    "congestion_level", "confidence_band", "road_closed_flag", "lat", "lon", "sample_count",
]


def flow_window_rollup(enriched: DataFrame, window: str = catalog.WINDOW,
                       slide: str | None = None, watermark: str | None = None) -> DataFrame:
    """One row per location, city and event-time window (half-open, epoch aligned).

    With ``watermark`` set and a streaming input this is the incremental rollup
    that emits each window once, when the watermark passes its end.
    """
    df = enriched
    if watermark:
        df = df.withWatermark("event_time", watermark)
    win = F.window("event_time", window, slide) if slide else F.window("event_time", window)
    out = (df.groupBy(win.alias("w"), "location_name", "city")
           .agg(*window_measures(), *window_first_values(), sample_count()))
    return (out.withColumn("window_start", F.col("w.start"))
            .withColumn("window_end", F.col("w.end"))
            .select(*ROLLUP_COLUMNS))


def sliding_rollup(enriched: DataFrame, size: str = "60 minutes", slide: str = "15 minutes") -> DataFrame:
    """Rollup over overlapping windows; each reading counts in size/slide windows."""
    win = F.window("event_time", size, slide)
    out = (enriched.groupBy(win.alias("w"), "location_name")
           .agg(F.count(F.lit(1)).alias("sample_count"),
                F.avg(F.col("current_speed_kmh").cast("double")).alias("avg_speed_kmh"),
                F.avg(F.col("congestion_ratio").cast("double")).alias("avg_congestion_ratio"),
                F.min("congestion_ratio").alias("min_congestion_ratio")))
    return out.select("location_name", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "sample_count", "avg_speed_kmh",
                      "avg_congestion_ratio", "min_congestion_ratio")


# ---- rollups that later readings can correct -------------------------------------------------
#
# A mean can't be corrected by one more reading, its sum and count can. ``parts`` holds what
# the measures of a window are made of, in a form that merges with the parts of more readings.

_ENDS = {"min_speed_kmh": ("current_speed_kmh", F.min), "max_speed_kmh": ("current_speed_kmh", F.max),
         "min_congestion_ratio": ("congestion_ratio", F.min), "max_congestion_ratio": ("congestion_ratio", F.max)}
PART_KEYS = ["location_name", "window_start", "window_end"]


def _struct(**columns: Column) -> Column:
    return F.struct(*[c.alias(name) for name, c in columns.items()])


def window_parts(enriched: DataFrame, window: str = catalog.WINDOW) -> DataFrame:
    """One row per location and window with the ``parts`` of its readings."""
    first = lambda value: F.min(F.when(F.col(value).isNotNull(), F.struct(F.col("ingested_at").alias("o"), F.col(value).alias("v"))))
    parts = _struct(
        means=_struct(**{name: _struct(total=F.sum(F.col(src).cast("double")), n=F.count(src)) for name, src in MEASURES}),
        ends=_struct(**{name: agg(src) for name, (src, agg) in _ENDS.items()}),
        firsts=_struct(**{name: first(src) for name, src in FIRST_VALUES}),
        sample_count=F.count(F.lit(1)))
    return (enriched.groupBy(F.window("event_time", window).alias("w"), "location_name").agg(parts.alias("parts"))
            .select("location_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "parts"))


def merge_parts(rows: DataFrame) -> DataFrame:
    """Merge rows of the same location and window; the order and grouping of readings don't matter."""
    part = lambda *path: F.col(".".join(["parts", *path]))
    merged = _struct(
        means=_struct(**{name: _struct(total=F.sum(part("means", name, "total")), n=F.sum(part("means", name, "n")))
                         for name, _ in MEASURES}),
        ends=_struct(**{name: agg(part("ends", name)) for name, (_, agg) in _ENDS.items()}),
        firsts=_struct(**{name: F.min(part("firsts", name)) for name, _ in FIRST_VALUES}),
        sample_count=F.sum(part("sample_count")))
    return rows.groupBy(*PART_KEYS).agg(merged.alias("parts"))


def rollup_of_parts(rows: DataFrame) -> DataFrame:
    """The columns of ``flow_window_rollup`` but the city, with the ``parts`` beside them."""
    measures = {name: F.try_divide(F.col(f"parts.means.{name}.total"), F.col(f"parts.means.{name}.n")) for name, _ in MEASURES}
    measures |= {name: F.col(f"parts.ends.{name}") for name in _ENDS}
    measures |= {name: F.col(f"parts.firsts.{name}.v") for name, _ in FIRST_VALUES}
    measures["sample_count"] = F.col("parts.sample_count")
    return rows.withColumns(measures).select(*[c for c in ROLLUP_COLUMNS if c != "city"], "parts")
