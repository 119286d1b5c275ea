"""Warehouse dimensions: calendar, time of day, incident categories, locations.

The calendar and time dimensions are generated with ``range``; their sizes
are fixed by their parameters (one row per day or per slot), which is what
lets the fact loads broadcast them. The location dimension grows with the
site catalogue and is joined without a broadcast hint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlake import catalog
from roadlake.functions.flow import road_class_label
from roadlake.functions.geo import point_geometry
from roadlake.functions.timeparts import date_key, utc_date
from roadlake.operators.keys import ordinal


def dim_time(spark: SparkSession) -> DataFrame:
    """96 slots of 15 minutes with peak, off-peak and overnight flags."""
    am0, am1 = catalog.PEAK_AM_HOURS
    pm0, pm1 = catalog.PEAK_PM_HOURS
    slots = spark.range(96).select(F.col("id").cast("int").alias("k"))
    h = F.floor(F.col("k") / 4)
    m = (F.col("k") % 4) * 15
    df = slots.select(F.col("k").cast("smallint").alias("time_key"), h.cast("smallint").alias("hour"),
                      m.cast("smallint").alias("minute"))
    peak_am = F.col("hour").between(am0, am1)
    peak_pm = F.col("hour").between(pm0, pm1)
    overnight = F.col("hour") < catalog.OVERNIGHT_BEFORE_HOUR
    return df.select(
        "time_key", "hour", "minute",
        F.format_string("%02d:%02d", F.col("hour"), F.col("minute")).alias("period_label"),
        peak_am.alias("is_peak_am"), peak_pm.alias("is_peak_pm"),
        (~peak_am & ~peak_pm & ~overnight).alias("is_off_peak"), overnight.alias("is_overnight"))


def _season(month: Column) -> Column:
    return (F.when(month.between(3, 5), "Spring").when(month.between(6, 8), "Summer")
            .when(month.between(9, 11), "Autumn").otherwise("Winter"))


def calendar(spark: SparkSession, first: dt.date = catalog.CALENDAR_FIRST,
             last: dt.date = catalog.CALENDAR_LAST,
             weekend_days: tuple[int, ...] = catalog.WEEKEND_DAYS) -> DataFrame:
    """One row per date with calendar attributes, before the holiday overlay."""
    days = (last - first).days + 1
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    base = spark.range(days).select(d.alias("full_date"))
    fd = F.col("full_date")
    dow = (F.weekday(fd) + 1)
    month_ar = F.element_at(F.array(*[F.lit(x) for x in catalog.MONTH_NAMES_AR]), F.month(fd))
    day_ar = F.element_at(F.array(*[F.lit(x) for x in catalog.DAY_NAMES_AR]), dow)
    return base.select(
        date_key(fd).alias("date_key"), fd,
        F.year(fd).cast("smallint").alias("year"), F.quarter(fd).cast("smallint").alias("quarter"),
        F.month(fd).cast("smallint").alias("month"),
        F.rpad(F.date_format(fd, "MMMM"), 9, " ").alias("month_name_en"),
        month_ar.alias("month_name_ar"),
        F.weekofyear(fd).cast("smallint").alias("week_of_year"),
        F.dayofmonth(fd).cast("smallint").alias("day_of_month"),
        dow.cast("smallint").alias("day_of_week"),
        F.rpad(F.date_format(fd, "EEEE"), 9, " ").alias("day_name_en"),
        day_ar.alias("day_name_ar"),
        dow.isin(*weekend_days).alias("is_weekend"),
        F.lit(False).alias("is_ramadan"), F.lit(False).alias("is_school_term"),
        _season(F.month(fd)).alias("season"))


DIM_DATE_COLUMNS = [
    "date_key", "full_date", "year", "quarter", "month", "month_name_en", "month_name_ar",
    "week_of_year", "day_of_month", "day_of_week", "day_name_en", "day_name_ar", "is_weekend",
    "is_public_holiday", "holiday_name", "is_ramadan", "is_school_term", "season", "day_type",
]


def holiday_overlay(cal: DataFrame, holidays: DataFrame) -> DataFrame:
    """Mark holidays; a holiday is day type 'Holiday' and keeps its weekend flag."""
    hol = (holidays.groupBy(F.col("holiday_date").alias("_hd"))
           .agg(F.min("holiday_name").alias("_hn")))
    df = cal.join(hol, cal["full_date"] == hol["_hd"], "left")
    is_hol = F.col("_hd").isNotNull()
    return (df.withColumn("is_public_holiday", is_hol)
            .withColumn("holiday_name", F.col("_hn"))
            .withColumn("day_type", F.when(is_hol, "Holiday")
                        .when(F.col("is_weekend"), "Weekend").otherwise("Weekday"))
            .select(*DIM_DATE_COLUMNS))


def dim_date(spark: SparkSession, holidays: DataFrame, first: dt.date = catalog.CALENDAR_FIRST,
             last: dt.date = catalog.CALENDAR_LAST) -> DataFrame:
    return holiday_overlay(calendar(spark, first, last), holidays)


def dim_incident_category(seed: DataFrame) -> DataFrame:
    """Seed rows with a 1-based surrogate key in category_key order."""
    keyed = ordinal(seed, ["category_key"], "category_sk")
    return keyed.select(
        F.col("category_sk").cast("int"), "category_key", "category_raw",
        F.col("icon_category_id").cast("smallint"),
        F.col("label_en").alias("category_label_en"), F.col("label_ar").alias("category_label_ar"),
        "category_group", "severity_level", F.col("severity_rank").cast("smallint"),
        "causes_road_closure")


DIM_LOCATION_COLUMNS = [
    "location_sk", "location_key", "version_number", "location_name", "city", "area_zone",
    "road_type", "frc", "frc_label", "lat", "lon", "geom", "valid_from", "valid_to", "is_current",
]


def _frc_label_or_null(frc: Column) -> Column:
    return F.when(frc.isNotNull(), road_class_label(frc))


def dim_location(sites: DataFrame, valid_from: dt.date = catalog.LOCATION_VALID_FROM) -> DataFrame:
    """First version of every monitored point (boxes are not locations)."""
    points = sites.filter(F.col("kind") == "point")
    keyed = ordinal(points, ["site_id"], "location_sk")
    return keyed.select(
        F.col("location_sk").cast("int"), F.col("site_name").alias("location_key"),
        F.lit(1).cast("smallint").alias("version_number"), F.col("site_name").alias("location_name"),
        "city", "area_zone", "road_type", "frc", _frc_label_or_null(F.col("frc")).alias("frc_label"),
        "lat", "lon", point_geometry("lat", "lon").alias("geom"),
        F.lit(valid_from).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"))


_ATTRS = ["road_type", "frc", "area_zone", "lat", "lon"]


def location_scd2(dim: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply reclassifications as type-2 versions.

    Each change carries the full attribute set, so the state after a change is
    that change's attributes; a change opens a version exactly when its
    attributes differ (null-safe) from the state before it. Changes up to the
    day of the last applied one have been applied, so sending them again adds
    nothing. Changes that may arrive late or in parts go through
    ``location_history.load_changes``.
    """
    current = dim.filter(F.col("is_current"))
    keys = current.select(F.col("location_key").alias("site_name"),
                          F.when(F.col("version_number") > 1, F.col("valid_from")).alias("_applied"))
    applicable = (changes.join(keys, "site_name")
                  .where(F.col("_applied").isNull() | (utc_date(F.col("changed_at")) > F.col("_applied"))))

    base_state = current.select(
        F.col("location_key").alias("site_name"), F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("long").alias("change_id"), *_ATTRS, F.lit(0).alias("_is_change"))
    events = base_state.unionByName(
        applicable.select("site_name", "changed_at", "change_id", *_ATTRS,
                          F.lit(1).alias("_is_change")))
    w = Window.partitionBy("site_name").orderBy(F.col("_is_change"), "changed_at", "change_id")
    differs = F.lit(False)
    for a in _ATTRS:
        differs = differs | ~F.col(a).eqNullSafe(F.lag(a).over(w))
    effective = (events.withColumn("_differs", differs)
                 .filter((F.col("_is_change") == 1) & F.col("_differs"))
                 .withColumn("_day", utc_date(F.col("changed_at"))))

    w2 = Window.partitionBy("site_name").orderBy("changed_at", "change_id")
    versions = (effective
                .withColumn("_seq", F.row_number().over(w2))
                .withColumn("_next_day", F.lead("_day").over(w2)))

    max_sk = dim.agg(F.max("location_sk")).first()[0] or 0
    numbered = ordinal(versions, ["changed_at", "change_id"], "_ord", start=max_sk + 1)

    cur = current.select(
        "location_key", "version_number", "location_name", "city",
        F.col("location_sk").alias("_cur_sk"))
    new_rows = numbered.join(cur, numbered["site_name"] == cur["location_key"]).select(
        F.col("_ord").cast("int").alias("location_sk"),
        "location_key", (F.col("version_number") + F.col("_seq")).cast("smallint").alias("version_number"),
        "location_name", "city", "area_zone", "road_type", "frc",
        _frc_label_or_null(F.col("frc")).alias("frc_label"), "lat", "lon",
        point_geometry("lat", "lon").alias("geom"),
        F.col("_day").alias("valid_from"), F.col("_next_day").alias("valid_to"),
        F.col("_next_day").isNull().alias("is_current"))

    first_change = versions.filter(F.col("_seq") == 1).select(
        F.col("site_name").alias("_k"), F.col("_day").alias("_close_day"))
    closed = (dim.join(first_change, (dim["location_key"] == first_change["_k"]) & dim["is_current"], "left")
              .withColumn("valid_to", F.when(F.col("_close_day").isNotNull(), F.col("_close_day"))
                          .otherwise(F.col("valid_to")))
              .withColumn("is_current", F.col("is_current") & F.col("_close_day").isNull())
              .select(*DIM_LOCATION_COLUMNS))
    return closed.unionByName(new_rows.select(*DIM_LOCATION_COLUMNS))
