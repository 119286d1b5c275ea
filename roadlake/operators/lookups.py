"""Surrogate-key lookups of records against the warehouse dimensions.

Each is a left equi-join that keeps the row count. The calendar and time
dimensions have a size fixed by their parameters and are broadcast; the
location and category dimensions are left to Spark's size-based choice
(broadcast while small, shuffle join beyond) because they grow with their
catalogues.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.functions.timeparts import utc_date, utc_hour, utc_minute


def date_key_lookup(df: DataFrame, ts_col: str, dim_date: DataFrame, out: str = "date_key") -> DataFrame:
    """``out`` = key of the UTC date of ``ts_col`` in the calendar, null outside it."""
    dates = dim_date.select(F.col("full_date").alias("_full_date"), F.col("date_key").alias("_date_key"))
    joined = df.withColumn("_d", utc_date(F.col(ts_col))).join(
        F.broadcast(dates), F.col("_d") == F.col("_full_date"), "left")
    return joined.withColumn(out, F.col("_date_key")).drop("_d", "_full_date", "_date_key")


def time_key_lookup(df: DataFrame, ts_col: str, dim_time: DataFrame, out: str = "time_key") -> DataFrame:
    """``out`` = 15-minute slot of the UTC time of day (minute floored to the slot)."""
    slots = dim_time.select(F.col("hour").alias("_h"), F.col("minute").alias("_m"),
                            F.col("time_key").alias("_tk"))
    ts = F.col(ts_col)
    keyed = df.withColumns({"_hh": utc_hour(ts), "_mm": (F.floor(utc_minute(ts) / 15) * 15).cast("int")})
    joined = keyed.join(F.broadcast(slots), (F.col("_hh") == F.col("_h")) & (F.col("_mm") == F.col("_m")),
                        "left")
    return joined.withColumn(out, F.col("_tk")).drop("_hh", "_mm", "_h", "_m", "_tk")


def location_key_lookup(df: DataFrame, name_col: str, dim_location: DataFrame,
                        out: str = "location_sk") -> DataFrame:
    """``out`` = surrogate key of the current version whose natural key equals the name exactly."""
    cur = (dim_location.filter(F.col("is_current"))
           .select(F.col("location_key").alias("_lk"), F.col("location_sk").alias("_lsk")))
    joined = df.join(cur, df[name_col] == cur["_lk"], "left")
    return joined.withColumn(out, F.col("_lsk")).drop("_lk", "_lsk")


def location_asof_lookup(df: DataFrame, name_col: str, ts_col: str, versions: DataFrame,
                         out: str = "location_sk", carry: tuple[str, ...] = ()) -> DataFrame:
    """Key of the version valid on the UTC date of ``ts_col``: valid_from <= d < valid_to.

    An equi-join on the natural key followed by the validity filter; versions
    of one location are few, so the join fans out by that small factor only.
    """
    v = versions.select(F.col("location_key").alias("_lk"), F.col("location_sk").alias("_lsk"),
                        F.col("valid_from").alias("_vf"), F.col("valid_to").alias("_vt"),
                        *[F.col(c).alias(f"_v_{c}") for c in carry])
    d = utc_date(F.col(ts_col))
    cond = ((F.col(name_col) == F.col("_lk")) & (F.col("_vf") <= d)
            & (F.col("_vt").isNull() | (d < F.col("_vt"))))
    joined = df.join(v, cond, "left")
    out_df = joined.withColumn(out, F.col("_lsk"))
    for c in carry:
        out_df = out_df.withColumn(c, F.col(f"_v_{c}"))
    return out_df.drop("_lk", "_lsk", "_vf", "_vt", *[f"_v_{c}" for c in carry])


def category_key_lookup(df: DataFrame, category_col: str, dim_category: DataFrame,
                        out: str = "category_sk") -> DataFrame:
    """``out`` = key of the category whose raw text equals the record's exactly."""
    cats = (dim_category.groupBy(F.col("category_raw").alias("_cr"))
            .agg(F.min("category_sk").alias("_csk")))
    joined = df.join(cats, df[category_col] == cats["_cr"], "left")
    return joined.withColumn(out, F.col("_csk")).drop("_cr", "_csk")
