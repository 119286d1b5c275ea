"""Dashboard queries over the facts and the enriched readings.

Weighted means are carried as sums and divided at the end, percentiles use
either a mergeable sketch or a value histogram, and "latest row" picks use
``max_by`` aggregates; each step aggregates partially before its shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake import catalog
from roadlake.functions.timeparts import slot_start, utc_date, utc_hour


def period_of_hour(hour: Column) -> Column:
    am0, am1 = catalog.PEAK_AM_HOURS
    pm0, pm1 = catalog.PEAK_PM_HOURS
    return (F.when(hour.between(am0, am1), "peak_am").when(hour.between(pm0, pm1), "peak_pm")
            .when(hour < catalog.OVERNIGHT_BEFORE_HOUR, "overnight").otherwise("off_peak"))


def period_of_slot() -> Column:
    """Period from the flags of dim_time."""
    return (F.when(F.col("is_peak_am"), "peak_am").when(F.col("is_peak_pm"), "peak_pm")
            .when(F.col("is_overnight"), "overnight").otherwise("off_peak"))


def latest_conditions(flow_fact: DataFrame) -> DataFrame:
    """Newest loaded window of every location."""
    loaded = flow_fact.filter(F.col("date_key").isNotNull())
    cols = ["location_sk", "window_start_utc", "avg_speed_kmh", "avg_congestion_ratio", "congestion_level",
            "sample_count"]
    best = loaded.groupBy("location_name").agg(
        F.max_by(F.struct(*cols), F.col("window_start_utc")).alias("_r"))
    return best.select("location_name", *[F.col(f"_r.{c}").alias(c) for c in cols])


def _weighted(value: str, weight: str = "sample_count") -> Column:
    return F.sum(F.col(value) * F.col(weight))


def congestion_profile(flow_fact: DataFrame, dim_time: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Sample-weighted congestion by location, time-of-day period and day type."""
    loaded = flow_fact.filter(F.col("date_key").isNotNull())
    t = dim_time.select("time_key", "is_peak_am", "is_peak_pm", "is_overnight")
    d = dim_date.select("date_key", "day_type")
    df = loaded.join(F.broadcast(t), "time_key").join(F.broadcast(d), "date_key")
    out = df.groupBy("location_name", period_of_slot().alias("period"), "day_type").agg(
        F.count(F.lit(1)).alias("windows"), F.sum("sample_count").alias("readings"),
        _weighted("avg_speed_kmh").alias("_ws"), _weighted("avg_congestion_ratio").alias("_wr"),
        F.sum(F.when(F.col("congestion_level") == "heavy", 1).otherwise(0)).alias("_heavy"))
    return out.select("location_name", "period", "day_type", "windows", "readings",
                      (F.col("_ws") / F.col("readings")).alias("avg_speed_kmh"),
                      (F.col("_wr") / F.col("readings")).alias("avg_congestion_ratio"),
                      (F.col("_heavy") / F.col("windows")).alias("heavy_share"))


def congestion_heatmap(flow_fact: DataFrame, cities: DataFrame, dim_time: DataFrame,
                       dim_date: DataFrame) -> DataFrame:
    """Sample-weighted congestion per city, ISO weekday and hour.

    ``cities``: location_name, city (one row per name).
    """
    loaded = flow_fact.filter(F.col("date_key").isNotNull())
    df = (loaded.join(cities, "location_name", "left")
          .join(F.broadcast(dim_time.select("time_key", "hour")), "time_key")
          .join(F.broadcast(dim_date.select("date_key", "day_of_week")), "date_key"))
    out = df.groupBy(F.coalesce(F.col("city"), F.lit("unknown")).alias("city"), "day_of_week", "hour").agg(
        F.sum("sample_count").alias("readings"), _weighted("avg_congestion_ratio").alias("_wr"),
        _weighted("avg_speed_kmh").alias("_ws"))
    return out.select("city", "day_of_week", "hour", "readings",
                      (F.col("_wr") / F.col("readings")).alias("avg_congestion_ratio"),
                      (F.col("_ws") / F.col("readings")).alias("avg_speed_kmh"))


def latest_slot(reports: DataFrame, as_of: dt.datetime, last_day: dt.date = catalog.CALENDAR_LAST) -> DataFrame:
    """Reports of the latest 15-minute slot at or before ``as_of`` and within the calendar.

    The slot is found from ``ingested_at`` (epoch milliseconds) alone, and its
    bounds reach the scan, so other slots are not read.
    """
    calendar_end = dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    before = min(int(as_of.timestamp()) + 1, int(calendar_end.timestamp())) * 1000
    known = reports.where(F.col("ingested_at") < before)
    newest = known.agg(F.max("ingested_at")).first()[0]
    slot = catalog.WINDOW_SECONDS * 1000
    return known.where(F.col("ingested_at") >= (before if newest is None else newest // slot * slot))


def active_incidents(incident_fact: DataFrame, as_of) -> DataFrame:
    """Active fact rows of the latest slot (date_key, time_key) at or before ``as_of``."""
    eligible = incident_fact.filter(F.col("date_key").isNotNull() & (F.col("window_start_utc") <= F.lit(as_of)))
    latest = eligible.agg(F.max(F.struct("date_key", "time_key")).alias("_s")).select(
        F.col("_s.date_key").alias("_dk"), F.col("_s.time_key").alias("_tk"))
    rows = eligible.join(F.broadcast(latest), (F.col("date_key") == F.col("_dk")) & (F.col("time_key") == F.col("_tk")))
    return rows.filter(F.col("is_active_at_ingestion")).select(
        "date_key", "time_key", "window_start_utc", "category_sk", "magnitude_label", "from_location",
        "to_location", "delay_seconds", "lat", "lon")


def incident_breakdown(incident_fact: DataFrame) -> DataFrame:
    return incident_fact.groupBy("date_key", "category_sk", "magnitude_label").agg(
        F.count(F.lit(1)).alias("reports"), F.sum("delay_seconds").cast("long").alias("total_delay_seconds"),
        F.avg("delay_minutes").alias("avg_delay_minutes"), F.sum("length_km").alias("total_length_km"),
        F.sum(F.when(F.col("is_road_closure"), 1).otherwise(0)).cast("long").alias("closures"))


def flow_poll_completeness(readings: DataFrame, event_time: Column) -> DataFrame:
    """Readings, polled slots out of 96 and exact repeats per location and UTC day.

    Repeats are counted by grouping on every column first (rows equal in all
    columns), then rolled up per location and day.
    """
    cols = readings.columns
    copies = readings.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    et = event_time
    per_row = copies.select("location_name", utc_date(et).alias("day"), slot_start(et).alias("_slot"), "_copies")
    out = per_row.groupBy("location_name", "day").agg(
        F.sum("_copies").alias("readings"), F.countDistinct("_slot").alias("slots"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeats"))
    return out.select("location_name", "day", "readings", "slots",
                      (F.col("slots") / F.lit(96.0)).alias("completeness"), "repeats")


def speed_percentiles_approx(readings: DataFrame, event_time: Column, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of current speed per location and UTC hour."""
    pct = F.percentile_approx("current_speed_kmh", [0.5, 0.9], accuracy)
    out = readings.groupBy("location_name", utc_hour(event_time).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), pct.alias("_p"))
    return out.select("location_name", "hour", "readings", F.col("_p")[0].cast("int").alias("p50_speed"),
                      F.col("_p")[1].cast("int").alias("p90_speed"))


def distinct_incidents_approx(reports: DataFrame, identity: list[str], rsd: float = 0.01) -> DataFrame:
    """Approximate distinct incidents (HyperLogLog++) per city and UTC day."""
    ident = F.struct(*[F.col(c) for c in identity])
    return reports.groupBy("city", utc_date(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("reports"), F.approx_count_distinct(ident, rsd).alias("distinct_incidents"))


def nearest_rank(histogram: DataFrame, keys: list[str], value: str, count: str, q: float) -> DataFrame:
    """Exact nearest-rank percentile (the ceil(q n)-th smallest) from a value histogram.

    The histogram has one row per group and distinct value, so the ordered
    step is bounded by distinct values, not rows.
    """
    w = Window.partitionBy(*keys).orderBy(value)
    tot = Window.partitionBy(*keys)
    ranked = histogram.withColumns({
        "_cum": F.sum(count).over(w.rowsBetween(Window.unboundedPreceding, 0)),
        "_n": F.sum(count).over(tot)})
    hit = ranked.filter(F.col("_cum") >= F.ceil(F.col("_n") * q))
    return hit.groupBy(*keys).agg(F.min(value).alias("_pct"))


def travel_time_reliability(readings: DataFrame, event_time: Column) -> DataFrame:
    """Mean, nearest-rank 95th percentile and buffer index of travel time per location and period."""
    usable = readings.filter((F.col("current_travel_time") > 0) & ~F.col("road_closed"))
    keyed = usable.select("location_name", period_of_hour(utc_hour(event_time)).alias("period"),
                          "current_travel_time")
    hist = keyed.groupBy("location_name", "period", "current_travel_time").agg(F.count(F.lit(1)).alias("_c"))
    p95 = nearest_rank(hist, ["location_name", "period"], "current_travel_time", "_c", 0.95)
    stats = hist.groupBy("location_name", "period").agg(
        F.sum("_c").alias("n"), (F.sum(F.col("current_travel_time") * F.col("_c")) / F.sum("_c")).alias("mean_tt"))
    out = stats.join(p95, ["location_name", "period"])
    return out.select("location_name", "period", "n", "mean_tt", F.col("_pct").cast("int").alias("p95_tt"),
                      ((F.col("_pct") - F.col("mean_tt")) / F.col("mean_tt")).alias("buffer_index"))


def daily_location_summary(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("location_name", utc_date(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("current_speed_kmh").alias("avg_speed_kmh"),
        F.min("current_speed_kmh").alias("min_speed_kmh"),
        (F.sum(F.when(F.col("congestion_level") == "heavy", 1).otherwise(0)) / F.count(F.lit(1)))
        .alias("heavy_share"),
        F.sum(F.when(F.col("road_closed"), 1).otherwise(0)).cast("long").alias("closed_readings"),
        F.max("travel_time_delay_seconds").alias("max_delay_seconds"))


def incident_flow_impact(flow_fact: DataFrame, located_incidents: DataFrame) -> DataFrame:
    """Mean speed drop per location in windows with and without a nearby active incident.

    ``located_incidents``: location_sk, date_key, time_key of active incidents.
    """
    windows = flow_fact.filter(F.col("date_key").isNotNull() & F.col("location_sk").isNotNull())
    hits = (located_incidents.filter(F.col("location_sk").isNotNull())
            .select("location_sk", "date_key", "time_key").distinct().withColumn("_hit", F.lit(True)))
    flagged = windows.join(hits, ["location_sk", "date_key", "time_key"], "left")
    affected = F.coalesce(F.col("_hit"), F.lit(False))
    return flagged.groupBy("location_sk").agg(
        F.sum(F.when(affected, 1).otherwise(0)).cast("long").alias("affected_windows"),
        F.sum(F.when(~affected, 1).otherwise(0)).cast("long").alias("clear_windows"),
        F.avg(F.when(affected, F.col("avg_speed_drop_pct"))).alias("avg_drop_affected"),
        F.avg(F.when(~affected, F.col("avg_speed_drop_pct"))).alias("avg_drop_clear"))


def congestion_trend(flow_fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Sample-weighted congestion by location, period and week (from Monday), and its change since the week before.

    Without windows in the calendar week before there is no change; an older week doesn't stand in.
    """
    slots = dim_time.select("time_key", "is_peak_am", "is_peak_pm", "is_overnight")
    day = utc_date(F.col("window_start_utc"))
    rows = flow_fact.where(F.col("date_key").isNotNull()).join(F.broadcast(slots), "time_key")
    weeks = rows.groupBy("location_name", period_of_slot().alias("period"), F.date_sub(day, F.weekday(day)).alias("week_start")).agg(
        F.sum("sample_count").alias("readings"), _weighted("avg_congestion_ratio").alias("_ratio"))
    weeks = weeks.select("location_name", "period", "week_start", "readings", (F.col("_ratio") / F.col("readings")).alias("avg_congestion_ratio"))
    by_week = Window.partitionBy("location_name", "period").orderBy("week_start")
    follows = F.lag("week_start").over(by_week) == F.date_sub("week_start", 7)
    weeks = weeks.withColumn("previous_ratio", F.when(follows, F.lag("avg_congestion_ratio").over(by_week)))
    return weeks.withColumn("change", F.round(F.col("avg_congestion_ratio") - F.col("previous_ratio"), 6))


def congestion_episodes(flow_fact: DataFrame, located_incidents: DataFrame, below: float = catalog.MODERATE_MIN,
                        max_gap_minutes: int = 30) -> DataFrame:
    """Runs of congested windows of each location, and whether an incident was reported nearby.

    A run ends at a window that isn't congested, or where the next one starts
    more than ``max_gap_minutes`` later. ``located_incidents`` has the location_sk,
    date_key and time_key of active incidents. A location has at most 96 windows a day, which are put in order in one task.
    """
    hits = (located_incidents.where(F.col("location_sk").isNotNull()).select("location_sk", "date_key", "time_key").distinct()
            .withColumn("_hit", F.lit(True)))
    rows = (flow_fact.where(F.col("date_key").isNotNull()).join(hits, ["location_sk", "date_key", "time_key"], "left")
            .withColumn("_congested", F.col("avg_congestion_ratio") < below))
    in_order = Window.partitionBy("location_name").orderBy("window_start_utc")
    gap = F.unix_seconds("window_start_utc") - F.lag(F.unix_seconds("window_start_utc")).over(in_order)
    goes_on = F.coalesce(F.lag("_congested").over(in_order) & (gap <= max_gap_minutes * 60), F.lit(False))
    rows = rows.withColumn("_begins", (F.col("_congested") & ~goes_on).cast("int"))
    runs = rows.withColumn("_run", F.sum("_begins").over(in_order)).where("_congested").groupBy("location_name", "_run")
    return runs.agg(
        F.min("window_start_utc").alias("episode_start"), F.max("window_end_utc").alias("episode_end"), F.count("*").alias("windows"),
        F.sum("sample_count").alias("readings"), F.min("avg_congestion_ratio").alias("worst_ratio"),
        F.coalesce(F.bool_or("_hit"), F.lit(False)).alias("incident_reported")).drop("_run")
