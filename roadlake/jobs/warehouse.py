"""Warehouse jobs: dimensions, key lookups, fact assembly and load rules."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.jobs import sqltext as q
from roadlake.jobs.flow import enriched_readings
from roadlake.jobs.incidents import enriched_reports
from roadlake.operators import facts, lookups, rollup
from roadlake.operators.enrich import city_lookup
from roadlake.plans import dimensions as dims
from roadlake.plans import rules
from roadlake.session import pin_utc
from roadlake.sources.tables import read_table


class Dimensions:
    """The four dimensions of one warehouse folder, built from its seed tables on first use."""

    def __init__(self, spark: SparkSession, base: str):
        pin_utc(spark)
        self.spark, self.base = spark, base

    @cached_property
    def date(self) -> DataFrame:
        return dims.dim_date(self.spark, read_table(self.spark, self.base, "public_holidays"))

    @cached_property
    def time(self) -> DataFrame:
        return dims.dim_time(self.spark)

    @cached_property
    def location(self) -> DataFrame:
        return dims.dim_location(read_table(self.spark, self.base, "sites"))

    @cached_property
    def category(self) -> DataFrame:
        return dims.dim_incident_category(read_table(self.spark, self.base, "category_seed"))


def flow_facts(spark: SparkSession, base: str, d: Dimensions | None = None) -> DataFrame:
    """Flow fact rows of the rollup of all readings."""
    d = d or Dimensions(spark, base)
    return facts.fact_traffic_flow(rollup.flow_window_rollup(enriched_readings(spark, base)),
                                   d.date, d.time, d.location)


def incident_facts(spark: SparkSession, base: str, d: Dimensions | None = None,
                   keep: tuple[str, ...] = (), reports: DataFrame | None = None) -> DataFrame:
    """Incident fact rows of all reports, or of the given ones."""
    d = d or Dimensions(spark, base)
    return facts.fact_incidents(enriched_reports(spark, base, reports), d.date, d.time, d.location,
                                d.category, keep=keep)


# ---- dimensions -------------------------------------------------------------------------------

def dim_time(spark: SparkSession, base: str) -> DataFrame:
    """The 96 time-of-day slots; the same for any input folder."""
    pin_utc(spark)
    return dims.dim_time(spark)


DIM_TIME_SQL = """SELECT CAST(k AS SMALLINT) AS time_key, CAST(k // 4 AS SMALLINT) AS hour,
  CAST((k % 4) * 15 AS SMALLINT) AS minute, printf('%02d:%02d', k // 4, (k % 4) * 15) AS period_label,
  (k // 4 BETWEEN 7 AND 9) AS is_peak_am, (k // 4 BETWEEN 16 AND 19) AS is_peak_pm,
  NOT (k // 4 BETWEEN 7 AND 9) AND NOT (k // 4 BETWEEN 16 AND 19) AND k // 4 >= 5 AS is_off_peak,
  (k // 4 < 5) AS is_overnight
FROM range(96) t(k)"""


def dim_date(spark: SparkSession, base: str) -> DataFrame:
    """Calendar 2024-01-01 .. 2026-12-31 with weekend, season and holiday attributes."""
    return Dimensions(spark, base).date


DIM_DATE_CTE = """hol AS (SELECT holiday_date, min(holiday_name) AS holiday_name FROM public_holidays
                GROUP BY holiday_date),
cal AS (SELECT CAST(d AS DATE) AS full_date FROM range(DATE '2024-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)),
ddate AS (
  SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_key,
    full_date, CAST(year(full_date) AS SMALLINT) AS year, CAST(quarter(full_date) AS SMALLINT) AS quarter,
    CAST(month(full_date) AS SMALLINT) AS month, rpad(monthname(full_date), 9, ' ') AS month_name_en,
    ['يناير', 'فبراير', 'مارس', 'أبريل', 'مايو', 'يونيو', 'يوليو', 'أغسطس', 'سبتمبر', 'أكتوبر', 'نوفمبر',
     'ديسمبر'][month(full_date)] AS month_name_ar,
    CAST(weekofyear(full_date) AS SMALLINT) AS week_of_year,
    CAST(day(full_date) AS SMALLINT) AS day_of_month, CAST(isodow(full_date) AS SMALLINT) AS day_of_week,
    rpad(dayname(full_date), 9, ' ') AS day_name_en,
    ['الاثنين', 'الثلاثاء', 'الأربعاء', 'الخميس', 'الجمعة', 'السبت', 'الأحد'][isodow(full_date)] AS day_name_ar,
    isodow(full_date) IN (5, 6) AS is_weekend,
    hol.holiday_date IS NOT NULL AS is_public_holiday, hol.holiday_name,
    false AS is_ramadan, false AS is_school_term,
    CASE WHEN month(full_date) BETWEEN 3 AND 5 THEN 'Spring' WHEN month(full_date) BETWEEN 6 AND 8 THEN 'Summer'
         WHEN month(full_date) BETWEEN 9 AND 11 THEN 'Autumn' ELSE 'Winter' END AS season,
    CASE WHEN hol.holiday_date IS NOT NULL THEN 'Holiday' WHEN isodow(full_date) IN (5, 6) THEN 'Weekend'
         ELSE 'Weekday' END AS day_type
  FROM cal LEFT JOIN hol ON cal.full_date = hol.holiday_date
)"""

DIM_DATE_SQL = f"""WITH {DIM_DATE_CTE}
SELECT date_key, full_date, year, quarter, month, month_name_en, month_name_ar, week_of_year,
  day_of_month, day_of_week, day_name_en, day_name_ar, is_weekend, is_public_holiday, holiday_name, is_ramadan, is_school_term,
  season, day_type FROM ddate"""


def holiday_overlay(spark: SparkSession, base: str) -> DataFrame:
    """Holiday flags and day types of the calendar."""
    return dim_date(spark, base).select("date_key", "is_weekend", "is_public_holiday", "holiday_name",
                                        "day_type")


HOLIDAY_OVERLAY_SQL = f"""WITH {DIM_DATE_CTE}
SELECT date_key, is_weekend, is_public_holiday, holiday_name, day_type FROM ddate"""


def dim_incident_category(spark: SparkSession, base: str) -> DataFrame:
    """Incident-category dimension from its seed rows."""
    return dims.dim_incident_category(read_table(spark, base, "category_seed"))


DIM_INCIDENT_CATEGORY_SQL = """SELECT CAST(row_number() OVER (ORDER BY category_key) AS INTEGER) AS category_sk,
  category_key, category_raw, CAST(icon_category_id AS SMALLINT) AS icon_category_id,
  label_en AS category_label_en, label_ar AS category_label_ar, category_group, severity_level,
  CAST(severity_rank AS SMALLINT) AS severity_rank, causes_road_closure
FROM category_seed"""


def dim_location(spark: SparkSession, base: str) -> DataFrame:
    """First version of the location dimension from the monitored points."""
    return dims.dim_location(read_table(spark, base, "sites"))


DIM_LOCATION_CTE = f"""dloc AS (
  SELECT CAST(row_number() OVER (ORDER BY site_id) AS INTEGER) AS location_sk, site_name AS location_key,
    CAST(1 AS SMALLINT) AS version_number, site_name AS location_name, city, area_zone, road_type, frc,
    CASE WHEN frc IS NOT NULL THEN {q.FRC_LABEL_CASE.format(col='frc')} END AS frc_label, lat, lon,
    CASE WHEN lat IS NOT NULL AND lon IS NOT NULL
         THEN struct_pack(lon := lon, lat := lat, srid := CAST(4326 AS INTEGER)) END AS geom,
    DATE '2024-01-01' AS valid_from, CAST(NULL AS DATE) AS valid_to, true AS is_current
  FROM sites WHERE kind = 'point'
)"""

DIM_LOCATION_SQL = f"WITH {DIM_LOCATION_CTE} SELECT * FROM dloc"


def location_scd2(spark: SparkSession, base: str) -> DataFrame:
    """Location dimension with every reclassification applied as a new version."""
    pin_utc(spark)
    return dims.location_scd2(dims.dim_location(read_table(spark, base, "sites")),
                              read_table(spark, base, "site_changes"))


def location_asof_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Each flow window keyed to the location version valid on its date."""
    pin_utc(spark)
    versions = dims.location_scd2(dims.dim_location(read_table(spark, base, "sites")),
                                  read_table(spark, base, "site_changes"))
    windows = rollup.flow_window_rollup(enriched_readings(spark, base)).select("location_name",
                                                                               "window_start")
    out = lookups.location_asof_lookup(windows, "location_name", "window_start", versions,
                                       carry=("version_number", "frc"))
    return out.select("location_name", "window_start", "location_sk", "version_number", "frc")


# ---- lookups ----------------------------------------------------------------------------------

def date_key_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Calendar key of every incident report by the UTC date of its event time."""
    d = Dimensions(spark, base)
    df = read_table(spark, base, "incident_reports").select(
        "ingested_at", "bbox_name", F.timestamp_millis(F.col("ingested_at") - F.pmod("ingested_at", F.lit(1000)))
        .alias("event_time"))
    return lookups.date_key_lookup(df, "event_time", d.date).select(
        "ingested_at", "bbox_name", "event_time", "date_key")


DATE_KEY_LOOKUP_SQL = f"""SELECT ingested_at, bbox_name, {q.event_time()} AS event_time,
  CASE WHEN {q.utc_date(q.event_time())} BETWEEN DATE '2024-01-01' AND DATE '2026-12-31'
       THEN {q.date_key(q.event_time())} END AS date_key
FROM incident_reports"""


def time_key_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Fifteen-minute time-of-day slot key of every incident report."""
    d = Dimensions(spark, base)
    df = read_table(spark, base, "incident_reports").select(
        "ingested_at", "bbox_name", F.timestamp_millis(F.col("ingested_at") - F.pmod("ingested_at", F.lit(1000)))
        .alias("event_time"))
    return lookups.time_key_lookup(df, "event_time", d.time).select(
        "ingested_at", "bbox_name", "event_time", "time_key")


TIME_KEY_LOOKUP_SQL = f"""SELECT ingested_at, bbox_name, {q.event_time()} AS event_time,
  {q.time_key(q.event_time())} AS time_key FROM incident_reports"""


def location_key_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Current location key of every flow and incident record, by exact natural key."""
    d = Dimensions(spark, base)
    flows = read_table(spark, base, "flow_readings").select(
        F.lit("flow").alias("source"), "ingested_at", F.col("location_name").alias("name"))
    incs = read_table(spark, base, "incident_reports").select(
        F.lit("incident").alias("source"), "ingested_at", F.col("bbox_name").alias("name"))
    return lookups.location_key_lookup(flows.unionByName(incs), "name", d.location).select(
        "source", "ingested_at", "name", "location_sk")


LOCATION_KEY_LOOKUP_SQL = f"""WITH {DIM_LOCATION_CTE}
SELECT r.source, r.ingested_at, r.name, dloc.location_sk FROM
  (SELECT 'flow' AS source, ingested_at, location_name AS name FROM flow_readings
   UNION ALL SELECT 'incident', ingested_at, bbox_name FROM incident_reports) r
  LEFT JOIN dloc ON r.name = dloc.location_key"""


def category_key_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Incident-category surrogate key of every report, by exact category text."""
    d = Dimensions(spark, base)
    df = read_table(spark, base, "incident_reports").select("ingested_at", "bbox_name", "category")
    return lookups.category_key_lookup(df, "category", d.category)


CATEGORY_KEY_LOOKUP_SQL = f"""WITH dcat AS ({DIM_INCIDENT_CATEGORY_SQL})
SELECT r.ingested_at, r.bbox_name, r.category, dcat.category_sk
FROM incident_reports r LEFT JOIN dcat ON r.category = dcat.category_raw"""


# ---- facts ------------------------------------------------------------------------------------

def fact_traffic_flow(spark: SparkSession, base: str) -> DataFrame:
    """Flow fact rows from the rollup of all readings, keyed by date, slot and location."""
    return flow_facts(spark, base)


FLOW_FACT_CTE = f"""{q.ROLLUP_CTE}, {DIM_LOCATION_CTE},
fflow AS (
  SELECT r.location_name,
    CASE WHEN {q.utc_date('r.window_start')} BETWEEN DATE '2024-01-01' AND DATE '2026-12-31'
         THEN {q.date_key('r.window_start')} END AS date_key,
    {q.time_key('r.window_start')} AS time_key, dloc.location_sk,
    r.window_start AS window_start_utc, r.window_end AS window_end_utc, r.frc_code, r.frc_label,
    r.avg_speed_kmh, r.min_speed_kmh, r.max_speed_kmh, r.avg_free_flow_kmh, r.avg_congestion_ratio,
    r.min_congestion_ratio, r.max_congestion_ratio, r.avg_congestion_severity_score,
    r.avg_travel_time_seconds, r.avg_free_flow_travel_time_seconds, r.avg_travel_time_delay_seconds,
    r.avg_travel_time_delay_minutes, r.avg_speed_drop_pct, r.congestion_level, r.road_closed_flag,
    r.avg_confidence, r.confidence_band, r.sample_count, r.city
  FROM rollup r LEFT JOIN dloc ON r.location_name = dloc.location_key
)"""

FACT_TRAFFIC_FLOW_SQL = f"""WITH {FLOW_FACT_CTE}
SELECT * EXCLUDE (city) FROM fflow"""


def fact_incidents(spark: SparkSession, base: str) -> DataFrame:
    """Incident fact rows, one per report, keyed by date, slot, location and category."""
    return incident_facts(spark, base)


def incident_fact_body(source: str = "incident_reports", extra: tuple[str, ...] = ()) -> str:
    """CTE bodies ending in ``finc``: incident facts of ``source`` plus the ``extra`` columns (needs dloc)."""
    extra_cols = "".join(f", e.{c}" for c in extra)
    return f"""{q.enriched_incident_body(source, extra)},
dcat AS ({DIM_INCIDENT_CATEGORY_SQL}),
finc AS (
  SELECT CASE WHEN {q.utc_date('e.event_time')} BETWEEN DATE '2024-01-01' AND DATE '2026-12-31'
              THEN {q.date_key('e.event_time')} END AS date_key,
    {q.time_key('e.event_time')} AS time_key, dloc.location_sk, dcat.category_sk,
    e.event_time AS window_start_utc, e.start_time_parsed AS incident_start_utc,
    e.end_time_parsed AS incident_end_utc, e.incident_duration_minutes, e.from_location, e.to_location,
    e.road_numbers, e.lat, e.lon, e.has_known_location, e.magnitude, e.magnitude_label, e.delay_seconds,
    e.delay_minutes, e.length_meters, e.length_km, e.is_road_closure, e.is_active AS is_active_at_ingestion,
    e.category, e.bbox_name, e.start_time, e.ingested_at, e.city{extra_cols}
  FROM ienriched e LEFT JOIN dloc ON e.bbox_name = dloc.location_key
    LEFT JOIN dcat ON e.category = dcat.category_raw
)"""


INCIDENT_FACT_BODY = incident_fact_body()

INCIDENT_FACT_CTE = f"{q.CITIES_CTE}, {DIM_LOCATION_CTE},\n{INCIDENT_FACT_BODY}"

FACT_INCIDENTS_SQL = f"""WITH {INCIDENT_FACT_CTE}
SELECT * EXCLUDE (category, bbox_name, start_time, ingested_at, city) FROM finc"""


# ---- load rules -------------------------------------------------------------------------------

def constraint_check(spark: SparkSession, base: str) -> DataFrame:
    """Rule violations of the flow fact before loading, one row per rule."""
    d = Dimensions(spark, base)
    return rules.flow_fact_violations(flow_facts(spark, base, d), d.location, d.date)


def cities_of(df: DataFrame, sites: DataFrame) -> DataFrame:
    return city_lookup(df, "location_name", sites)


CONSTRAINT_CHECK_SQL = f"""WITH {FLOW_FACT_CTE}, {DIM_DATE_CTE},
flags AS (
  SELECT f.*, dl.location_sk AS fk_loc, dd.date_key AS fk_date FROM fflow f
    LEFT JOIN (SELECT DISTINCT location_sk FROM dloc) dl ON f.location_sk = dl.location_sk
    LEFT JOIN (SELECT DISTINCT date_key FROM ddate) dd ON f.date_key = dd.date_key
),
dups AS (SELECT count(*) AS n FROM fflow WHERE date_key IS NOT NULL AND time_key IS NOT NULL
         AND location_sk IS NOT NULL GROUP BY date_key, time_key, location_sk)
SELECT 'date_key_not_null' AS rule, CAST(count(*) FILTER (WHERE date_key IS NULL) AS BIGINT) AS violations FROM flags
UNION ALL SELECT 'time_key_not_null', count(*) FILTER (WHERE time_key IS NULL) FROM flags
UNION ALL SELECT 'frc_code_max_5', count(*) FILTER (WHERE length(frc_code) > 5) FROM flags
UNION ALL SELECT 'speed_smallint', count(*) FILTER (WHERE min_speed_kmh NOT BETWEEN -32768 AND 32767
                                                   OR max_speed_kmh NOT BETWEEN -32768 AND 32767) FROM flags
UNION ALL SELECT 'sample_count_smallint', count(*) FILTER (WHERE sample_count > 32767) FROM flags
UNION ALL SELECT 'location_fk', count(*) FILTER (WHERE location_sk IS NOT NULL AND fk_loc IS NULL) FROM flags
UNION ALL SELECT 'date_fk', count(*) FILTER (WHERE date_key IS NOT NULL AND fk_date IS NULL) FROM flags
UNION ALL SELECT 'unique_date_time_location', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM dups"""


def insert_if_absent(spark: SparkSession, base: str) -> DataFrame:
    """Load flow facts of the early arrivals, then all facts if absent; return the table.

    Rows that arrived before 2025-02-15 are loaded first; the full load then
    only appends the keys not yet present, so replays add nothing.
    """
    import datetime as dt

    from roadlake.session import run_dir

    d = Dimensions(spark, base)
    sites = read_table(spark, base, "sites")
    readings = read_table(spark, base, "flow_readings")
    cutoff = dt.datetime(2025, 2, 15, tzinfo=dt.timezone.utc)

    def facts_of(rows: DataFrame) -> DataFrame:
        from roadlake.operators.enrich import enrich_flow
        return facts.fact_traffic_flow(rollup.flow_window_rollup(enrich_flow(rows, sites)),
                                       d.date, d.time, d.location)

    path = os.path.join(run_dir(spark, "fact_traffic_flow"), "table")
    keys = ["location_name", "window_start_utc"]
    rules.load_if_absent(spark, facts_of(readings.filter(F.col("broker_ts") < F.lit(cutoff))), path, keys,
                         "flow_sk")
    rules.load_if_absent(spark, facts_of(readings), path, keys, "flow_sk")
    return spark.read.parquet(path).select("location_name", "window_start_utc", "sample_count",
                                           "avg_speed_kmh", "flow_sk", "inserted_at")


SCD2_CTE = f"""{DIM_LOCATION_CTE},
ch AS (SELECT c.* FROM site_changes c WHERE c.site_name IN (SELECT location_key FROM dloc)),
ev AS (SELECT location_key AS site_name, CAST(NULL AS TIMESTAMPTZ) AS changed_at, CAST(NULL AS BIGINT) AS change_id,
         road_type, frc, area_zone, lat, lon, 0 AS is_change FROM dloc
       UNION ALL SELECT site_name, changed_at, change_id, road_type, frc, area_zone, lat, lon, 1 FROM ch),
d AS (SELECT *, (road_type IS DISTINCT FROM lag(road_type) OVER w) OR (frc IS DISTINCT FROM lag(frc) OVER w)
         OR (area_zone IS DISTINCT FROM lag(area_zone) OVER w) OR (lat IS DISTINCT FROM lag(lat) OVER w)
         OR (lon IS DISTINCT FROM lag(lon) OVER w) AS differs
      FROM ev WINDOW w AS (PARTITION BY site_name ORDER BY is_change, changed_at, change_id)),
eff AS (SELECT *, CAST(timezone('UTC', changed_at) AS DATE) AS day FROM d WHERE is_change = 1 AND differs),
ver AS (SELECT *, row_number() OVER (PARTITION BY site_name ORDER BY changed_at, change_id) AS seq,
          lead(day) OVER (PARTITION BY site_name ORDER BY changed_at, change_id) AS next_day,
          row_number() OVER (ORDER BY changed_at, change_id) AS ord FROM eff),
new_rows AS (
  SELECT CAST((SELECT max(location_sk) FROM dloc) + ver.ord AS INTEGER) AS location_sk, cur.location_key,
    CAST(cur.version_number + ver.seq AS SMALLINT) AS version_number, cur.location_name, cur.city, ver.area_zone,
    ver.road_type, ver.frc, CASE WHEN ver.frc IS NOT NULL THEN {q.FRC_LABEL_CASE.format(col='ver.frc')} END AS frc_label,
    ver.lat, ver.lon,
    CASE WHEN ver.lat IS NOT NULL AND ver.lon IS NOT NULL
         THEN struct_pack(lon := ver.lon, lat := ver.lat, srid := CAST(4326 AS INTEGER)) END AS geom,
    ver.day AS valid_from, ver.next_day AS valid_to, ver.next_day IS NULL AS is_current
  FROM ver JOIN dloc cur ON ver.site_name = cur.location_key),
firsts AS (SELECT site_name, day FROM ver WHERE seq = 1),
versions AS (
  SELECT dloc.location_sk, dloc.location_key, dloc.version_number, dloc.location_name, dloc.city, dloc.area_zone,
    dloc.road_type, dloc.frc, dloc.frc_label, dloc.lat, dloc.lon, dloc.geom, dloc.valid_from,
    coalesce(firsts.day, dloc.valid_to) AS valid_to, dloc.is_current AND firsts.day IS NULL AS is_current
  FROM dloc LEFT JOIN firsts ON dloc.location_key = firsts.site_name
  UNION ALL SELECT * FROM new_rows)"""

LOCATION_SCD2_SQL = f"WITH {SCD2_CTE} SELECT * FROM versions"

LOCATION_ASOF_LOOKUP_SQL = f"""WITH {q.ROLLUP_CTE}, {SCD2_CTE}
SELECT r.location_name, r.window_start, v.location_sk, v.version_number, v.frc
FROM rollup r LEFT JOIN versions v ON r.location_name = v.location_key
  AND v.valid_from <= {q.utc_date('r.window_start')}
  AND (v.valid_to IS NULL OR {q.utc_date('r.window_start')} < v.valid_to)"""
