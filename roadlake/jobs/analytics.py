"""Dashboard and spatial jobs over the star schema and the enriched records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions.flow import event_time as event_time_expr
from roadlake.jobs import sqltext as q
from roadlake.jobs.flow import enriched_readings
from roadlake.jobs.warehouse import (DIM_DATE_CTE, DIM_LOCATION_CTE, FLOW_FACT_CTE, INCIDENT_FACT_BODY,
                                     INCIDENT_FACT_CTE,
                                     Dimensions, flow_facts, incident_facts)
from roadlake.operators import analytics as an
from roadlake.operators import incident_analytics as ia
from roadlake.operators import spatial
from roadlake.operators.enrich import city_table
from roadlake.operators.lookups import date_key_lookup, time_key_lookup
from roadlake.session import pin_utc
from roadlake.sources.tables import read_table

AS_OF = dt.datetime(2025, 3, 15, 12, 0, tzinfo=dt.timezone.utc)
MAX_KM = 2.0


def latest_conditions(spark: SparkSession, base: str) -> DataFrame:
    """Newest loaded window of every location with its speed and congestion level."""
    return an.latest_conditions(flow_facts(spark, base))


LATEST_CONDITIONS_SQL = f"""WITH {FLOW_FACT_CTE}
SELECT location_name, arg_max(location_sk, window_start_utc) AS location_sk, max(window_start_utc) AS window_start_utc,
  arg_max(avg_speed_kmh, window_start_utc) AS avg_speed_kmh,
  arg_max(avg_congestion_ratio, window_start_utc) AS avg_congestion_ratio,
  arg_max(congestion_level, window_start_utc) AS congestion_level,
  arg_max(sample_count, window_start_utc) AS sample_count
FROM fflow WHERE date_key IS NOT NULL GROUP BY location_name"""


def congestion_profile(spark: SparkSession, base: str) -> DataFrame:
    """Sample-weighted congestion by location, time-of-day period and day type."""
    d = Dimensions(spark, base)
    return an.congestion_profile(flow_facts(spark, base, d), d.time, d.date)


CONGESTION_PROFILE_SQL = f"""WITH {FLOW_FACT_CTE}, {DIM_DATE_CTE},
j AS (SELECT f.*, ddate.day_type, CAST(floor(f.time_key / 4) AS INTEGER) AS h FROM fflow f
      JOIN ddate ON f.date_key = ddate.date_key)
SELECT location_name,
  CASE WHEN h BETWEEN 7 AND 9 THEN 'peak_am' WHEN h BETWEEN 16 AND 19 THEN 'peak_pm'
       WHEN h < 5 THEN 'overnight' ELSE 'off_peak' END AS period, day_type,
  count(*) AS windows, sum(sample_count) AS readings,
  sum(avg_speed_kmh * sample_count) / sum(sample_count) AS avg_speed_kmh,
  sum(avg_congestion_ratio * sample_count) / sum(sample_count) AS avg_congestion_ratio,
  count(*) FILTER (WHERE congestion_level = 'heavy') / count(*) AS heavy_share
FROM j GROUP BY ALL"""


def congestion_heatmap(spark: SparkSession, base: str) -> DataFrame:
    """Sample-weighted congestion per city, ISO weekday and hour, for a heat map."""
    d = Dimensions(spark, base)
    cities = city_table(read_table(spark, base, "sites")).withColumnRenamed("site_name", "location_name")
    return an.congestion_heatmap(flow_facts(spark, base, d), cities, d.time, d.date)


CONGESTION_HEATMAP_SQL = f"""WITH {FLOW_FACT_CTE}, {DIM_DATE_CTE}
SELECT f.city, ddate.day_of_week, CAST(floor(f.time_key / 4) AS SMALLINT) AS hour,
  sum(f.sample_count) AS readings,
  sum(f.avg_congestion_ratio * f.sample_count) / sum(f.sample_count) AS avg_congestion_ratio,
  sum(f.avg_speed_kmh * f.sample_count) / sum(f.sample_count) AS avg_speed_kmh
FROM fflow f JOIN ddate ON f.date_key = ddate.date_key GROUP BY ALL"""


def active_incidents(spark: SparkSession, base: str) -> DataFrame:
    """Active incident facts of the latest reporting slot at or before a given instant."""
    latest = an.latest_slot(read_table(spark, base, "incident_reports"), AS_OF)
    return an.active_incidents(incident_facts(spark, base, reports=latest), AS_OF)


ACTIVE_INCIDENTS_SQL = f"""WITH {INCIDENT_FACT_CTE},
elig AS (SELECT * FROM finc WHERE date_key IS NOT NULL AND window_start_utc <= TIMESTAMPTZ '2025-03-15 12:00:00+00'),
latest AS (SELECT date_key, max(time_key) AS time_key FROM elig
           WHERE date_key = (SELECT max(date_key) FROM elig) GROUP BY date_key)
SELECT e.date_key, e.time_key, e.window_start_utc, e.category_sk, e.magnitude_label, e.from_location,
  e.to_location, e.delay_seconds, e.lat, e.lon
FROM elig e JOIN latest l ON e.date_key = l.date_key AND e.time_key = l.time_key
WHERE e.is_active_at_ingestion"""


def incident_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Incident reports, delay and length by date, category and magnitude."""
    return an.incident_breakdown(incident_facts(spark, base))


INCIDENT_BREAKDOWN_SQL = f"""WITH {INCIDENT_FACT_CTE}
SELECT date_key, category_sk, magnitude_label, count(*) AS reports,
  CAST(sum(delay_seconds) AS BIGINT) AS total_delay_seconds, avg(delay_minutes) AS avg_delay_minutes,
  sum(length_km) AS total_length_km, count(*) FILTER (WHERE is_road_closure) AS closures
FROM finc GROUP BY ALL"""


def points_in_boxes(spark: SparkSession, base: str) -> DataFrame:
    """Monitoring boxes that contain each monitored point, edges included."""
    sites = read_table(spark, base, "sites")
    points = sites.filter(F.col("kind") == "point").select(F.col("site_name").alias("point_name"), "lat", "lon")
    boxes = sites.filter(F.col("kind") == "box").select(
        F.col("site_name").alias("box_name"), F.col("city").alias("box_city"), "min_lat", "min_lon", "max_lat",
        "max_lon")
    return spatial.points_in_boxes(points, boxes)


POINTS_IN_BOXES_SQL = """SELECT p.site_name AS point_name, b.site_name AS box_name, b.city AS box_city
FROM sites p JOIN sites b ON p.lat BETWEEN b.min_lat AND b.max_lat AND p.lon BETWEEN b.min_lon AND b.max_lon
WHERE p.kind = 'point' AND b.kind = 'box'"""


def _candidates(d: Dimensions) -> DataFrame:
    return d.location.filter(F.col("is_current")).select("location_sk", "lat", "lon")


def nearest_location(spark: SparkSession, base: str) -> DataFrame:
    """Closest current location within 2 km of every positioned report."""
    pin_utc(spark)
    d = Dimensions(spark, base)
    reports = read_table(spark, base, "incident_reports").select("ingested_at", "bbox_name", "lat", "lon")
    return spatial.nearest_location(reports, _candidates(d), MAX_KM).select(
        "ingested_at", "bbox_name", "lat", "lon", "location_sk", "distance_km")


NEAREST_BODY_CTE = """pos AS (SELECT DISTINCT lat, lon FROM incident_reports WHERE lat IS NOT NULL AND lon IS NOT NULL),
dist AS (SELECT pos.lat, pos.lon, dloc.location_sk,
           2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(dloc.lat - pos.lat) / 2), 2)
             + cos(radians(pos.lat)) * cos(radians(dloc.lat)) * pow(sin(radians(dloc.lon - pos.lon) / 2), 2))))
             AS d
         FROM pos, dloc WHERE dloc.lat IS NOT NULL AND dloc.lon IS NOT NULL),
best AS (SELECT lat, lon, arg_min(location_sk, (d, location_sk)) AS location_sk, min(d) AS distance_km
         FROM dist WHERE d <= 2.0 GROUP BY lat, lon)"""

NEAREST_CTE = f"{DIM_LOCATION_CTE},\n{NEAREST_BODY_CTE}"

NEAREST_LOCATION_SQL = f"""WITH {NEAREST_CTE}
SELECT r.ingested_at, r.bbox_name, r.lat, r.lon, best.location_sk, best.distance_km
FROM incident_reports r LEFT JOIN best ON r.lat = best.lat AND r.lon = best.lon"""


def incident_fact_located(spark: SparkSession, base: str) -> DataFrame:
    """Incident facts with the location key taken from the nearest monitored location."""
    d = Dimensions(spark, base)
    fact = incident_facts(spark, base, d).drop("location_sk")
    located = spatial.nearest_location(fact, _candidates(d), MAX_KM)
    return located.select("window_start_utc", "date_key", "time_key", "category_sk", "lat", "lon", "location_sk",
                          "delay_seconds")


INCIDENT_FACT_LOCATED_SQL = f"""WITH {INCIDENT_FACT_CTE}, {NEAREST_BODY_CTE}
SELECT f.window_start_utc, f.date_key, f.time_key, f.category_sk, f.lat, f.lon, best.location_sk, f.delay_seconds
FROM finc f LEFT JOIN best ON f.lat = best.lat AND f.lon = best.lon"""


def _keyed_reports(spark: SparkSession, base: str, d: Dimensions) -> DataFrame:
    pin_utc(spark)
    reports = read_table(spark, base, "incident_reports").withColumn("event_time", event_time_expr("ingested_at"))
    return time_key_lookup(date_key_lookup(reports, "event_time", d.date), "event_time", d.time)


def dedupe_incidents(spark: SparkSession, base: str) -> DataFrame:
    """One row per reporting slot and incident identity, nested-box copies merged."""
    d = Dimensions(spark, base)
    return ia.dedupe_incidents(_keyed_reports(spark, base, d))


DEDUPE_CTE = f"""ded AS (
  SELECT CASE WHEN {q.utc_date(q.event_time())} BETWEEN DATE '2024-01-01' AND DATE '2026-12-31'
              THEN {q.date_key(q.event_time())} END AS date_key,
    {q.time_key(q.event_time())} AS time_key, category, start_time, from_location, to_location, lat, lon,
    count(*) AS copies, count(DISTINCT bbox_name) AS boxes, max(delay_seconds) AS delay_seconds,
    max(length_meters) AS length_meters, min({q.event_time()}) AS first_seen
  FROM incident_reports GROUP BY ALL
)"""

DEDUPE_INCIDENTS_SQL = f"WITH {DEDUPE_CTE} SELECT * FROM ded"


def incident_hotspots(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated incidents and delay per 0.01-degree cell and category group."""
    d = Dimensions(spark, base)
    deduped = ia.dedupe_incidents(_keyed_reports(spark, base, d))
    return ia.incident_hotspots(deduped, read_table(spark, base, "category_seed"))


INCIDENT_HOTSPOTS_SQL = f"""WITH {DEDUPE_CTE},
g AS (SELECT category_raw, min(category_group) AS category_group FROM category_seed GROUP BY category_raw)
SELECT CAST(floor(ded.lat / 0.01) AS INTEGER) AS cell_lat, CAST(floor(ded.lon / 0.01) AS INTEGER) AS cell_lon,
  coalesce(g.category_group, 'Unmapped') AS category_group, count(*) AS incidents,
  CAST(sum(ded.delay_seconds) AS BIGINT) AS total_delay_seconds
FROM ded LEFT JOIN g ON ded.category = g.category_raw
WHERE ded.lat IS NOT NULL AND ded.lon IS NOT NULL GROUP BY ALL"""


def incident_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Runs of sightings of one incident with gaps of at most 30 minutes."""
    return ia.incident_episodes(_episode_input(spark, base))


def incident_duration_profile(spark: SparkSession, base: str) -> DataFrame:
    """How long incidents last per category group and city, over deduplicated episodes.

    Episodes link the repeated sightings of one incident (gaps of at most 30
    minutes); each carries the city of its reporting box, the smallest name
    when nested boxes of different cities report it.
    """
    from roadlake.operators.enrich import city_lookup
    reports = city_lookup(_episode_input(spark, base), "bbox_name", read_table(spark, base, "sites"))
    episodes = ia.incident_episodes(reports, carry=("city",))
    return ia.incident_duration_profile(episodes, read_table(spark, base, "category_seed"))


def _episode_input(spark: SparkSession, base: str) -> DataFrame:
    from roadlake.functions.incidents import parse_instant
    pin_utc(spark)
    reports = read_table(spark, base, "incident_reports")
    return (reports.filter(parse_instant("start_time").isNotNull())
            .withColumn("event_time", event_time_expr("ingested_at")))


INCIDENT_EPISODES_SQL = f"""WITH {q.ENRICHED_INCIDENT_CTE},
s AS (SELECT category, start_time, from_location, to_location, lat, lon, event_time, count(*) AS n,
        max(delay_seconds) AS d FROM ienriched WHERE start_time_parsed IS NOT NULL GROUP BY ALL),
g AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                       OR epoch(event_time) - epoch(lag(event_time) OVER w) > 1800 THEN 1 ELSE 0 END AS new_ep
      FROM s WINDOW w AS (PARTITION BY category, start_time, from_location, to_location, lat, lon ORDER BY event_time)),
e AS (SELECT *, sum(new_ep) OVER (PARTITION BY category, start_time, from_location, to_location, lat, lon
                                  ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS ep FROM g)
SELECT category, start_time, from_location, to_location, lat, lon, min(event_time) AS first_seen,
  max(event_time) AS last_seen, count(DISTINCT {q.slot('event_time')}) AS polls, CAST(sum(n) AS BIGINT) AS reports,
  max(d) AS max_delay_seconds
FROM e GROUP BY category, start_time, from_location, to_location, lat, lon, ep"""


def incident_flow_impact(spark: SparkSession, base: str) -> DataFrame:
    """Speed drop per location in windows with and without a nearby active incident."""
    d = Dimensions(spark, base)
    fact = incident_facts(spark, base, d).filter(F.col("is_active_at_ingestion")).drop("location_sk")
    located = spatial.nearest_location(fact, _candidates(d), MAX_KM)
    return an.incident_flow_impact(flow_facts(spark, base, d), located)


INCIDENT_FLOW_IMPACT_SQL = f"""WITH {FLOW_FACT_CTE}, {INCIDENT_FACT_BODY}, {NEAREST_BODY_CTE},
hits AS (SELECT DISTINCT best.location_sk, f.date_key, f.time_key FROM finc f
         JOIN best ON f.lat = best.lat AND f.lon = best.lon WHERE f.is_active_at_ingestion),
w AS (SELECT fl.*, hits.location_sk IS NOT NULL AS affected FROM fflow fl
      LEFT JOIN hits ON fl.location_sk = hits.location_sk AND fl.date_key = hits.date_key
        AND fl.time_key = hits.time_key
      WHERE fl.date_key IS NOT NULL AND fl.location_sk IS NOT NULL)
SELECT location_sk, count(*) FILTER (WHERE affected) AS affected_windows,
  count(*) FILTER (WHERE NOT affected) AS clear_windows,
  avg(avg_speed_drop_pct) FILTER (WHERE affected) AS avg_drop_affected,
  avg(avg_speed_drop_pct) FILTER (WHERE NOT affected) AS avg_drop_clear
FROM w GROUP BY location_sk"""


def congestion_trend(spark: SparkSession, base: str) -> DataFrame:
    """Change of congestion from week to week per location and time-of-day period."""
    d = Dimensions(spark, base)
    return an.congestion_trend(flow_facts(spark, base, d), d.time)


CONGESTION_TREND_SQL = f"""WITH {FLOW_FACT_CTE},
w AS (SELECT *, CAST(floor(time_key / 4) AS INTEGER) AS h,
        CAST(date_trunc('week', strptime(CAST(date_key AS VARCHAR), '%Y%m%d')) AS DATE) AS week_start
      FROM fflow WHERE date_key IS NOT NULL),
g AS (SELECT location_name,
        CASE WHEN h BETWEEN 7 AND 9 THEN 'peak_am' WHEN h BETWEEN 16 AND 19 THEN 'peak_pm'
             WHEN h < 5 THEN 'overnight' ELSE 'off_peak' END AS period, week_start, sum(sample_count) AS readings,
        sum(avg_congestion_ratio * sample_count) / sum(sample_count) AS avg_congestion_ratio
      FROM w GROUP BY ALL)
SELECT g.*, p.avg_congestion_ratio AS previous_ratio, round(g.avg_congestion_ratio - p.avg_congestion_ratio, 6) AS change
FROM g LEFT JOIN g p ON g.location_name = p.location_name AND g.period = p.period AND g.week_start = p.week_start + 7"""


def congestion_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Lasting congestion per location, with or without an incident nearby."""
    d = Dimensions(spark, base)
    active = incident_facts(spark, base, d).filter(F.col("is_active_at_ingestion")).drop("location_sk")
    return an.congestion_episodes(flow_facts(spark, base, d), spatial.nearest_location(active, _candidates(d), MAX_KM))


CONGESTION_EPISODES_SQL = f"""WITH {FLOW_FACT_CTE}, {INCIDENT_FACT_BODY}, {NEAREST_BODY_CTE},
hits AS (SELECT DISTINCT best.location_sk, f.date_key, f.time_key FROM finc f
         JOIN best ON f.lat = best.lat AND f.lon = best.lon WHERE f.is_active_at_ingestion),
w AS (SELECT fl.*, hits.location_sk IS NOT NULL AS hit, fl.avg_congestion_ratio < 0.5 AS congested FROM fflow fl
      LEFT JOIN hits ON fl.location_sk = hits.location_sk AND fl.date_key = hits.date_key AND fl.time_key = hits.time_key
      WHERE fl.date_key IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY location_name ORDER BY window_start_utc) AS place,
        lag(window_start_utc) OVER (PARTITION BY location_name ORDER BY window_start_utc) AS before FROM w),
c AS (SELECT *, lag(place) OVER (PARTITION BY location_name ORDER BY window_start_utc) AS last_place FROM o WHERE congested),
r AS (SELECT *, sum(CASE WHEN last_place = place - 1 AND window_start_utc - before <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
        OVER (PARTITION BY location_name ORDER BY window_start_utc) AS run FROM c)
SELECT location_name, min(window_start_utc) AS episode_start, max(window_end_utc) AS episode_end, count(*) AS windows,
  sum(sample_count) AS readings, min(avg_congestion_ratio) AS worst_ratio, bool_or(hit) AS incident_reported
FROM r GROUP BY location_name, run"""


def flow_poll_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Polled slots out of 96, readings and exact repeats per location and UTC day."""
    pin_utc(spark)
    readings = read_table(spark, base, "flow_readings")
    return an.flow_poll_completeness(readings, event_time_expr("ingested_at"))


FLOW_POLL_COMPLETENESS_SQL = f"""WITH c AS (SELECT *, count(*) AS copies FROM flow_readings GROUP BY ALL)
SELECT location_name, {q.utc_date(q.event_time())} AS day, CAST(sum(copies) AS BIGINT) AS readings,
  count(DISTINCT {q.slot(q.event_time())}) AS slots,
  count(DISTINCT {q.slot(q.event_time())}) / 96.0 AS completeness,
  CAST(sum(copies) - count(*) AS BIGINT) AS repeats
FROM c GROUP BY location_name, {q.utc_date(q.event_time())}"""


def speed_percentiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th-percentile current speed per location and UTC hour."""
    pin_utc(spark)
    readings = read_table(spark, base, "flow_readings")
    return an.speed_percentiles_approx(readings, event_time_expr("ingested_at"))


def distinct_incidents_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct incidents per city and UTC day (reports counted exactly)."""
    return an.distinct_incidents_approx(_identity_reports(spark, base), ia.IDENTITY)


def _identity_reports(spark: SparkSession, base: str) -> DataFrame:
    from roadlake.operators.enrich import city_lookup
    pin_utc(spark)
    reports = read_table(spark, base, "incident_reports").withColumn("event_time", event_time_expr("ingested_at"))
    return city_lookup(reports, "bbox_name", read_table(spark, base, "sites"))


def travel_time_reliability(spark: SparkSession, base: str) -> DataFrame:
    """Mean, nearest-rank 95th percentile and buffer index of travel time."""
    pin_utc(spark)
    readings = read_table(spark, base, "flow_readings")
    return an.travel_time_reliability(readings, event_time_expr("ingested_at"))


TRAVEL_TIME_RELIABILITY_SQL = f"""WITH r AS (
  SELECT location_name, CASE WHEN h BETWEEN 7 AND 9 THEN 'peak_am' WHEN h BETWEEN 16 AND 19 THEN 'peak_pm'
                             WHEN h < 5 THEN 'overnight' ELSE 'off_peak' END AS period, current_travel_time AS tt
  FROM (SELECT *, {q.utc_hour(q.event_time())} AS h FROM flow_readings)
  WHERE current_travel_time > 0 AND NOT road_closed),
k AS (SELECT *, row_number() OVER (PARTITION BY location_name, period ORDER BY tt) AS rk,
        count(*) OVER (PARTITION BY location_name, period) AS n FROM r)
SELECT location_name, period, n, avg(tt) AS mean_tt,
  CAST(min(tt) FILTER (WHERE rk >= ceil(0.95 * n)) AS INTEGER) AS p95_tt,
  (min(tt) FILTER (WHERE rk >= ceil(0.95 * n)) - avg(tt)) / avg(tt) AS buffer_index
FROM k GROUP BY location_name, period, n"""


def daily_location_summary(spark: SparkSession, base: str) -> DataFrame:
    """Daily congestion summary per location from the enriched readings."""
    return an.daily_location_summary(enriched_readings(spark, base))


DAILY_LOCATION_SUMMARY_SQL = f"""WITH {q.ENRICHED_FLOW_CTE}
SELECT location_name, {q.utc_date('event_time')} AS day, count(*) AS readings, avg(current_speed_kmh) AS avg_speed_kmh,
  min(current_speed_kmh) AS min_speed_kmh, count(*) FILTER (WHERE congestion_level = 'heavy') / count(*) AS heavy_share,
  count(*) FILTER (WHERE road_closed) AS closed_readings, max(travel_time_delay_seconds) AS max_delay_seconds
FROM enriched GROUP BY ALL"""
