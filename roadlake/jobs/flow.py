"""Flow jobs: enrichment, per-reading measures and the windowed rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions import flow as ff
from roadlake.jobs import sqltext as q
from roadlake.operators import enrich, rollup
from roadlake.session import pin_utc
from roadlake.sources.tables import read_table


def _readings(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, base, "flow_readings")


def enriched_readings(spark: SparkSession, base: str) -> DataFrame:
    """All columns of every reading plus the enrichment."""
    return enrich.enrich_flow(_readings(spark, base), read_table(spark, base, "sites"))


def enrich_flow(spark: SparkSession, base: str) -> DataFrame:
    """Every reading with position, event time, city, labels and derived measures."""
    return enriched_readings(spark, base).select(*enrich.ENRICHED_FLOW_COLUMNS)


ENRICH_FLOW_SQL = f"""WITH {q.ENRICHED_FLOW_CTE}
SELECT ingested_at, location_name, event_time, city, lat, lon, frc, frc_label,
  current_speed_kmh, free_flow_speed_kmh, congestion_ratio, congestion_severity_score,
  speed_drop_pct, travel_time_delay_seconds, travel_time_delay_minutes, congestion_level,
  confidence, confidence_band, road_closed
FROM enriched"""


def congestion_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Ratio of current to free-flow speed recomputed from the two speeds."""
    return _readings(spark, base).select(
        "ingested_at", "location_name", "current_speed_kmh", "free_flow_speed_kmh",
        ff.congestion_ratio().alias("congestion_ratio"))


CONGESTION_RATIO_SQL = """SELECT ingested_at, location_name, current_speed_kmh, free_flow_speed_kmh,
  CASE WHEN free_flow_speed_kmh <> 0 THEN
    CAST(CAST(printf('%.3f', CAST(current_speed_kmh AS DOUBLE) / free_flow_speed_kmh) AS DOUBLE) AS FLOAT)
  END AS congestion_ratio
FROM flow_readings"""


def congestion_level(spark: SparkSession, base: str) -> DataFrame:
    """Congestion class of every reading from closure and the filled ratio."""
    df = _readings(spark, base)
    return df.select("ingested_at", "location_name",
                     ff.congestion_level(ff.filled_ratio("congestion_ratio"), "road_closed")
                     .alias("congestion_level"))


CONGESTION_LEVEL_SQL = f"WITH {q.ENRICHED_FLOW_CTE} SELECT ingested_at, location_name, congestion_level FROM enriched"


def congestion_severity(spark: SparkSession, base: str) -> DataFrame:
    """Filled congestion ratio and its severity score of every reading."""
    filled = ff.filled_ratio("congestion_ratio")
    return _readings(spark, base).select(
        "ingested_at", "location_name", filled.alias("congestion_ratio"),
        ff.congestion_severity(filled).alias("congestion_severity_score"))


CONGESTION_SEVERITY_SQL = (f"WITH {q.ENRICHED_FLOW_CTE} SELECT ingested_at, location_name, "
                           "congestion_ratio, congestion_severity_score FROM enriched")


def speed_drop(spark: SparkSession, base: str) -> DataFrame:
    """Percentage by which the current speed falls below free flow, per reading."""
    return _readings(spark, base).select("ingested_at", "location_name",
                                         ff.speed_drop().alias("speed_drop_pct"))


SPEED_DROP_SQL = f"WITH {q.ENRICHED_FLOW_CTE} SELECT ingested_at, location_name, speed_drop_pct FROM enriched"


def travel_delay(spark: SparkSession, base: str) -> DataFrame:
    """Extra travel time over free flow per reading, in seconds and minutes."""
    delay = ff.travel_delay_seconds()
    return _readings(spark, base).select(
        "ingested_at", "location_name", delay.alias("travel_time_delay_seconds"),
        ff.travel_delay_minutes(delay).alias("travel_time_delay_minutes"))


TRAVEL_DELAY_SQL = (f"WITH {q.ENRICHED_FLOW_CTE} SELECT ingested_at, location_name, "
                    "travel_time_delay_seconds, travel_time_delay_minutes FROM enriched")


def confidence_band(spark: SparkSession, base: str) -> DataFrame:
    """Band of the vendor confidence of every reading: high, medium or low."""
    return _readings(spark, base).select("ingested_at", "location_name",
                                         ff.confidence_band().alias("confidence_band"))


CONFIDENCE_BAND_SQL = f"WITH {q.ENRICHED_FLOW_CTE} SELECT ingested_at, location_name, confidence_band FROM enriched"


def resolve_position(spark: SparkSession, base: str) -> DataFrame:
    """Position of every reading: segment vertex where known, else query point."""
    return _readings(spark, base).select(
        "ingested_at", "location_name",
        ff.resolve_position("segment_lat", "query_lat").alias("lat"),
        ff.resolve_position("segment_lon", "query_lon").alias("lon"))


RESOLVE_POSITION_SQL = f"WITH {q.ENRICHED_FLOW_CTE} SELECT ingested_at, location_name, lat, lon FROM enriched"


def road_class_label(spark: SparkSession, base: str) -> DataFrame:
    """Functional road class label of every reading."""
    return _readings(spark, base).select("ingested_at", "location_name", "frc",
                                         ff.road_class_label("frc").alias("frc_label"))


ROAD_CLASS_LABEL_SQL = f"WITH {q.ENRICHED_FLOW_CTE} SELECT ingested_at, location_name, frc, frc_label FROM enriched"


def event_time(spark: SparkSession, base: str, table: str = "flow_readings") -> DataFrame:
    """Event time of every row of one record table (flow readings by default)."""
    pin_utc(spark)
    return read_table(spark, base, table).select("ingested_at", ff.event_time().alias("event_time"))


EVENT_TIME_SQL = f"SELECT ingested_at, {q.event_time()} AS event_time FROM flow_readings"


def city_lookup(spark: SparkSession, base: str) -> DataFrame:
    """City of every flow location name and every incident box name."""
    pin_utc(spark)
    sites = read_table(spark, base, "sites")
    names = (read_table(spark, base, "flow_readings").select(F.col("location_name").alias("name"))
             .unionByName(read_table(spark, base, "incident_reports")
                          .select(F.col("bbox_name").alias("name"))))
    return enrich.city_lookup(names, "name", sites).select("name", "city")


CITY_LOOKUP_SQL = f"""WITH {q.CITIES_CTE}
SELECT n.name, coalesce(cities.city, 'unknown') AS city FROM
  (SELECT location_name AS name FROM flow_readings UNION ALL SELECT bbox_name FROM incident_reports) n
  LEFT JOIN cities ON n.name = cities.site_name"""


def flow_window_rollup(spark: SparkSession, base: str) -> DataFrame:
    """One row per location, city and 15-minute window over all readings."""
    return rollup.flow_window_rollup(enriched_readings(spark, base))


FLOW_WINDOW_ROLLUP_SQL = f"""WITH {q.ROLLUP_CTE}
SELECT location_name, city, window_start, window_end, avg_speed_kmh, min_speed_kmh, max_speed_kmh,
  avg_free_flow_kmh, avg_congestion_ratio, min_congestion_ratio, max_congestion_ratio,
  avg_travel_time_seconds, avg_free_flow_travel_time_seconds, avg_travel_time_delay_seconds,
  avg_travel_time_delay_minutes, avg_speed_drop_pct, avg_congestion_severity_score, avg_confidence,
  frc_code, frc_label, congestion_level, confidence_band, road_closed_flag, lat, lon, sample_count
FROM rollup"""


def window_measures(spark: SparkSession, base: str) -> DataFrame:
    """Means, minima and maxima of every location window."""
    return flow_window_rollup(spark, base).select(
        "location_name", "window_start", "avg_speed_kmh", "min_speed_kmh", "max_speed_kmh",
        "avg_free_flow_kmh", "avg_congestion_ratio", "min_congestion_ratio", "max_congestion_ratio",
        "avg_travel_time_seconds", "avg_free_flow_travel_time_seconds",
        "avg_travel_time_delay_seconds", "avg_travel_time_delay_minutes", "avg_speed_drop_pct",
        "avg_congestion_severity_score", "avg_confidence")


WINDOW_MEASURES_SQL = f"""WITH {q.ROLLUP_CTE}
SELECT location_name, window_start, avg_speed_kmh, min_speed_kmh, max_speed_kmh, avg_free_flow_kmh,
  avg_congestion_ratio, min_congestion_ratio, max_congestion_ratio, avg_travel_time_seconds,
  avg_free_flow_travel_time_seconds, avg_travel_time_delay_seconds, avg_travel_time_delay_minutes,
  avg_speed_drop_pct, avg_congestion_severity_score, avg_confidence
FROM rollup"""


def window_first_values(spark: SparkSession, base: str) -> DataFrame:
    """Earliest non-null descriptive values of every location window."""
    return flow_window_rollup(spark, base).select(
        "location_name", "window_start", "frc_code", "frc_label", "congestion_level",
        "confidence_band", "road_closed_flag", "lat", "lon")


WINDOW_FIRST_VALUES_SQL = f"""WITH {q.ROLLUP_CTE}
SELECT location_name, window_start, frc_code, frc_label, congestion_level, confidence_band,
  road_closed_flag, lat, lon FROM rollup"""


def sample_count(spark: SparkSession, base: str) -> DataFrame:
    """Readings per location window; the job log gets the total as an observed metric."""
    df = enriched_readings(spark, base).observe("flow_batch", F.count(F.lit(1)).alias("rows"))
    return rollup.flow_window_rollup(df).select("location_name", "window_start", "sample_count")


SAMPLE_COUNT_SQL = f"WITH {q.ROLLUP_CTE} SELECT location_name, window_start, sample_count FROM rollup"


def sliding_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Hour-long windows advancing every 15 minutes."""
    return rollup.sliding_rollup(enriched_readings(spark, base), "60 minutes", "15 minutes")


SLIDING_ROLLUP_SQL = f"""WITH {q.ENRICHED_FLOW_CTE},
starts AS (SELECT e.*, {q.slot('e.event_time')} - INTERVAL (15 * k) MINUTE AS window_start
           FROM enriched e, range(4) t(k))
SELECT location_name, window_start, window_start + INTERVAL 60 MINUTE AS window_end,
  count(*) AS sample_count, avg(current_speed_kmh) AS avg_speed_kmh,
  avg(CAST(congestion_ratio AS DOUBLE)) AS avg_congestion_ratio,
  min(congestion_ratio) AS min_congestion_ratio
FROM starts GROUP BY location_name, window_start"""
