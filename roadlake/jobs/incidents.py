"""Incident jobs: enrichment and its per-report measures, labels and flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.functions import geo
from roadlake.functions import incidents as fi
from roadlake.functions.flow import event_time as event_time_expr
from roadlake.jobs import sqltext as q
from roadlake.operators import enrich
from roadlake.session import pin_utc
from roadlake.sources.tables import read_table


def _reports(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, base, "incident_reports")


def enriched_reports(spark: SparkSession, base: str, reports: DataFrame | None = None) -> DataFrame:
    """All columns of every report, or of the given ones, plus the enrichment."""
    every = _reports(spark, base)
    return enrich.enrich_incidents(every if reports is None else reports, read_table(spark, base, "sites"))


def enrich_incidents(spark: SparkSession, base: str) -> DataFrame:
    """Every report with event time, city, parsed times, duration, units, labels and flags."""
    return enriched_reports(spark, base).select(*enrich.ENRICHED_INCIDENT_COLUMNS)


ENRICH_INCIDENTS_SQL = f"""WITH {q.ENRICHED_INCIDENT_CTE}
SELECT bbox_name, event_time, city, category, icon_category_id, magnitude, magnitude_label,
  from_location, to_location, delay_seconds, delay_minutes, length_meters, length_km, road_numbers,
  start_time_parsed, end_time_parsed, incident_duration_minutes, is_road_closure,
  has_known_location, is_active, lat, lon
FROM ienriched"""


def incident_times(spark: SparkSession, base: str) -> DataFrame:
    """Parsed start and end instants of every report; malformed text gives null."""
    return _reports(spark, base).select(
        "ingested_at", "bbox_name", "start_time", "end_time",
        fi.parse_instant("start_time").alias("start_time_parsed"),
        fi.parse_instant("end_time").alias("end_time_parsed"))


INCIDENT_TIMES_SQL = f"""WITH {q.ENRICHED_INCIDENT_CTE}
SELECT ingested_at, bbox_name, start_time, end_time, start_time_parsed, end_time_parsed FROM ienriched"""


def incident_duration(spark: SparkSession, base: str) -> DataFrame:
    """Incident length in minutes from its parsed start and end."""
    return _reports(spark, base).select(
        "ingested_at", "bbox_name",
        fi.incident_duration(fi.parse_instant("start_time"), fi.parse_instant("end_time"))
        .alias("incident_duration_minutes"))


INCIDENT_DURATION_SQL = f"""WITH {q.ENRICHED_INCIDENT_CTE}
SELECT ingested_at, bbox_name, incident_duration_minutes FROM ienriched"""


def incident_units(spark: SparkSession, base: str) -> DataFrame:
    """Incident delay in minutes and length in kilometres."""
    return _reports(spark, base).select(
        "ingested_at", "bbox_name", "delay_seconds", fi.delay_minutes().alias("delay_minutes"),
        "length_meters", fi.length_km().alias("length_km"))


INCIDENT_UNITS_SQL = f"""WITH {q.ENRICHED_INCIDENT_CTE}
SELECT ingested_at, bbox_name, delay_seconds, delay_minutes, length_meters, length_km FROM ienriched"""


def magnitude_label(spark: SparkSession, base: str) -> DataFrame:
    """Label of the vendor magnitude of delay of every report."""
    return _reports(spark, base).select("ingested_at", "bbox_name", "magnitude",
                                        fi.magnitude_label().alias("magnitude_label"))


MAGNITUDE_LABEL_SQL = f"""WITH {q.ENRICHED_INCIDENT_CTE}
SELECT ingested_at, bbox_name, magnitude, magnitude_label FROM ienriched"""


def road_closure_flag(spark: SparkSession, base: str) -> DataFrame:
    """Whether each report's category is a road closure."""
    return _reports(spark, base).select("ingested_at", "bbox_name", "category",
                                        fi.road_closure_flag().alias("is_road_closure"))


ROAD_CLOSURE_FLAG_SQL = f"""WITH {q.ENRICHED_INCIDENT_CTE}
SELECT ingested_at, bbox_name, category, is_road_closure FROM ienriched"""


def known_location_flag(spark: SparkSession, base: str) -> DataFrame:
    """Whether each report carries both coordinates."""
    return _reports(spark, base).select("ingested_at", "bbox_name",
                                        fi.known_location_flag().alias("has_known_location"))


KNOWN_LOCATION_FLAG_SQL = f"""WITH {q.ENRICHED_INCIDENT_CTE}
SELECT ingested_at, bbox_name, has_known_location FROM ienriched"""


def active_flag(spark: SparkSession, base: str) -> DataFrame:
    """Whether each incident was active when reported (unknown bounds count as active)."""
    return _reports(spark, base).select(
        "ingested_at", "bbox_name",
        fi.active_flag(event_time_expr("ingested_at"), fi.parse_instant("start_time"),
                       fi.parse_instant("end_time")).alias("is_active"))


ACTIVE_FLAG_SQL = f"""WITH {q.ENRICHED_INCIDENT_CTE}
SELECT ingested_at, bbox_name, is_active FROM ienriched"""


def point_geometry(spark: SparkSession, base: str) -> DataFrame:
    """WGS84 point of every report, null when a coordinate is missing."""
    return _reports(spark, base).select("ingested_at", "bbox_name",
                                        geo.point_geometry("lat", "lon").alias("geom"))


POINT_GEOMETRY_SQL = """SELECT ingested_at, bbox_name,
  CASE WHEN lat IS NOT NULL AND lon IS NOT NULL
       THEN struct_pack(lon := lon, lat := lat, srid := CAST(4326 AS INTEGER)) END AS geom
FROM incident_reports"""
