"""Row-level enrichment of flow readings and incident reports.

Both accept a batch or a streaming DataFrame; the only join is a left
lookup of the site catalogue, which Spark broadcasts while it is small and
shuffles once it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.functions import flow as ff
from roadlake.functions import incidents as fi


def city_table(sites: DataFrame) -> DataFrame:
    """(site_name, city), one city per site name (names are the natural key of the catalogue)."""
    return sites.select("site_name", "city").groupBy("site_name").agg(F.min("city").alias("city"))


def city_lookup(df: DataFrame, name_col: str, sites: DataFrame, out: str = "city") -> DataFrame:
    """Add ``out`` = city of the site named exactly like ``name_col``, else 'unknown'."""
    cities = city_table(sites).withColumnsRenamed({"site_name": "_site_name", "city": "_city"})
    joined = df.join(cities, df[name_col] == cities["_site_name"], "left")
    return (joined.withColumn(out, F.coalesce(F.col("_city"), F.lit("unknown")))
            .drop("_site_name", "_city"))


def enrich_flow(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Reading -> reading plus position, event time, city, labels and derived measures.

    Drops no rows. The stored ratio is filled with 1.0 when missing and every
    derived value uses the filled ratio.
    """
    df = readings.withColumns({
        "lat": ff.resolve_position("segment_lat", "query_lat"),
        "lon": ff.resolve_position("segment_lon", "query_lon"),
        "event_time": ff.event_time("ingested_at"),
        "frc_label": ff.road_class_label("frc"),
        "congestion_ratio": ff.filled_ratio("congestion_ratio"),
        "speed_drop_pct": ff.speed_drop(),
        "travel_time_delay_seconds": ff.travel_delay_seconds(),
    })
    df = df.withColumns({
        "congestion_severity_score": ff.congestion_severity("congestion_ratio"),
        "travel_time_delay_minutes": ff.travel_delay_minutes("travel_time_delay_seconds"),
        "congestion_level": ff.congestion_level("congestion_ratio", "road_closed"),
        "confidence_band": ff.confidence_band("confidence"),
    })
    return city_lookup(df, "location_name", sites)


ENRICHED_FLOW_COLUMNS = [
    "ingested_at", "location_name", "event_time", "city", "lat", "lon", "frc", "frc_label",
    "current_speed_kmh", "free_flow_speed_kmh", "congestion_ratio", "congestion_severity_score",
    "speed_drop_pct", "travel_time_delay_seconds", "travel_time_delay_minutes",
    "congestion_level", "confidence", "confidence_band", "road_closed",
]


def enrich_incidents(reports: DataFrame, sites: DataFrame) -> DataFrame:
    """Report -> report plus event time, city, parsed times, duration, units, labels, flags.

    Drops no rows; ``ingested_at``, ``start_time`` and ``end_time`` are replaced
    by their derived forms.
    """
    df = reports.withColumns({
        "event_time": ff.event_time("ingested_at"),
        "start_time_parsed": fi.parse_instant("start_time"),
        "end_time_parsed": fi.parse_instant("end_time"),
        "delay_minutes": fi.delay_minutes("delay_seconds"),
        "length_km": fi.length_km("length_meters"),
        "magnitude_label": fi.magnitude_label("magnitude"),
        "is_road_closure": fi.road_closure_flag("category"),
        "has_known_location": fi.known_location_flag("lat", "lon"),
    })
    df = df.withColumns({
        "incident_duration_minutes": fi.incident_duration("start_time_parsed", "end_time_parsed"),
        "is_active": fi.active_flag("event_time", "start_time_parsed", "end_time_parsed"),
    })
    df = city_lookup(df, "bbox_name", sites)
    return df.drop("ingested_at", "start_time", "end_time")


ENRICHED_INCIDENT_COLUMNS = [
    "bbox_name", "event_time", "city", "category", "icon_category_id", "magnitude",
    "magnitude_label", "from_location", "to_location", "delay_seconds", "delay_minutes",
    "length_meters", "length_km", "road_numbers", "start_time_parsed", "end_time_parsed",
    "incident_duration_minutes", "is_road_closure", "has_known_location", "is_active",
    "lat", "lon",
]
