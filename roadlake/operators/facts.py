"""Assembly of the flow and incident fact rows of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.operators.lookups import (category_key_lookup, date_key_lookup, location_key_lookup,
                                        time_key_lookup)

FLOW_FACT_COLUMNS = [
    "location_name", "date_key", "time_key", "location_sk", "window_start_utc", "window_end_utc",
    "frc_code", "frc_label", "avg_speed_kmh", "min_speed_kmh", "max_speed_kmh", "avg_free_flow_kmh",
    "avg_congestion_ratio", "min_congestion_ratio", "max_congestion_ratio",
    "avg_congestion_severity_score", "avg_travel_time_seconds", "avg_free_flow_travel_time_seconds",
    "avg_travel_time_delay_seconds", "avg_travel_time_delay_minutes", "avg_speed_drop_pct",
    "congestion_level", "road_closed_flag", "avg_confidence", "confidence_band", "sample_count",
]

INCIDENT_FACT_COLUMNS = [
    "date_key", "time_key", "location_sk", "category_sk", "window_start_utc", "incident_start_utc",
    "incident_end_utc", "incident_duration_minutes", "from_location", "to_location", "road_numbers",
    "lat", "lon", "has_known_location", "magnitude", "magnitude_label", "delay_seconds",
    "delay_minutes", "length_meters", "length_km", "is_road_closure", "is_active_at_ingestion",
]


def fact_traffic_flow(rollup: DataFrame, dim_date: DataFrame, dim_time: DataFrame,
                      dim_location: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Window rollup -> flow fact rows keyed by date, time slot and location.

    Rows outside the calendar keep a null date key; the constraint check
    reports them instead of failing the load.
    """
    df = rollup.withColumnsRenamed({"window_start": "window_start_utc", "window_end": "window_end_utc"})
    df = date_key_lookup(df, "window_start_utc", dim_date)
    df = time_key_lookup(df, "window_start_utc", dim_time)
    df = location_key_lookup(df, "location_name", dim_location)
    return df.select(*FLOW_FACT_COLUMNS, *keep)


def fact_incidents(enriched: DataFrame, dim_date: DataFrame, dim_time: DataFrame,
                   dim_location: DataFrame, dim_category: DataFrame,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Enriched reports -> incident fact rows.

    ``window_start_utc`` is the event time itself while ``time_key`` is its
    floored slot; the location key is looked up by box name, which is not a
    location, so it stays null unless a caller repairs it (nearest location).
    """
    df = enriched.withColumn("window_start_utc", F.col("event_time"))
    df = date_key_lookup(df, "event_time", dim_date)
    df = time_key_lookup(df, "event_time", dim_time)
    df = location_key_lookup(df, "bbox_name", dim_location)
    df = category_key_lookup(df, "category", dim_category)
    df = df.withColumnsRenamed({"start_time_parsed": "incident_start_utc",
                                "end_time_parsed": "incident_end_utc",
                                "is_active": "is_active_at_ingestion"})
    return df.select(*INCIDENT_FACT_COLUMNS, *keep)
