"""Column expressions over flow readings.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlake import catalog
from roadlake.functions.timeparts import epoch_ms_to_event_time


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def congestion_ratio(current: Column | str = "current_speed_kmh",
                     free: Column | str = "free_flow_speed_kmh") -> Column:
    """current / free-flow speed to 3 places as a 32-bit float; null when free flow is 0.

    The quotient is a double rounded on its exact binary value with ties to
    even (1/16 -> 0.062, 1/80 -> 0.013); ``format_number`` with a fixed
    pattern does exactly that, and the text is read back as the nearest float.
    """
    cur, fr = _c(current), _c(free)
    quotient = F.when(fr != 0, cur.cast("double") / fr.cast("double"))
    text = F.call_function("format_number", quotient, F.lit("0.000"))
    return text.cast("float")


def resolve_position(segment: Column | str, query: Column | str) -> Column:
    """Segment vertex where known, else the query point (one axis at a time)."""
    return F.coalesce(_c(segment), _c(query))


def event_time(ingested_at: Column | str = "ingested_at") -> Column:
    return epoch_ms_to_event_time(_c(ingested_at))


def road_class_label(frc: Column | str = "frc", labels: dict | None = None) -> Column:
    labels = labels or catalog.FRC_LABELS
    mapping = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, _c(frc)), F.lit(catalog.FRC_UNKNOWN))


def filled_ratio(ratio: Column | str = "congestion_ratio") -> Column:
    """A missing ratio reads as free flow (1.0), kept as a 32-bit float."""
    return F.coalesce(_c(ratio), F.lit(1.0).cast("float"))


def congestion_severity(filled: Column | str = "congestion_ratio") -> Column:
    """Percentage shortfall of the filled ratio; not clamped."""
    return F.round((F.lit(1.0) - _c(filled).cast("double")) * 100, 2)


def speed_drop(current: Column | str = "current_speed_kmh",
               free: Column | str = "free_flow_speed_kmh") -> Column:
    cur, fr = _c(current), _c(free)
    return F.when(fr > 0, F.round((fr - cur) / fr * 100, 2))


def travel_delay_seconds(current: Column | str = "current_travel_time",
                         free: Column | str = "free_flow_travel_time") -> Column:
    return (_c(current) - _c(free)).cast("int")


def travel_delay_minutes(delay_seconds: Column | str = "travel_time_delay_seconds") -> Column:
    return F.round(_c(delay_seconds) / 60.0, 2)


def congestion_level(filled: Column | str = "congestion_ratio",
                     closed: Column | str = "road_closed",
                     free_flow_min: float = catalog.FREE_FLOW_MIN,
                     light_min: float = catalog.LIGHT_MIN,
                     moderate_min: float = catalog.MODERATE_MIN) -> Column:
    """First match: closed, free_flow, light, moderate, else heavy.

    The float ratio is widened to double before comparing, so the stored
    float nearest 0.95 (just below it) is ``light``.
    """
    r = _c(filled).cast("double")
    return (F.when(_c(closed), "road_closed")
            .when(r >= free_flow_min, "free_flow")
            .when(r >= light_min, "light")
            .when(r >= moderate_min, "moderate")
            .otherwise("heavy"))


def confidence_band(confidence: Column | str = "confidence",
                    high_min: float = catalog.HIGH_CONFIDENCE_MIN,
                    medium_min: float = catalog.MEDIUM_CONFIDENCE_MIN) -> Column:
    c = _c(confidence).cast("double")
    return F.when(c >= high_min, "high").when(c >= medium_min, "medium").otherwise("low")
