"""Column expressions over incident reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlake import catalog

# ISO-8601 instant: date 'T' time to seconds, optional fraction, 'Z' or numeric offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_instant(text: Column | str) -> Column:
    """ISO-8601 text -> UTC timestamp; malformed or empty text -> null, never an error."""
    t = _c(text)
    shaped = F.when(t.rlike(ISO_INSTANT), t)
    return F.coalesce(
        F.try_to_timestamp(shaped, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX")),
        F.try_to_timestamp(shaped, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XX")),
    )


def incident_duration(start: Column | str = "start_time_parsed",
                      end: Column | str = "end_time_parsed") -> Column:
    """Minutes between whole-second start and end, 2 places; may be negative."""
    return F.round((F.unix_seconds(_c(end)) - F.unix_seconds(_c(start))) / 60.0, 2)


def delay_minutes(delay_seconds: Column | str = "delay_seconds") -> Column:
    return F.round(_c(delay_seconds) / 60.0, 2)


def length_km(length_meters: Column | str = "length_meters") -> Column:
    return F.round(_c(length_meters) / 1000.0, 3)


def magnitude_label(magnitude: Column | str = "magnitude", labels: dict | None = None) -> Column:
    labels = labels or catalog.MAGNITUDE_LABELS
    mapping = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, _c(magnitude)), F.lit(catalog.MAGNITUDE_UNKNOWN))


def road_closure_flag(category: Column | str = "category") -> Column:
    return F.coalesce(F.lower(_c(category)) == F.lit("road closed"), F.lit(False))


def known_location_flag(lat: Column | str = "lat", lon: Column | str = "lon") -> Column:
    return _c(lat).isNotNull() & _c(lon).isNotNull()


def active_flag(event_time: Column | str = "event_time",
                start: Column | str = "start_time_parsed",
                end: Column | str = "end_time_parsed") -> Column:
    """Active when either bound is unknown, else start <= t <= end (inclusive)."""
    t, s, e = _c(event_time), _c(start), _c(end)
    return F.when(s.isNull() | e.isNull(), F.lit(True)).otherwise((s <= t) & (t <= e))


def incident_category(icon: Column | str = "icon_category_id", names: dict | None = None) -> Column:
    names = names or catalog.ICON_CATEGORIES
    mapping = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, _c(icon)), F.lit(catalog.ICON_UNKNOWN))


def road_numbers_text(numbers: Column | str) -> Column:
    """Join the list with ', '; an empty, missing or null list gives null."""
    return F.nullif(F.array_join(_c(numbers), ", "), F.lit(""))
