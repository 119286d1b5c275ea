"""Fixed vocabularies and thresholds of the traffic domain.

These values define the published meaning of the records, so they are kept
as plain text in one place; every transform takes them as defaults that a
caller may override.
"""

from __future__ import annotations

import datetime as _dt

# Functional road class code -> label.
FRC_LABELS = {
    "FRC0": "Motorway / Freeway",
    "FRC1": "Major Road",
    "FRC2": "Secondary Road",
    "FRC3": "Connecting Road",
    "FRC4": "Minor Road",
    "FRC5": "Local Road",
    "FRC6": "Private / Unpaved Road",
}
FRC_UNKNOWN = "Unknown"

# Vendor magnitude of delay -> label (0 and anything else: Unknown).
MAGNITUDE_LABELS = {1: "Minor", 2: "Moderate", 3: "Major", 4: "Undefined"}
MAGNITUDE_UNKNOWN = "Unknown"

# Vendor incident icon id -> category name (anything else: Unknown).
ICON_CATEGORIES = {
    0: "Unknown",
    1: "Accident",
    2: "Fog",
    3: "Dangerous conditions",
    4: "Rain",
    5: "Ice",
    6: "Jam",
    7: "Lane closed",
    8: "Road closed",
    9: "Road works",
    10: "Wind",
    11: "Flooding",
    14: "Broken down vehicle",
}
ICON_UNKNOWN = "Unknown"

# Congestion level thresholds on the filled ratio, first match wins.
FREE_FLOW_MIN = 0.95
LIGHT_MIN = 0.75
MODERATE_MIN = 0.50

# Confidence band thresholds.
HIGH_CONFIDENCE_MIN = 0.8
MEDIUM_CONFIDENCE_MIN = 0.5

# Rollup window and lateness.
WINDOW = "15 minutes"
WINDOW_SECONDS = 900
WATERMARK = "2 minutes"
WATERMARK_SECONDS = 120

# Calendar defaults.
CALENDAR_FIRST = _dt.date(2024, 1, 1)
CALENDAR_LAST = _dt.date(2026, 12, 31)
LOCATION_VALID_FROM = _dt.date(2024, 1, 1)
# ISO weekday numbers (Monday 1) of the weekend: Friday and Saturday.
WEEKEND_DAYS = (5, 6)

# Peak periods by UTC hour.
PEAK_AM_HOURS = (7, 9)
PEAK_PM_HOURS = (16, 19)
OVERNIGHT_BEFORE_HOUR = 5

# Spatial reference of stored point geometries (WGS84).
SRID_WGS84 = 4326
EARTH_RADIUS_KM = 6371.0

# Message framing: magic byte, then a 4-byte big-endian schema id.
FRAME_MAGIC = 0
FRAME_HEADER_BYTES = 5
FLOW_SCHEMA_ID = 1
INCIDENT_SCHEMA_ID = 2
FLOW_TOPIC = "roads.flow.v1"
INCIDENT_TOPIC = "roads.incidents.v1"
DEAD_LETTER_TOPIC = "roads.dlq.v1"

# English and Arabic month and weekday names for the calendar dimension.
MONTH_NAMES_AR = ["يناير", "فبراير", "مارس", "أبريل", "مايو", "يونيو",
                  "يوليو", "أغسطس", "سبتمبر", "أكتوبر", "نوفمبر", "ديسمبر"]
# Monday first, matching ISO weekday numbers.
DAY_NAMES_AR = ["الاثنين", "الثلاثاء", "الأربعاء", "الخميس", "الجمعة", "السبت", "الأحد"]
