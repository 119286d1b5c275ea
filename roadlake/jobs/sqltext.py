"""Shared fragments of the DuckDB statements that restate job results."""

from __future__ import annotations


def sround(expr: str, places: int) -> str:
    """Half away from zero on the shortest decimal form of a double."""
    return (f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,20)), {places}) "
            f"AS DOUBLE)")


def event_time(ms: str = "ingested_at") -> str:
    return f"to_timestamp(floor({ms} / 1000.0))"


def slot(ts: str, seconds: int = 900) -> str:
    return f"to_timestamp(floor(epoch({ts}) / {seconds}) * {seconds})"


def utc_date(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


def utc_hour(ts: str) -> str:
    return f"CAST(floor(epoch({ts}) / 3600) % 24 AS INTEGER)"


def date_key(ts: str) -> str:
    d = utc_date(ts)
    return f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER)"


def time_key(ts: str) -> str:
    return f"CAST(floor((epoch({ts}) - floor(epoch({ts}) / 86400) * 86400) / 900) AS SMALLINT)"


FRC_LABEL_CASE = """CASE {col}
  WHEN 'FRC0' THEN 'Motorway / Freeway' WHEN 'FRC1' THEN 'Major Road'
  WHEN 'FRC2' THEN 'Secondary Road' WHEN 'FRC3' THEN 'Connecting Road'
  WHEN 'FRC4' THEN 'Minor Road' WHEN 'FRC5' THEN 'Local Road'
  WHEN 'FRC6' THEN 'Private / Unpaved Road' ELSE 'Unknown' END"""

MAGNITUDE_LABEL_CASE = """CASE {col} WHEN 1 THEN 'Minor' WHEN 2 THEN 'Moderate'
  WHEN 3 THEN 'Major' WHEN 4 THEN 'Undefined' ELSE 'Unknown' END"""

CITIES_CTE = "cities AS (SELECT site_name, min(city) AS city FROM sites GROUP BY site_name)"

ENRICHED_FLOW_CTE = f"""{CITIES_CTE},
fr AS (SELECT *, coalesce(congestion_ratio, CAST(1.0 AS FLOAT)) AS ratio FROM flow_readings),
enriched AS (
  SELECT fr.ingested_at, fr.location_name, {event_time('fr.ingested_at')} AS event_time,
    coalesce(cities.city, 'unknown') AS city,
    coalesce(fr.segment_lat, fr.query_lat) AS lat, coalesce(fr.segment_lon, fr.query_lon) AS lon,
    fr.frc, {FRC_LABEL_CASE.format(col='fr.frc')} AS frc_label,
    fr.current_speed_kmh, fr.free_flow_speed_kmh, fr.current_travel_time, fr.free_flow_travel_time,
    fr.ratio AS congestion_ratio,
    {sround('(1 - CAST(fr.ratio AS DOUBLE)) * 100', 2)} AS congestion_severity_score,
    CASE WHEN fr.free_flow_speed_kmh > 0 THEN {sround(
        'CAST(fr.free_flow_speed_kmh - fr.current_speed_kmh AS DOUBLE) / fr.free_flow_speed_kmh * 100', 2)} END
      AS speed_drop_pct,
    fr.current_travel_time - fr.free_flow_travel_time AS travel_time_delay_seconds,
    {sround('CAST(fr.current_travel_time - fr.free_flow_travel_time AS DOUBLE) / 60.0', 2)}
      AS travel_time_delay_minutes,
    CASE WHEN fr.road_closed THEN 'road_closed'
         WHEN CAST(fr.ratio AS DOUBLE) >= 0.95 THEN 'free_flow'
         WHEN CAST(fr.ratio AS DOUBLE) >= 0.75 THEN 'light'
         WHEN CAST(fr.ratio AS DOUBLE) >= 0.50 THEN 'moderate' ELSE 'heavy' END AS congestion_level,
    fr.confidence,
    CASE WHEN CAST(fr.confidence AS DOUBLE) >= 0.8 THEN 'high'
         WHEN CAST(fr.confidence AS DOUBLE) >= 0.5 THEN 'medium' ELSE 'low' END AS confidence_band,
    fr.road_closed, fr.broker_ts
  FROM fr LEFT JOIN cities ON fr.location_name = cities.site_name
)"""


def first_value(col: str) -> str:
    return f"(min(struct_pack(o := ingested_at, v := {col})) FILTER (WHERE {col} IS NOT NULL)).v"


def rollup_over(source: str, name: str) -> str:
    """CTE body rolling ``source`` (enriched readings) up per location window as ``name``."""
    return f"""{name} AS (
  SELECT location_name, city, {slot('event_time')} AS window_start,
    {slot('event_time')} + INTERVAL 15 MINUTE AS window_end,
    avg(current_speed_kmh) AS avg_speed_kmh, min(current_speed_kmh) AS min_speed_kmh,
    max(current_speed_kmh) AS max_speed_kmh, avg(free_flow_speed_kmh) AS avg_free_flow_kmh,
    avg(CAST(congestion_ratio AS DOUBLE)) AS avg_congestion_ratio,
    min(congestion_ratio) AS min_congestion_ratio, max(congestion_ratio) AS max_congestion_ratio,
    avg(current_travel_time) AS avg_travel_time_seconds,
    avg(free_flow_travel_time) AS avg_free_flow_travel_time_seconds,
    avg(travel_time_delay_seconds) AS avg_travel_time_delay_seconds,
    avg(travel_time_delay_minutes) AS avg_travel_time_delay_minutes,
    avg(speed_drop_pct) AS avg_speed_drop_pct,
    avg(congestion_severity_score) AS avg_congestion_severity_score,
    avg(CAST(confidence AS DOUBLE)) AS avg_confidence,
    {first_value('frc')} AS frc_code, {first_value('frc_label')} AS frc_label,
    {first_value('congestion_level')} AS congestion_level,
    {first_value('confidence_band')} AS confidence_band,
    {first_value('road_closed')} AS road_closed_flag,
    {first_value('lat')} AS lat, {first_value('lon')} AS lon,
    count(*) AS sample_count
  FROM {source} GROUP BY location_name, city, {slot('event_time')}
)"""


ROLLUP_CTE = f"""{ENRICHED_FLOW_CTE},
{rollup_over('enriched', 'rollup')}"""

ISO_INSTANT_RE = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})"


def parse_instant(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '{ISO_INSTANT_RE}') "
            f"THEN TRY_CAST({col} AS TIMESTAMPTZ) END")


def enriched_incident_body(source: str = "incident_reports", extra: tuple[str, ...] = ()) -> str:
    """CTE body ``ienriched``: every report of ``source`` enriched, plus the ``extra`` columns."""
    extra_cols = "".join(f", ir.{c}" for c in extra)
    return f"""ir AS (SELECT *, {event_time('ingested_at')} AS event_time,
         {parse_instant('start_time')} AS start_time_parsed,
         {parse_instant('end_time')} AS end_time_parsed
       FROM {source}),
ienriched AS (
  SELECT ir.ingested_at, ir.bbox_name, ir.event_time, coalesce(cities.city, 'unknown') AS city,
    ir.category, ir.icon_category_id, ir.magnitude, {MAGNITUDE_LABEL_CASE.format(col='ir.magnitude')} AS magnitude_label,
    ir.from_location, ir.to_location, ir.delay_seconds,
    {sround('CAST(ir.delay_seconds AS DOUBLE) / 60.0', 2)} AS delay_minutes,
    ir.length_meters, {sround('CAST(ir.length_meters AS DOUBLE) / 1000.0', 3)} AS length_km,
    ir.road_numbers, ir.start_time, ir.end_time, ir.start_time_parsed, ir.end_time_parsed,
    {sround('(floor(epoch(ir.end_time_parsed)) - floor(epoch(ir.start_time_parsed))) / 60.0', 2)}
      AS incident_duration_minutes,
    coalesce(lower(ir.category) = 'road closed', false) AS is_road_closure,
    (ir.lat IS NOT NULL AND ir.lon IS NOT NULL) AS has_known_location,
    CASE WHEN ir.start_time_parsed IS NULL OR ir.end_time_parsed IS NULL THEN true
         ELSE ir.start_time_parsed <= ir.event_time AND ir.event_time <= ir.end_time_parsed END AS is_active,
    ir.lat, ir.lon{extra_cols}
  FROM ir LEFT JOIN cities ON ir.bbox_name = cities.site_name
)"""


ENRICHED_INCIDENT_BODY = enriched_incident_body()

ENRICHED_INCIDENT_CTE = f"{CITIES_CTE},\n{ENRICHED_INCIDENT_BODY}"


# ---- JSON documents (DuckDB JSON functions; a missing key has no json_type, an explicit null 'NULL') --

_JSON_OK = {
    "int": "IN ('UBIGINT', 'BIGINT')", "bigint": "IN ('UBIGINT', 'BIGINT')",
    "float": "IN ('UBIGINT', 'BIGINT', 'DOUBLE')", "double": "IN ('UBIGINT', 'BIGINT', 'DOUBLE')",
    "string": "= 'VARCHAR'", "boolean": "= 'BOOLEAN'",
}
_JSON_CAST = {"int": "INTEGER", "bigint": "BIGINT", "float": "DOUBLE", "double": "DOUBLE", "string": "VARCHAR",
              "boolean": "BOOLEAN"}


def jtype(doc: str, path: str) -> str:
    return f"json_type({doc}, {path})"


def jvalue(doc: str, path: str, kind: str) -> str:
    """Typed value at ``path`` (a SQL string expression), null when absent, null or mistyped."""
    v = f"TRY_CAST(json_extract_string({doc}, {path}) AS {_JSON_CAST[kind]})"
    if kind == "float":
        v = f"CAST({v} AS FLOAT)"
    return f"CASE WHEN {jtype(doc, path)} {_JSON_OK[kind]} THEN {v} END"


def jdefault(doc: str, path: str, kind: str, default: str) -> str:
    """As ``jvalue``, but ``default`` when the key is absent."""
    return f"CASE WHEN {jtype(doc, path)} IS NULL THEN {default} ELSE {jvalue(doc, path, kind)} END"


def jfits(doc: str, path: str, kind: str, required: bool) -> str:
    t = jtype(doc, path)
    typed = f"({t} {_JSON_OK[kind]} AND {jvalue(doc, path, kind)} IS NOT NULL)"
    if required:
        return f"coalesce({typed}, false)"
    return f"coalesce({t} IS NULL OR {t} = 'NULL' OR {typed}, false)"


def is_document(text: str) -> str:
    return (f"coalesce(json_valid({text}) AND json_type(CASE WHEN json_valid({text}) THEN {text} END) = 'OBJECT' "
            f"AND json_array_length(json_keys(CASE WHEN json_valid({text}) THEN {text} END)) > 0, false)")


def ratio3(cur: str, free: str) -> str:
    return (f"CASE WHEN {cur} IS NOT NULL AND {free} IS NOT NULL AND {free} <> 0 THEN "
            f"CAST(CAST(printf('%.3f', CAST({cur} AS DOUBLE) / {free}) AS DOUBLE) AS FLOAT) END")
