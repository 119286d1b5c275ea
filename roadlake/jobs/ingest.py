"""Ingest jobs: landed responses to records, framed topics to decoded records."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake import catalog
from roadlake.jobs import sqltext as q
from roadlake.session import pin_utc, run_dir
from roadlake.sources import avro
from roadlake.sources import responses as rs
from roadlake.sources import topics as tp
from roadlake.sources.tables import read_table


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, base, name)


# ---- landed responses -------------------------------------------------------------------------

def drop_empty_responses(spark: SparkSession, base: str, which: str = "flow") -> DataFrame:
    """Responses that carry a document, as (ingested_at, name, body)."""
    if which == "flow":
        df = _table(spark, base, "flow_responses").withColumnRenamed("location_name", "name")
    else:
        df = _table(spark, base, "incident_responses").withColumnRenamed("bbox_name", "name")
    return rs.drop_empty_responses(df).select("ingested_at", "name", "body")


def normalize_flow(spark: SparkSession, base: str) -> DataFrame:
    """Landed flow responses flattened to 14-field records with vendor defaults."""
    return rs.normalize_flow(_table(spark, base, "flow_responses"))


def segment_midpoint(spark: SparkSession, base: str) -> DataFrame:
    """Representative vertex of every flow segment's coordinate list."""
    df = rs.normalize_flow(_table(spark, base, "flow_responses"), keep_document=True)
    return df.select("ingested_at", "location_name", F.col("n_vertices").cast("int"), "segment_lat",
                     "segment_lon")


def normalize_incidents(spark: SparkSession, base: str) -> DataFrame:
    """Landed incident responses exploded to one 18-field record per incident."""
    return rs.normalize_incidents(_table(spark, base, "incident_responses"))


def incident_point(spark: SparkSession, base: str) -> DataFrame:
    """Position of every listed incident from its GeoJSON geometry."""
    return normalize_incidents(spark, base).select("ingested_at", "bbox_name", "idx", "lat", "lon")


def incident_category(spark: SparkSession, base: str) -> DataFrame:
    """Category name of every listed incident from its vendor icon id."""
    return normalize_incidents(spark, base).select("ingested_at", "bbox_name", "idx",
                                                   "icon_category_id", "category")


def road_numbers_text(spark: SparkSession, base: str) -> DataFrame:
    """Road numbers of every listed incident joined into one text."""
    return normalize_incidents(spark, base).select("ingested_at", "bbox_name", "idx", "road_numbers")


def message_keys(spark: SparkSession, base: str) -> DataFrame:
    """Message key of every normalised flow record and incident element."""
    flows = rs.normalize_flow(_table(spark, base, "flow_responses")).select(
        F.lit("flow").alias("kind"), "ingested_at", F.col("location_name").alias("msg_key"))
    incs = rs.normalize_incidents(_table(spark, base, "incident_responses")).select(
        F.lit("incident").alias("kind"), "ingested_at", rs.incident_key().alias("msg_key"))
    return flows.unionByName(incs)


def publish_flow_records(spark: SparkSession, base: str) -> DataFrame:
    """Keyed flow records as published, accepted or rejected to dead letters."""
    return rs.publish_flow(_table(spark, base, "flow_responses")).select(
        "msg_key", "accepted", "ingested_at", "location_name", "current_speed_kmh", "congestion_ratio")


def publish_incident_records(spark: SparkSession, base: str) -> DataFrame:
    """Normalised incident records keyed by box and position, accepted or rejected."""
    return rs.publish_incidents(_table(spark, base, "incident_responses")).select(
        "msg_key", "accepted", "ingested_at", "bbox_name", "idx", "icon_category_id", "delay_seconds",
        "length_meters")


# ---- framed topics ----------------------------------------------------------------------------

def _messages(spark: SparkSession, base: str) -> DataFrame:
    return _table(spark, base, "topic_messages")


def unwrap_frames(spark: SparkSession, base: str) -> DataFrame:
    """Header check, schema id and payload of every framed message."""
    return tp.unwrap_frames(_messages(spark, base)).select(
        "topic", "kafka_partition", "msg_offset", "frame_ok", "schema_id", "payload")


UNWRAP_FRAMES_SQL = """SELECT topic, kafka_partition, msg_offset,
  coalesce(msg_value IS NOT NULL AND octet_length(msg_value) >= 5
           AND substr(hex(msg_value), 1, 2) = '00', false) AS frame_ok,
  CASE WHEN msg_value IS NOT NULL AND octet_length(msg_value) >= 5 AND substr(hex(msg_value), 1, 2) = '00'
       THEN CAST(('0x' || substr(hex(msg_value), 3, 8)) AS BIGINT) END AS schema_id,
  CASE WHEN msg_value IS NOT NULL AND octet_length(msg_value) >= 5 AND substr(hex(msg_value), 1, 2) = '00'
       THEN unhex(substr(hex(msg_value), 11)) END AS payload
FROM topic_messages"""


def decode_flow_records(spark: SparkSession, base: str) -> DataFrame:
    """Flow messages decoded to the 14 typed fields, rejects excluded."""
    return tp.decoded(tp.decode_flow(_messages(spark, base)), tp.FLOW_FIELDS)


def decode_incident_records(spark: SparkSession, base: str) -> DataFrame:
    """Incident messages decoded to the 18 typed fields, rejects excluded."""
    return tp.decoded(tp.decode_incidents(_messages(spark, base)), tp.INCIDENT_FIELDS)


def classified_messages(spark: SparkSession, base: str) -> DataFrame:
    """Messages of both topics with their failure class (null when decoded)."""
    msgs = _messages(spark, base)
    keep = ["topic", "kafka_partition", "msg_offset", "msg_key", "payload", "failure", "broker_ts"]
    return tp.decode_flow(msgs).select(*keep).unionByName(tp.decode_incidents(msgs).select(*keep))


def dead_letters(spark: SparkSession, base: str) -> DataFrame:
    """Every message of either topic that does not decode, with key, record and reason."""
    return tp.dead_letters(classified_messages(spark, base)).drop("broker_ts")


def dead_letter_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rejected messages per topic, UTC arrival day and failure class."""
    from roadlake.functions.timeparts import utc_date
    letters = tp.dead_letters(classified_messages(spark, base))
    return (letters.groupBy("topic", utc_date(F.col("broker_ts")).alias("day"), F.col("reason").alias("failure"))
            .agg(F.count(F.lit(1)).alias("messages")))


# ---- what the poller publishes ----------------------------------------------------------------

def _framed(records: DataFrame, fields, schema_id: int) -> DataFrame:
    return records.select(F.col("msg_key").cast("binary").alias("msg_key"),
                          tp.frame(records, fields, schema_id).alias("msg_value"), "ingested_at")


def framed_flow_messages(spark: SparkSession, base: str) -> DataFrame:
    """Accepted flow records as published: key = location name, value = framed JSON record."""
    pub = rs.publish_flow(_table(spark, base, "flow_responses")).filter(F.col("accepted"))
    return _framed(pub, tp.FLOW_FIELDS, catalog.FLOW_SCHEMA_ID)


def framed_incident_messages(spark: SparkSession, base: str) -> DataFrame:
    """Accepted incident records as published: key = box and list position, framed JSON value."""
    pub = rs.publish_incidents(_table(spark, base, "incident_responses")).filter(F.col("accepted"))
    return _framed(pub, tp.INCIDENT_FIELDS, catalog.INCIDENT_SCHEMA_ID)


def _rejected(records: DataFrame, fields) -> DataFrame:
    body = F.to_json(F.struct(*[F.col(n) for n, _, _ in fields]), {"ignoreNullFields": "false"})
    return records.filter(~F.col("accepted")).select(
        "msg_key", F.lit("null_required_field").alias("reason"), body.alias("record"),
        F.current_timestamp().alias("failed_at"))


def dead_letter_values(spark: SparkSession, base: str) -> DataFrame:
    """Dead-letter topic rows: every rejected published record and undecodable message.

    Key as the original key text, value = JSON {failed_at, reason, record}.
    """
    flows = _rejected(rs.publish_flow(_table(spark, base, "flow_responses")), tp.FLOW_FIELDS)
    incs = _rejected(rs.publish_incidents(_table(spark, base, "incident_responses")), tp.INCIDENT_FIELDS)
    letters = tp.dead_letters(classified_messages(spark, base)).select("msg_key", "reason", "record", "failed_at")
    return tp.dead_letter_value(flows.unionByName(incs).unionByName(letters))


def _published(records: DataFrame, fields, schema_id: int, topic: str) -> DataFrame:
    """Messages for the topics: accepted records framed in Avro, rejected ones as dead letters."""
    keyed = records.select("msg_key", "accepted", *[n for n, _, _ in fields])
    sent = avro.frame_avro(keyed.where("accepted"), fields, schema_id)
    letters = tp.dead_letter_value(_rejected(keyed, fields))
    return sent.select(F.lit(topic).alias("topic"), F.col("msg_key").cast("binary").alias("msg_key"), "msg_value").unionByName(
        letters.select(F.lit(catalog.DEAD_LETTER_TOPIC).alias("topic"), F.col("key").cast("binary").alias("msg_key"),
                       F.col("value").cast("binary").alias("msg_value")))


def publish_avro_topics(spark: SparkSession, base: str) -> DataFrame:
    """Send landed responses to their topics as Avro records, rejects to the dead-letter topic, and read the topics back."""
    target = os.path.join(run_dir(spark, "published"), "topics")
    for records, fields, schema_id, topic in [
            (rs.publish_flow(_table(spark, base, "flow_responses")), tp.FLOW_FIELDS, catalog.FLOW_SCHEMA_ID, catalog.FLOW_TOPIC),
            (rs.publish_incidents(_table(spark, base, "incident_responses")), tp.INCIDENT_FIELDS, catalog.INCIDENT_SCHEMA_ID,
             catalog.INCIDENT_TOPIC)]:
        tp.write_topic(_published(records, fields, schema_id, topic), target, fmt="parquet")
    rejected = F.col("topic") == catalog.DEAD_LETTER_TOPIC
    return spark.read.schema(tp.MESSAGE_SCHEMA).parquet(target).select(
        "topic", F.col("msg_key").cast("string").alias("msg_key"), F.when(~rejected, F.col("msg_value")).alias("avro_value"))


# ---- DuckDB statements of the same results ----------------------------------------------------

_SEG = "'$.flowSegmentData"
_VERTS = "'$.flowSegmentData.coordinates.coordinate'"

FLOW_DOCS_CTE = f"""docs AS (SELECT *, body AS doc FROM flow_responses WHERE {q.is_document('body')}),
nf AS (
  SELECT ingested_at, location_name, query_lat, query_lon,
    CASE WHEN {q.jtype('doc', _VERTS)} = 'ARRAY' THEN json_array_length(doc, {_VERTS}) ELSE 0 END AS n_vertices,
    {q.jdefault('doc', _SEG + ".frc'", 'string', "''")} AS frc,
    {q.jdefault('doc', _SEG + ".currentSpeed'", 'int', '0')} AS current_speed_kmh,
    {q.jdefault('doc', _SEG + ".freeFlowSpeed'", 'int', '0')} AS free_flow_speed_kmh,
    {q.jdefault('doc', _SEG + ".currentTravelTime'", 'int', '0')} AS current_travel_time,
    {q.jdefault('doc', _SEG + ".freeFlowTravelTime'", 'int', '0')} AS free_flow_travel_time,
    {q.jdefault('doc', _SEG + ".confidence'", 'float', 'CAST(0 AS FLOAT)')} AS confidence,
    coalesce({q.jvalue('doc', _SEG + ".roadClosure'", 'boolean')}, false) AS road_closed, doc
  FROM docs
),
nv AS (
  SELECT nf.*,
    CASE WHEN n_vertices > 0 THEN {q.jvalue('doc', "'$.flowSegmentData.coordinates.coordinate[' || (n_vertices // 2) || '].latitude'", 'double')} END AS segment_lat,
    CASE WHEN n_vertices > 0 THEN {q.jvalue('doc', "'$.flowSegmentData.coordinates.coordinate[' || (n_vertices // 2) || '].longitude'", 'double')} END AS segment_lon,
    {q.ratio3('current_speed_kmh', 'free_flow_speed_kmh')} AS congestion_ratio,
    ({' OR '.join(f"coalesce({q.jtype('doc', _SEG + '.' + k + chr(39))} = 'NULL', false)" for k in rs.REQUIRED_FLOW_KEYS)}) AS rejected
  FROM nf
)"""

DROP_EMPTY_RESPONSES_SQL = f"""SELECT ingested_at, location_name AS name, body FROM flow_responses
WHERE {q.is_document('body')}"""

NORMALIZE_FLOW_SQL = f"""WITH {FLOW_DOCS_CTE}
SELECT ingested_at, location_name, query_lat, query_lon, segment_lat, segment_lon, frc, current_speed_kmh,
  free_flow_speed_kmh, current_travel_time, free_flow_travel_time, confidence, road_closed, congestion_ratio
FROM nv"""

SEGMENT_MIDPOINT_SQL = f"""WITH {FLOW_DOCS_CTE}
SELECT ingested_at, location_name, CAST(n_vertices AS INTEGER) AS n_vertices, segment_lat, segment_lon FROM nv"""

PUBLISH_FLOW_RECORDS_SQL = f"""WITH {FLOW_DOCS_CTE}
SELECT location_name AS msg_key, NOT rejected AS accepted, ingested_at, location_name, current_speed_kmh,
  CASE WHEN NOT rejected THEN congestion_ratio END AS congestion_ratio
FROM nv"""


def _decode_cte(topic: str, schema_id: int, fields) -> str:
    fits = " AND ".join(q.jfits("doc", f"'$.{n}'", t, r) for n, t, r in fields)
    values = ", ".join(f"{q.jvalue('doc', chr(39) + '$.' + n + chr(39), t)} AS {n}" for n, t, _ in fields)
    return f"""m AS (SELECT *, coalesce(msg_value IS NOT NULL AND octet_length(msg_value) >= 5
                        AND substr(hex(msg_value), 1, 2) = '00', false) AS ok
       FROM topic_messages WHERE topic = '{topic}'),
p AS (SELECT *, CASE WHEN ok THEN CAST(('0x' || substr(hex(msg_value), 3, 8)) AS BIGINT) END AS sid,
        CASE WHEN ok THEN TRY(decode(unhex(substr(hex(msg_value), 11)))) END AS txt FROM m),
j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(CASE WHEN json_valid(txt) THEN txt END)
                       = 'OBJECT' THEN txt END AS doc FROM p),
c AS (SELECT *, CASE WHEN msg_value IS NULL THEN 'null_value' WHEN NOT ok THEN 'bad_frame'
                     WHEN sid <> {schema_id} THEN 'wrong_schema' WHEN doc IS NULL THEN 'bad_payload'
                     WHEN NOT ({fits}) THEN 'bad_field' END AS failure FROM j),
d AS (SELECT topic, kafka_partition, msg_offset, {values}, broker_ts FROM c WHERE failure IS NULL)"""


DECODE_FLOW_RECORDS_SQL = f"WITH {_decode_cte('roads.flow.v1', 1, tp.FLOW_FIELDS)} SELECT * FROM d"
DECODE_INCIDENT_RECORDS_SQL = f"WITH {_decode_cte('roads.incidents.v1', 2, tp.INCIDENT_FIELDS)} SELECT * FROM d"


def _failures(topic: str, schema_id: int, fields) -> str:
    cte = _decode_cte(topic, schema_id, fields).rsplit(",\nd AS", 1)[0]
    return f"WITH {cte} SELECT topic, broker_ts, failure FROM c WHERE failure IS NOT NULL"


DEAD_LETTER_SUMMARY_SQL = f"""SELECT topic, CAST(timezone('UTC', broker_ts) AS DATE) AS day, failure,
  count(*) AS messages FROM (
  ({_failures('roads.flow.v1', 1, tp.FLOW_FIELDS)})
  UNION ALL ({_failures('roads.incidents.v1', 2, tp.INCIDENT_FIELDS)})) GROUP BY ALL"""

_P = "'$.properties"
_CAT_CASE = ("CASE icon_category_id " + " ".join(f"WHEN {k} THEN '{v}'" for k, v in catalog.ICON_CATEGORIES.items())
             + " ELSE 'Unknown' END")

INCIDENT_DOCS_CTE = f"""idocs AS (
  SELECT ingested_at, bbox_name, body AS doc,
    CASE WHEN json_type(body, '$.incidents') = 'ARRAY' THEN json_array_length(body, '$.incidents') ELSE 0 END AS n
  FROM incident_responses WHERE {q.is_document('body')}),
items AS (SELECT ingested_at, bbox_name, CAST(i AS INTEGER) AS idx, json_extract(doc, '$.incidents[' || i || ']') AS item
          FROM (SELECT *, unnest(range(CAST(n AS BIGINT))) AS i FROM idocs)),
shaped AS (
  SELECT ingested_at, bbox_name, idx, item,
    json_extract_string(item, '$.geometry.type') AS gtype,
    CASE WHEN json_type(item, '$.geometry.coordinates') = 'ARRAY'
         THEN json_array_length(item, '$.geometry.coordinates') ELSE 0 END AS gn
  FROM items),
ni AS (
  SELECT idx, ingested_at, bbox_name,
    {q.jdefault('item', _P + ".iconCategory'", 'int', '0')} AS icon_category_id,
    {q.jdefault('item', _P + ".magnitudeOfDelay'", 'int', '0')} AS magnitude,
    {q.jvalue('item', _P + ".from'", 'string')} AS from_location,
    {q.jvalue('item', _P + ".to'", 'string')} AS to_location,
    coalesce(TRY_CAST(trunc({q.jvalue('item', _P + ".delay'", 'double')}) AS INTEGER), 0) AS delay_seconds,
    coalesce(TRY_CAST(trunc({q.jvalue('item', _P + ".length'", 'double')}) AS INTEGER), 0) AS length_meters,
    CASE WHEN json_type(item, {_P}.roadNumbers') = 'ARRAY'
         THEN nullif(array_to_string(json_extract_string(item, {_P}.roadNumbers[*]'), ', '), '') END AS road_numbers,
    {q.jvalue('item', _P + ".startTime'", 'string')} AS start_time,
    {q.jvalue('item', _P + ".endTime'", 'string')} AS end_time,
    {q.jvalue('item', _P + ".timeValidity'", 'string')} AS time_validity,
    {q.jvalue('item', _P + ".probabilityOfOccurrence'", 'string')} AS probability_of_occurrence,
    {q.jvalue('item', _P + ".numberOfReports'", 'int')} AS number_of_reports,
    {q.jvalue('item', _P + ".lastReportTime'", 'string')} AS last_report_time,
    CASE WHEN gtype = 'LineString' AND gn > 0
           THEN {q.jvalue('item', "'$.geometry.coordinates[' || (gn // 2) || '][1]'", 'double')}
         WHEN gtype = 'Point' AND gn >= 2 THEN {q.jvalue('item', "'$.geometry.coordinates[1]'", 'double')} END AS lat,
    CASE WHEN gtype = 'LineString' AND gn > 0
           THEN {q.jvalue('item', "'$.geometry.coordinates[' || (gn // 2) || '][0]'", 'double')}
         WHEN gtype = 'Point' AND gn >= 2 THEN {q.jvalue('item', "'$.geometry.coordinates[0]'", 'double')} END AS lon,
    NOT (coalesce({q.jtype('item', _P + ".iconCategory'")} = 'NULL', false)
         OR coalesce({q.jtype('item', _P + ".magnitudeOfDelay'")} = 'NULL', false)) AS accepted
  FROM shaped),
nic AS (SELECT *, {_CAT_CASE} AS category FROM ni)"""

NORMALIZE_INCIDENTS_SQL = f"""WITH {INCIDENT_DOCS_CTE}
SELECT idx, ingested_at, bbox_name, category, icon_category_id, magnitude, from_location, to_location,
  delay_seconds, length_meters, road_numbers, start_time, end_time, time_validity, probability_of_occurrence,
  number_of_reports, last_report_time, lat, lon FROM nic"""

INCIDENT_POINT_SQL = f"WITH {INCIDENT_DOCS_CTE} SELECT ingested_at, bbox_name, idx, lat, lon FROM nic"

INCIDENT_CATEGORY_SQL = (f"WITH {INCIDENT_DOCS_CTE} SELECT ingested_at, bbox_name, idx, icon_category_id, category "
                         "FROM nic")

ROAD_NUMBERS_TEXT_SQL = f"WITH {INCIDENT_DOCS_CTE} SELECT ingested_at, bbox_name, idx, road_numbers FROM nic"

PUBLISH_INCIDENT_RECORDS_SQL = f"""WITH {INCIDENT_DOCS_CTE}
SELECT bbox_name || '_' || CAST(idx AS VARCHAR) AS msg_key, accepted, ingested_at, bbox_name, idx,
  icon_category_id, delay_seconds, length_meters FROM nic"""

MESSAGE_KEYS_SQL = f"""WITH {FLOW_DOCS_CTE}, {INCIDENT_DOCS_CTE}
SELECT 'flow' AS kind, ingested_at, location_name AS msg_key FROM nv
UNION ALL SELECT 'incident', ingested_at, bbox_name || '_' || CAST(idx AS VARCHAR) FROM nic"""
