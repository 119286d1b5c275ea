"""Response normalisation and message decoding against plain-Python versions."""

from __future__ import annotations

import json
import math
import os
import struct
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from roadlake.jobs import ingest
from roadlake.sources import topics as tp

MISSING = object()


def _f32(x):
    return None if x is None else struct.unpack("f", struct.pack("f", x))[0]


def _doc(body):
    if body is None:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) and doc else None


def _num(v, kind):
    if v is None or isinstance(v, bool):
        return None
    if kind == "int":
        return int(v) if isinstance(v, int) else None
    return float(v) if isinstance(v, (int, float)) else None


def py_normalize_flow(row):
    doc = _doc(row["body"])
    if doc is None:
        return None
    seg = doc.get("flowSegmentData", {})
    seg = seg if isinstance(seg, dict) else {}

    def get(key, kind, default):
        if key not in seg:
            return default
        v = seg[key]
        if kind == "str":
            return v if isinstance(v, str) else None
        if kind == "bool":
            return v if isinstance(v, bool) else None
        return _num(v, kind)

    cur, free = get("currentSpeed", "int", 0), get("freeFlowSpeed", "int", 0)
    coords = (seg.get("coordinates") or {}) if isinstance(seg.get("coordinates"), dict) else {}
    verts = coords.get("coordinate") if isinstance(coords.get("coordinate"), list) else []
    mid = verts[len(verts) // 2] if verts else None
    ratio = None
    if cur is not None and free not in (None, 0):
        ratio = _f32(float(f"{cur / free:.3f}"))
    closed = get("roadClosure", "bool", False)
    return (row["ingested_at"], row["location_name"], get("frc", "str", ""), cur, free,
            get("currentTravelTime", "int", 0), get("freeFlowTravelTime", "int", 0),
            _f32(get("confidence", "float", 0.0)), bool(closed) if closed is not None else False,
            None if mid is None else _num(mid.get("latitude"), "float"),
            None if mid is None else _num(mid.get("longitude"), "float"), ratio)


def _rows(base, table):
    con = duckdb.connect()
    return con.execute(f"SELECT * FROM read_parquet('{os.path.join(base, table)}.parquet')").df().to_dict("records")


def _clean(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_normalize_flow_matches_python(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected = Counter()
    for row in _rows(base, "flow_responses"):
        row = {k: _clean(v) for k, v in row.items()}
        rec = py_normalize_flow(row)
        if rec is not None:
            expected[rec] += 1
    got = Counter()
    for r in ingest.normalize_flow(spark, base).collect():
        got[(r.ingested_at, r.location_name, r.frc, r.current_speed_kmh, r.free_flow_speed_kmh,
             r.current_travel_time, r.free_flow_travel_time, r.confidence, r.road_closed, r.segment_lat,
             r.segment_lon, r.congestion_ratio)] += 1
    assert got == expected


def py_incidents(row):
    doc = _doc(row["body"])
    if doc is None:
        return []
    items = doc.get("incidents")
    if not isinstance(items, list):
        return []
    out = []
    for idx, item in enumerate(items):
        item = item if isinstance(item, dict) else {}
        p = item.get("properties")
        p = p if isinstance(p, dict) else {}
        icon = _num(p["iconCategory"], "int") if "iconCategory" in p else 0
        geom = item.get("geometry") if isinstance(item.get("geometry"), dict) else {}
        coords = geom.get("coordinates") if isinstance(geom.get("coordinates"), list) else []
        lat = lon = None
        if geom.get("type") == "LineString" and coords:
            mid = coords[len(coords) // 2]
            if isinstance(mid, list) and len(mid) >= 2:
                lon, lat = _num(mid[0], "float"), _num(mid[1], "float")
        elif geom.get("type") == "Point" and len(coords) >= 2:
            lon, lat = _num(coords[0], "float"), _num(coords[1], "float")

        def trunc(key):
            v = _num(p.get(key), "float")
            return 0 if v is None else int(v)

        nums = p.get("roadNumbers")
        text = ", ".join(nums) if isinstance(nums, list) and all(isinstance(x, str) for x in nums) else None
        out.append((row["bbox_name"], idx, icon, trunc("delay"), trunc("length"), text or None, lat, lon,
                    p.get("startTime") if isinstance(p.get("startTime"), str) else None))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_normalize_incidents_matches_python(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected = Counter()
    for row in _rows(base, "incident_responses"):
        for rec in py_incidents({k: _clean(v) for k, v in row.items()}):
            expected[rec] += 1
    got = Counter()
    for r in ingest.normalize_incidents(spark, base).collect():
        got[(r.bbox_name, r.idx, r.icon_category_id, r.delay_seconds, r.length_meters, r.road_numbers, r.lat,
             r.lon, r.start_time)] += 1
    assert got == expected


FIELD_KIND = {"bigint": "int", "int": "int", "double": "float", "float": "float", "string": "str",
              "boolean": "bool"}


def py_failure(value, fields, schema_id):
    if value is None:
        return "null_value"
    if len(value) < 5 or value[0] != 0:
        return "bad_frame"
    if int.from_bytes(value[1:5], "big") != schema_id:
        return "wrong_schema"
    try:
        doc = json.loads(bytes(value[5:]).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "bad_payload"
    if not isinstance(doc, dict):
        return "bad_payload"
    for name, typ, required in fields:
        v = doc.get(name, MISSING)
        if v is MISSING or v is None:
            if required:
                return "bad_field"
            continue
        kind = FIELD_KIND[typ]
        ok = {"int": isinstance(v, int) and not isinstance(v, bool),
              "float": isinstance(v, (int, float)) and not isinstance(v, bool),
              "str": isinstance(v, str), "bool": isinstance(v, bool)}[kind]
        if ok and typ == "int":
            ok = -2**31 <= v < 2**31
        if not ok:
            return "bad_field"
    return None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_message_decodes_or_is_dead_lettered(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected = {}
    for row in _rows(base, "topic_messages"):
        fields, sid = ((tp.FLOW_FIELDS, 1) if row["topic"] == "roads.flow.v1" else (tp.INCIDENT_FIELDS, 2))
        value = row["msg_value"]
        expected[(row["topic"], row["kafka_partition"], row["msg_offset"])] = py_failure(
            None if value is None else bytes(value), fields, sid)
    decoded = {(r.topic, r.kafka_partition, r.msg_offset) for r in
               ingest.decode_flow_records(spark, base).select("topic", "kafka_partition", "msg_offset").collect()}
    decoded |= {(r.topic, r.kafka_partition, r.msg_offset) for r in
                ingest.decode_incident_records(spark, base).select("topic", "kafka_partition", "msg_offset")
                .collect()}
    letters = {(r.topic, r.kafka_partition, r.msg_offset): r.reason for r in ingest.dead_letters(spark, base)
               .collect()}
    assert not (decoded & set(letters))
    assert decoded | set(letters) == set(expected)
    assert {k for k, v in expected.items() if v is None} == decoded
    assert letters == {k: v for k, v in expected.items() if v is not None}


def test_frames_of_published_records_decode_back(spark):
    from pyspark.sql import functions as F
    rec = spark.createDataFrame([(1736000000123, "loc", 28.1, 32.2, None, None, "FRC1", 50, 60, 100, 90, 0.5,
                                  False, 0.833)], ", ".join(f"{n} {t}" for n, t, _ in tp.FLOW_FIELDS))
    msgs = rec.select(F.lit("roads.flow.v1").alias("topic"), F.lit(0).alias("kafka_partition"),
                      F.lit(7).cast("long").alias("msg_offset"), F.encode(F.col("location_name"), "UTF-8")
                      .alias("msg_key"), tp.frame(rec, tp.FLOW_FIELDS, 1).alias("msg_value"),
                      F.current_timestamp().alias("broker_ts"))
    back = tp.decoded(tp.decode_flow(msgs), tp.FLOW_FIELDS).first()
    assert back.ingested_at == 1736000000123 and back.segment_lat is None
    assert back.confidence == 0.5 and back.congestion_ratio == pytest.approx(0.833, abs=1e-6)


def test_incident_frames_decode_back(spark, small):
    msgs = ingest.framed_incident_messages(spark, small).select(
        F.lit("roads.incidents.v1").alias("topic"), F.lit(0).alias("kafka_partition"),
        F.monotonically_increasing_id().alias("msg_offset"), "msg_key", "msg_value",
        F.current_timestamp().alias("broker_ts"))
    n = msgs.count()
    assert tp.decoded(tp.decode_incidents(msgs), tp.INCIDENT_FIELDS).count() == n


def test_dead_letter_values_are_json_with_reason_and_record(spark, odd):
    rows = ingest.dead_letter_values(spark, odd).collect()
    assert rows
    for r in rows:
        doc = json.loads(r.value)
        assert set(doc) == {"failed_at", "reason", "record"} and doc["reason"]
