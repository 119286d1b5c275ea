"""Thresholds, rounding and parsing at their boundaries, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadlake.functions import flow as ff
from roadlake.functions import incidents as fi
from roadlake.functions.timeparts import time_key
from roadlake.operators import enrich, rollup
from roadlake.plans import dimensions as dims

UTC = dt.timezone.utc


def _ms(y, mo, d, h, mi, s=0, ms=0):
    return int(dt.datetime(y, mo, d, h, mi, s, ms * 1000, tzinfo=UTC).timestamp() * 1000)


def _ratio(spark, pairs):
    df = spark.createDataFrame(pairs, "current_speed_kmh int, free_flow_speed_kmh int")
    return [r[0] for r in df.select(ff.congestion_ratio()).collect()]


def test_ratio_rounds_like_decimal_text_of_the_double(spark):
    got = _ratio(spark, [(1, 16), (1, 80), (57, 60), (5, 0)])
    assert got[0] == pytest.approx(0.062, abs=1e-7)
    assert got[1] == pytest.approx(0.013, abs=1e-7)
    assert got[2] == pytest.approx(0.95, abs=1e-7)
    assert got[3] is None


def test_ratio_matches_python_round_for_all_small_speed_pairs(spark):
    import struct
    pairs = [(c, f) for f in range(1, 141) for c in range(0, 141, 7)]
    got = _ratio(spark, pairs)
    for (c, f), g in zip(pairs, got):
        expect = struct.unpack("f", struct.pack("f", round(c / f, 3)))[0]
        assert g == expect, (c, f)


def _levels(spark, rows):
    df = spark.createDataFrame(rows, "congestion_ratio float, road_closed boolean")
    return [r[0] for r in df.select(ff.congestion_level(ff.filled_ratio(), "road_closed")).collect()]


def test_congestion_levels_at_the_bounds(spark):
    rows = [(0.95, False), (0.951, False), (0.75, False), (0.5, False), (0.499, False), (None, False),
            (1.2, True), (None, True)]
    assert _levels(spark, rows) == ["light", "free_flow", "light", "moderate", "heavy", "free_flow",
                                    "road_closed", "road_closed"]


def test_confidence_bands(spark):
    df = spark.createDataFrame([(0.8,), (0.5,), (0.49,)], "confidence float")
    assert [r[0] for r in df.select(ff.confidence_band()).collect()] == ["high", "medium", "low"]


def _reading(**kw):
    # A made-up reading; tests override the fields they exercise.
    base = dict(ingested_at=_ms(2025, 1, 6, 10, 0), location_name="loc_a", query_lat=28.4, query_lon=32.1,
                segment_lat=None, segment_lon=None, frc="FRC1", current_speed_kmh=50, free_flow_speed_kmh=60,
                current_travel_time=120, free_flow_travel_time=100, confidence=0.9, road_closed=False,
                congestion_ratio=None, broker_ts=dt.datetime(2025, 1, 6, 10, 0, 1, tzinfo=UTC))
    base.update(kw)
    return base


READING_SCHEMA = ("ingested_at bigint, location_name string, query_lat double, query_lon double, "
                  "segment_lat double, segment_lon double, frc string, current_speed_kmh int, "
                  "free_flow_speed_kmh int, current_travel_time int, free_flow_travel_time int, "
                  "confidence float, road_closed boolean, congestion_ratio float, broker_ts timestamp")
SITES_SCHEMA = "site_id bigint, site_name string, kind string, city string"


def _readings(spark, rows):
    cols = [c.split()[0] for c in READING_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], READING_SCHEMA)


def _sites(spark):
    return spark.createDataFrame([(1, "loc_a", "point", "capital"), (2, "loc_b", "point", "harbor")], SITES_SCHEMA)


def test_free_flow_zero_and_overspeed(spark):
    rows = [_reading(free_flow_speed_kmh=0, current_speed_kmh=30, congestion_ratio=None),
            _reading(current_speed_kmh=66, free_flow_speed_kmh=60, congestion_ratio=1.1)]
    out = enrich.enrich_flow(_readings(spark, rows), _sites(spark)).orderBy("free_flow_speed_kmh").collect()
    zero, over = out
    assert zero.congestion_ratio == 1.0 and zero.congestion_severity_score == 0.0
    assert zero.speed_drop_pct is None and zero.congestion_level == "free_flow"
    assert over.speed_drop_pct == -10.0
    assert over.congestion_severity_score == pytest.approx(-10.0, abs=0.01)


def test_position_axes_resolve_separately_and_city_is_exact(spark):
    rows = [_reading(segment_lat=28.5, segment_lon=None, location_name="loc_a"),
            _reading(location_name="LOC_A"), _reading(location_name="loc_a ")]
    out = enrich.enrich_flow(_readings(spark, rows), _sites(spark)).collect()
    by_name = {r.location_name: r for r in out}
    assert (by_name["loc_a"].lat, by_name["loc_a"].lon) == (28.5, 32.1)
    assert by_name["LOC_A"].city == "unknown" and by_name["loc_a "].city == "unknown"
    assert by_name["loc_a"].city == "capital"


def test_window_boundaries_are_half_open(spark):
    rows = [_reading(ingested_at=_ms(2025, 1, 6, 10, 14, 59, 999)), _reading(ingested_at=_ms(2025, 1, 6, 10, 15))]
    out = rollup.flow_window_rollup(enrich.enrich_flow(_readings(spark, rows), _sites(spark))).collect()
    starts = sorted(r.window_start for r in out)
    assert [s.minute for s in starts] == [0, 15]
    assert all(r.sample_count == 1 for r in out)


def test_first_values_take_earliest_non_null_with_ties_to_smallest(spark):
    t0 = _ms(2025, 1, 6, 10, 1)
    rows = [_reading(ingested_at=t0, frc="FRC3", segment_lat=None),
            _reading(ingested_at=t0, frc="FRC1", segment_lat=None),
            _reading(ingested_at=t0 + 60_000, frc="FRC0", segment_lat=27.0, road_closed=True)]
    out = rollup.flow_window_rollup(enrich.enrich_flow(_readings(spark, rows), _sites(spark))).collect()
    (r,) = out
    assert r.frc_code == "FRC1" and r.road_closed_flag is False
    assert r.lat == 28.4  # the resolved position falls back to the query point, so it is never null
    assert r.sample_count == 3 and r.min_speed_kmh <= r.avg_speed_kmh <= r.max_speed_kmh


def test_event_time_floors_milliseconds(spark):
    df = spark.createDataFrame([(_ms(2025, 1, 6, 10, 14, 59, 999),)], "ingested_at bigint")
    (r,) = df.select(ff.event_time()).collect()
    assert r[0].second == 59 and r[0].microsecond == 0


def test_iso_parsing_and_active_flag(spark):
    rows = [("2025-01-06T10:00:00Z", "2025-01-06T11:00:00Z", "2025-01-06T10:00:00Z"),
            ("2025-01-06T10:00:00Z", "2025-01-06T11:00:00Z", "2025-01-06T11:00:00Z"),
            ("2025-01-06T12:00:00Z", None, "2025-01-06T11:00:00Z"),
            ("not-a-time", "2025-01-06T11:00:00Z", "2025-01-06T10:30:00Z"),
            ("2025-01-06T12:00:00+02:00", "", "2025-01-06T09:00:00Z"),
            ("2025-01-06T09:00:00.500Z", "2025-01-06T09:30:00Z", "2025-01-06T10:00:00Z")]
    df = spark.createDataFrame(rows, "start_time string, end_time string, at string")
    df = df.select(fi.parse_instant("start_time").alias("s"), fi.parse_instant("end_time").alias("e"),
                   F.to_timestamp("at").alias("t"))
    out = df.select("s", "e", fi.active_flag("t", "s", "e").alias("a"),
                    fi.incident_duration("s", "e").alias("d")).collect()
    assert [r.a for r in out] == [True, True, True, True, True, False]
    assert out[3].s is None and out[3].d is None
    assert out[4].s.hour == 10 and out[4].e is None
    assert out[0].d == 60.0 and out[5].d == 30.0


def test_incident_labels_and_flags(spark):
    df = spark.createDataFrame([(12, 0, "Road Closed"), (2, 4, " road closed"), (14, None, "Jam")],
                               "icon int, magnitude int, category string")
    out = df.select(fi.incident_category("icon").alias("c"), fi.magnitude_label("magnitude").alias("m"),
                    fi.road_closure_flag("category").alias("rc")).collect()
    assert [(r.c, r.m, r.rc) for r in out] == [("Unknown", "Unknown", True), ("Fog", "Undefined", False),
                                               ("Broken down vehicle", "Unknown", False)]


def test_time_key_floors_to_the_slot(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 6, 7, 44, 10, tzinfo=UTC),)], "t timestamp")
    assert df.select(time_key(F.col("t"))).first()[0] == 30


def test_calendar_attributes(spark):
    holidays = spark.createDataFrame([(dt.date(2025, 4, 26), "Feast", "x")],
                                     "holiday_date date, holiday_name string, holiday_name_ar string")
    cal = dims.dim_date(spark, holidays)
    rows = {r.full_date: r for r in cal.filter(F.col("full_date").isin(
        dt.date(2024, 1, 5), dt.date(2024, 12, 30), dt.date(2025, 4, 26))).collect()}
    assert cal.count() == 1096
    assert rows[dt.date(2024, 1, 5)].is_weekend and rows[dt.date(2024, 1, 5)].day_type == "Weekend"
    assert rows[dt.date(2024, 12, 30)].week_of_year == 1
    sat = rows[dt.date(2025, 4, 26)]
    assert sat.is_weekend and sat.day_type == "Holiday" and sat.holiday_name == "Feast"
    assert len(sat.month_name_en) == 9 and sat.month_name_en.startswith("April")


def test_time_dimension_flags_are_exclusive(spark):
    rows = dims.dim_time(spark).collect()
    assert len(rows) == 96
    for r in rows:
        kinds = [r.is_peak_am or r.is_peak_pm, r.is_off_peak, r.is_overnight]
        assert sum(kinds) == 1
    assert rows[30].period_label == "07:30"
