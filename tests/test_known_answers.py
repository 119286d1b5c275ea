"""Reports, load rules and spatial joins on a few made-up rows whose answers are plain to see."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadlake.operators import analytics, incident_analytics, spatial
from roadlake.plans import rules

DAY = 20250106


def _rows(frame) -> list[tuple]:
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def _clock(value) -> str:
    return value.strftime("%H:%M")


def test_each_rule_finds_its_violation(spark):
    fine = dict(date_key=DAY, time_key=40, location_sk=1, frc_code="FRC1", min_speed_kmh=10, max_speed_kmh=20,
                sample_count=3)
    changes = [{}, {"date_key": None}, {"time_key": None}, {"time_key": 41, "frc_code": "FRC100"},
               {"time_key": 42, "max_speed_kmh": 40_000}, {"time_key": 43, "sample_count": 40_000},
               {"time_key": 44, "location_sk": 99}, {"time_key": 45, "date_key": 20990101},
               {"time_key": 46}, {"time_key": 46}]
    fact = spark.createDataFrame([tuple((fine | c).values()) for c in changes],
                                 "date_key int, time_key int, location_sk int, frc_code string, min_speed_kmh int, "
                                 "max_speed_kmh int, sample_count long")
    found = rules.flow_fact_violations(fact, spark.createDataFrame([(1,)], "location_sk int"),
                                       spark.createDataFrame([(DAY,)], "date_key int"))
    assert dict(_rows(found)) == {
        "date_key_not_null": 1, "time_key_not_null": 1, "frc_code_max_5": 1, "speed_smallint": 1,
        "sample_count_smallint": 1, "location_fk": 1, "date_fk": 1, "unique_date_time_location": 2}
    assert set(dict(_rows(rules.flow_fact_violations(fact.limit(0), spark.createDataFrame([(1,)], "location_sk int"),
                                                     spark.createDataFrame([(DAY,)], "date_key int")))).values()) == {0}


@pytest.fixture()
def flow_fact(spark):
    rows = [("ring", DAY, 28, "2025-01-06 07:00:00", 10.0, 0.2, "heavy", 1),
            ("ring", DAY, 29, "2025-01-06 07:15:00", 40.0, 0.8, "light", 3),
            ("ring", None, 30, "2027-01-06 07:30:00", 99.0, 1.0, "free_flow", 1),
            ("mall", DAY, 28, "2025-01-06 07:00:00", 50.0, 1.0, "free_flow", 2)]
    return spark.createDataFrame(
        rows, "location_name string, date_key int, time_key int, at string, avg_speed_kmh double, "
        "avg_congestion_ratio double, congestion_level string, sample_count long").withColumns(
        {"window_start_utc": F.col("at").cast("timestamp"), "location_sk": F.lit(1)})


def test_latest_conditions_skip_windows_outside_the_calendar(flow_fact):
    rows = analytics.latest_conditions(flow_fact).collect()
    assert sorted((r.location_name, _clock(r.window_start_utc), r.avg_speed_kmh) for r in rows) == [
        ("mall", "07:00", 50.0), ("ring", "07:15", 40.0)]


def test_profile_and_heatmap_weigh_by_samples(spark, flow_fact):
    slots = spark.createDataFrame([(k, k // 4, True, False, False) for k in range(28, 32)],
                                  "time_key int, hour int, is_peak_am boolean, is_peak_pm boolean, is_overnight boolean")
    days = spark.createDataFrame([(DAY, "weekday", 1)], "date_key int, day_type string, day_of_week int")
    assert _rows(analytics.congestion_profile(flow_fact, slots, days)) == [
        ("mall", "peak_am", "weekday", 1, 2, 50.0, 1.0, 0.0),
        ("ring", "peak_am", "weekday", 2, 4, 32.5, pytest.approx(0.65), 0.5)]
    cities = spark.createDataFrame([("ring", "Cairo")], "location_name string, city string")
    assert _rows(analytics.congestion_heatmap(flow_fact, cities, slots, days)) == [
        ("Cairo", 1, 7, 4, pytest.approx(0.65), 32.5), ("unknown", 1, 7, 2, 1.0, 50.0)]


def _ms(*at: int) -> int:
    return int(dt.datetime(*at, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_latest_slot_is_the_last_one_in_time_and_calendar(spark):
    times = [_ms(2025, 1, 6, 9, 59), _ms(2025, 1, 6, 10, 1), _ms(2025, 1, 6, 10, 14), _ms(2025, 1, 6, 10, 20), None]
    reports = spark.createDataFrame([(t,) for t in times], "ingested_at long")
    slot = lambda *at: [r[0] for r in _rows(analytics.latest_slot(reports, dt.datetime(*at, tzinfo=dt.timezone.utc)))]
    assert slot(2025, 1, 6, 10, 14) == times[1:3]
    assert slot(2025, 1, 6, 10, 13) == times[1:2]
    assert slot(2030, 1, 1) == times[3:4]
    assert slot(2024, 1, 1) == []


def test_active_incidents_and_breakdown(spark):
    rows = [(DAY, 40, "2025-01-06 10:01:00", 1, "Major", "A", "B", 60, 1.0, 500.0, 28.0, 32.0, True, False),
            (DAY, 40, "2025-01-06 10:02:00", 1, "Major", "C", "D", 120, 2.0, 700.0, 28.0, 32.0, False, True),
            (DAY, 39, "2025-01-06 09:50:00", 2, "Minor", "E", "F", None, None, None, 28.0, 32.0, True, False)]
    fact = spark.createDataFrame(
        rows, "date_key int, time_key int, at string, category_sk int, magnitude_label string, from_location string, "
        "to_location string, delay_seconds int, delay_minutes double, length_km double, lat double, lon double, "
        "is_active_at_ingestion boolean, is_road_closure boolean").withColumn(
        "window_start_utc", F.col("at").cast("timestamp"))
    active = lambda hour: [r.from_location for r in analytics.active_incidents(
        fact, dt.datetime(2025, 1, 6, hour, tzinfo=dt.timezone.utc)).collect()]
    assert active(11) == ["A"] and active(10) == ["E"] and active(9) == []
    assert _rows(analytics.incident_breakdown(fact)) == [
        (DAY, 1, "Major", 2, 180, 1.5, 1200.0, 1), (DAY, 2, "Minor", 1, None, None, None, 0)]


def test_boxes_of_all_sizes_hold_their_points(spark):
    points = spark.createDataFrame([("corner", 10.0, 20.0), ("middle", 10.5, 20.5), ("south", -33.9, 18.4),
                                    ("nowhere", None, 20.0)], "point_name string, lat double, lon double")
    boxes = spark.createDataFrame(
        [("spot", "a", 10.0, 10.0, 20.0, 20.0), ("town", "a", 10.0, 11.0, 20.0, 21.0),
         ("world", "b", -90.0, 90.0, -180.0, 180.0), ("upside_down", "b", 11.0, 10.0, 20.0, 21.0),
         ("open", "b", None, 11.0, 20.0, 21.0)],
        "box_name string, box_city string, min_lat double, max_lat double, min_lon double, max_lon double")
    assert [r[:2] for r in _rows(spatial.points_in_boxes(points, boxes))] == [
        ("corner", "spot"), ("corner", "town"), ("corner", "world"), ("middle", "town"), ("middle", "world"),
        ("south", "world")]
    assert _rows(spatial.points_in_boxes(points, boxes.limit(0))) == []


def test_nearest_location_within_reach(spark):
    # A hundredth of a degree of latitude is about 1.1 km.
    records = spark.createDataFrame([("here", 30.0, 31.0), ("near", 30.011, 31.0), ("far", 30.5, 31.0),
                                     ("no_lat", None, 31.0), ("no_lon", 30.0, None)], "name string, lat double, lon double")
    candidates = spark.createDataFrame([(2, 30.0, 31.0), (1, 30.0, 31.0), (3, 30.02, 31.0), (4, None, None)],
                                       "location_sk int, lat double, lon double")
    found = spatial.nearest_location(records, candidates).collect()
    assert {r.name: r.location_sk for r in found} == {"here": 1, "near": 3, "far": None, "no_lat": None, "no_lon": None}
    assert {r.name: r.distance_km for r in found}["near"] == pytest.approx(1.0, abs=0.01)


def test_copies_of_an_incident_become_one(spark):
    rows = [(DAY, 40, "10:01", "inner", "Jam", "s", "A", "B", 1.0, 2.0, 60, 100),
            (DAY, 40, "10:02", "outer", "Jam", "s", "A", "B", 1.0, 2.0, 90, None),
            (DAY, 40, "10:02", "outer", "Jam", "s", "A", None, 1.0, 2.0, 5, 10)]
    reports = spark.createDataFrame(
        rows, "date_key int, time_key int, event_time string, bbox_name string, category string, start_time string, "
        "from_location string, to_location string, lat double, lon double, delay_seconds int, length_meters int")
    found = incident_analytics.dedupe_incidents(reports).select(
        "to_location", "copies", "boxes", "delay_seconds", "length_meters", "first_seen")
    assert _rows(found) == [("B", 2, 2, 90, 100, "10:01"), (None, 1, 1, 5, 10, "10:02")]


def test_completeness_counts_exact_repeats(spark):
    rows = [("ring", "2025-01-06 10:01:00", 50), ("ring", "2025-01-06 10:01:00", 50), ("ring", "2025-01-06 10:16:00", 50)]
    readings = spark.createDataFrame(rows, "location_name string, at string, speed int").withColumn(
        "event_time", F.col("at").cast("timestamp"))
    found = analytics.flow_poll_completeness(readings, F.col("event_time")).drop("day")
    assert _rows(found) == [("ring", 3, 2, pytest.approx(2 / 96), 1)]
