"""Laws the results must obey, and checks of the approximate and versioned jobs."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from roadlake.jobs import analytics, flow, streams, warehouse


def _base(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sample_counts_sum_to_the_readings(spark, folder):
    base = _base(folder)
    r = flow.flow_window_rollup(spark, base)
    total = spark.read.parquet(os.path.join(base, "flow_readings.parquet")).count()
    assert r.agg(F.sum("sample_count")).first()[0] == total
    bad = r.filter((F.col("min_speed_kmh") > F.col("avg_speed_kmh") + 1e-9)
                   | (F.col("avg_speed_kmh") > F.col("max_speed_kmh") + 1e-9)
                   | (F.col("min_congestion_ratio") > F.col("avg_congestion_ratio") + 1e-6)
                   | (F.col("avg_congestion_ratio") > F.col("max_congestion_ratio") + 1e-6))
    assert bad.count() == 0


def test_sliding_windows_count_each_reading_four_times(spark, small):
    total = spark.read.parquet(os.path.join(small, "flow_readings.parquet")).count()
    assert flow.sliding_rollup(spark, small).agg(F.sum("sample_count")).first()[0] == 4 * total


def test_repartitioning_changes_nothing(spark, small):
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    a = {tuple(r) for r in flow.window_measures(spark, small).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    b = {tuple(r) for r in flow.window_measures(spark, small).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert a == b


@pytest.mark.parametrize("name", ["date_key_lookup", "time_key_lookup", "category_key_lookup"])
def test_lookups_keep_the_row_count(spark, odd, name):
    n = spark.read.parquet(os.path.join(odd, "incident_reports.parquet")).count()
    assert getattr(warehouse, name)(spark, odd).count() == n


def _scd2_python(base):
    """Type-2 versions computed row by row in Python, from the same tables."""
    con = duckdb.connect()
    sites = con.execute(f"SELECT * FROM '{base}/sites.parquet' WHERE kind = 'point' ORDER BY site_id").fetchall()
    cols = [d[0] for d in con.description]
    changes = con.execute(f"SELECT site_name, epoch_ms(changed_at) AS t, change_id, road_type, frc, area_zone, "
                          f"lat, lon, CAST(timezone('UTC', changed_at) AS DATE) AS d "
                          f"FROM '{base}/site_changes.parquet' ORDER BY t, change_id").fetchall()
    rows, current = [], {}
    for sk, s in enumerate(sites, start=1):
        s = dict(zip(cols, s))
        v = {"location_sk": sk, "location_key": s["site_name"], "version_number": 1,
             "attrs": (s["road_type"], s["frc"], s["area_zone"], s["lat"], s["lon"]), "valid_to": None}
        rows.append(v)
        current[s["site_name"]] = v
    next_sk = len(sites) + 1
    for name, _t, _cid, road_type, frc, zone, lat, lon, day in changes:
        cur = current.get(name)
        attrs = (road_type, frc, zone, lat, lon)
        if cur is None or cur["attrs"] == attrs:
            continue
        cur["valid_to"] = day
        v = {"location_sk": next_sk, "location_key": name, "version_number": cur["version_number"] + 1,
             "attrs": attrs, "valid_to": None, "valid_from": day}
        next_sk += 1
        rows.append(v)
        current[name] = v
    return {(r["location_sk"], r["location_key"], r["version_number"], r["attrs"], r["valid_to"]) for r in rows}


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_scd2_matches_a_row_by_row_version(spark, folder):
    base = _base(folder)
    got = warehouse.location_scd2(spark, base).collect()
    gset = {(r.location_sk, r.location_key, r.version_number, (r.road_type, r.frc, r.area_zone, r.lat, r.lon),
             r.valid_to) for r in got}
    assert gset == _scd2_python(base)
    current = [r.location_key for r in got if r.is_current]
    assert len(current) == len(set(current))


def test_asof_lookup_uses_the_version_of_the_window_date(spark, small):
    versions = warehouse.location_scd2(spark, small).collect()
    out = warehouse.location_asof_lookup(spark, small).collect()
    by_sk = {v.location_sk: v for v in versions}
    for r in out:
        if r.location_sk is None:
            continue
        v = by_sk[r.location_sk]
        d = r.window_start.date()
        assert v.location_key == r.location_name and v.valid_from <= d
        assert v.valid_to is None or d < v.valid_to


def test_percentiles_are_within_one_percent_of_rank(spark, small):
    con = duckdb.connect()
    exact = con.execute(f"""SELECT location_name, CAST(floor(ingested_at / 3600000) % 24 AS INTEGER) AS hour,
        list(current_speed_kmh ORDER BY current_speed_kmh) AS v FROM '{small}/flow_readings.parquet'
        GROUP BY ALL""").fetchall()
    ex = {(n, h): v for n, h, v in exact}
    for r in analytics.speed_percentiles_approx(spark, small).collect():
        v = ex[(r.location_name, r.hour)]
        n = len(v)
        assert r.readings == n
        for q, got in ((0.5, r.p50_speed), (0.9, r.p90_speed)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            slack = max(1, math.ceil(0.01 * n))
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_distinct_incidents_within_five_percent(spark, small):
    con = duckdb.connect()
    exact = dict(((c, d), n) for c, d, n in con.execute(f"""
        WITH r AS (SELECT r.*, coalesce(s.city, 'unknown') AS city FROM '{small}/incident_reports.parquet' r
                   LEFT JOIN (SELECT site_name, min(city) AS city FROM '{small}/sites.parquet' GROUP BY 1) s
                   ON r.bbox_name = s.site_name)
        SELECT city, CAST(to_timestamp(floor(ingested_at / 1000.0)) AT TIME ZONE 'UTC' AS DATE),
               count(DISTINCT (category, start_time, from_location, to_location, lat, lon))
        FROM r GROUP BY ALL""").fetchall())
    for r in analytics.distinct_incidents_approx(spark, small).collect():
        n = exact[(r.city, r.day)]
        assert abs(r.distinct_incidents - n) <= max(1, 0.05 * n)


def test_replayed_loads_add_nothing(spark, small):
    out = streams.incident_load_replay(spark, small)
    keys = out.select("kafka_partition", "msg_offset")
    assert keys.count() == keys.distinct().count()
    assert out.count() == spark.read.parquet(os.path.join(small, "topic_messages.parquet")).filter(
        "topic = 'roads.incidents.v1'").count() - _undecodable_incidents(spark, small)


def _undecodable_incidents(spark, base):
    from roadlake.jobs import ingest
    return ingest.dead_letters(spark, base).filter("topic = 'roads.incidents.v1'").count()


def test_insert_if_absent_keeps_one_row_per_key(spark, small):
    out = warehouse.insert_if_absent(spark, small)
    assert out.count() == out.select("location_name", "window_start_utc").distinct().count()
    assert out.count() == out.select("flow_sk").distinct().count()
    assert out.filter(F.col("inserted_at").isNull() | F.col("flow_sk").isNull()).count() == 0
    assert out.count() == flow.flow_window_rollup(spark, small).count()


def test_resumed_silver_equals_one_run(spark, small):
    a = {tuple(r) for r in streams.silver_flow_resumed(spark, small).collect()}
    b = {tuple(r) for r in streams.silver_flow_emitted(spark, small)
         .select("location_name", "window_start", "sample_count", "avg_speed_kmh").collect()}
    assert a == b


def test_backfill_equals_the_batch_rollup_of_the_range(spark, small):
    import datetime as dt
    out = {(r.location_name, r.window_start): r.sample_count for r in streams.silver_flow_backfill(spark, small)
           .collect()}
    roll = flow.flow_window_rollup(spark, small).filter(
        (F.col("window_start") >= F.lit(dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)))
        & (F.col("window_start") < F.lit(dt.datetime(2025, 2, 8, tzinfo=dt.timezone.utc))))
    assert out == {(r.location_name, r.window_start): r.sample_count for r in roll.collect()}


def test_duration_profile_matches_plain_episode_linking(spark, small):
    from roadlake.operators.enrich import city_lookup
    from roadlake.sources.tables import read_table

    rows = (city_lookup(analytics._episode_input(spark, small), "bbox_name", read_table(spark, small, "sites"))
            .select("category", "start_time", "from_location", "to_location", "lat", "lon",
                    F.unix_seconds("event_time").alias("t"), "city").collect())
    seed = {}
    for r in read_table(spark, small, "category_seed").collect():
        seed[r.category_raw] = min(seed.get(r.category_raw, r.category_group), r.category_group)
    by_identity = {}
    for r in rows:
        by_identity.setdefault(tuple(r[:6]), []).append((r.t, r.city))
    groups = {}
    for ident, sightings in by_identity.items():
        sightings.sort()
        episodes, cur = [], None
        for t, city in sightings:
            if cur is None or t - cur["last"] > 1800:
                cur = {"first": t, "last": t, "times": set(), "city": city, "n": 0}
                episodes.append(cur)
            cur["last"], cur["n"] = t, cur["n"] + 1
            cur["times"].add(t - t % 900)
            cur["city"] = min(cur["city"], city)
        for e in episodes:
            key = (seed.get(ident[0], "Unmapped"), e["city"])
            groups.setdefault(key, []).append(((e["last"] - e["first"]) / 60.0, len(e["times"]), e["n"]))
    got = analytics.incident_duration_profile(spark, small).collect()
    assert len(got) == len(groups) > 0
    for r in got:
        eps = groups[(r.category_group, r.city)]
        minutes = sorted(m for m, _, _ in eps)
        n = len(minutes)
        assert r.episodes == n
        assert r.single_poll_episodes == sum(1 for _, p, _ in eps if p == 1)
        assert r.reports == sum(k for _, _, k in eps)
        assert r.max_minutes == minutes[-1]
        assert math.isclose(r.avg_minutes, sum(minutes) / n, rel_tol=1e-9, abs_tol=1e-9)
        for q, value in ((0.5, r.p50_minutes), (0.9, r.p90_minutes)):
            ranks = [i + 1 for i, x in enumerate(minutes) if x == value]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= max(1, math.ceil(0.01 * n))
