"""Structured Streaming jobs: watermark behaviour, restart, replay safety, stream/batch agreement."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from roadlake.operators import enrich, rollup
from roadlake.streaming import jobs, replay

from test_edge_cases import READING_SCHEMA, _ms, _reading, _readings, _sites

UTC = dt.timezone.utc
NOW = {"availableNow": True}


def _stage(spark, frames, folder):
    """Write each frame as its own file, oldest first, so one file is one micro-batch."""
    os.makedirs(folder, exist_ok=True)
    for i, df in enumerate(frames):
        tmp = folder + f"_tmp{i}"
        df.coalesce(1).write.parquet(tmp)
        (part,) = [p for p in os.listdir(tmp) if p.endswith(".parquet")]
        dst = os.path.join(folder, f"batch-{i:05d}.parquet")
        os.rename(os.path.join(tmp, part), dst)
        os.utime(dst, (1_000_000 + i, 1_000_000 + i))


def _stream(spark, folder):
    return spark.readStream.schema(READING_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def _late_batches():
    # Minutes past 10:00 of each reading, per micro-batch.
    return [[1, 5], [16], [2, 31], [33], [3]]


def _batch_frames(spark, batches, name="loc_a"):
    frames = []
    for b, minutes in enumerate(batches):
        arrival = dt.datetime(2025, 1, 6, 12, 0, tzinfo=UTC) + dt.timedelta(minutes=15 * b)
        rows = [_reading(ingested_at=_ms(2025, 1, 6, 10, m), location_name=name, broker_ts=arrival)
                for m in minutes]
        frames.append(_readings(spark, rows))
    return frames


def _silver_rows(spark, path):
    return sorted((r.window_start.strftime("%H:%M"), r.sample_count)
                  for r in spark.read.parquet(path).collect())


def test_late_rows_follow_the_watermark(spark, scratch):
    frames = _batch_frames(spark, _late_batches())
    src, out, ck = (os.path.join(scratch, x) for x in ("src", "silver", "ck"))
    _stage(spark, frames, src)
    jobs.await_all([jobs.silver_flow(_stream(spark, src), _sites(spark), out, ck, NOW)])
    assert _silver_rows(spark, out) == [("10:00", 3), ("10:15", 1)]


def test_replay_agrees_with_the_stream_on_late_rows(spark):
    frames = _batch_frames(spark, _late_batches())
    allrows = frames[0]
    for f in frames[1:]:
        allrows = allrows.unionByName(f)
    enriched = enrich.enrich_flow(allrows, _sites(spark))
    kept = replay.admitted(enriched)
    emitted = replay.emitted_windows(rollup.flow_window_rollup(kept), replay.max_event_time(enriched))
    got = sorted((r.window_start.strftime("%H:%M"), r.sample_count) for r in emitted.collect())
    assert got == [("10:00", 3), ("10:15", 1)]


def _slice(spark, base, first_interval, n_intervals):
    readings = spark.read.parquet(os.path.join(base, "flow_readings.parquet"))
    interval = F.floor(F.unix_seconds("broker_ts") / 900)
    keyed = readings.withColumn("_iv", interval)
    ivs = [r[0] for r in keyed.filter(F.col("_iv") >= first_interval).select("_iv").distinct()
           .orderBy("_iv").limit(n_intervals).collect()]
    return keyed, ivs


def test_stream_equals_replay_and_survives_a_restart(spark, small, scratch):
    keyed, ivs = _slice(spark, small, int(dt.datetime(2025, 1, 20, tzinfo=UTC).timestamp()) // 900, 24)
    # Made-up late rows: fetched hours before they arrive, so the watermark drops some of them.
    late_at = dt.datetime.fromtimestamp(ivs[12] * 900 + 60, UTC)
    lates = _readings(spark, [_reading(ingested_at=int((late_at.timestamp() - h * 3600) * 1000),
                                       location_name="capital_ring_hub", broker_ts=late_at) for h in (1, 2, 3)])
    frames = []
    for iv in ivs:
        f = keyed.filter(F.col("_iv") == iv).drop("_iv")
        if iv == ivs[12]:
            f = f.unionByName(lates)
        frames.append(f)
    src, out, ck = (os.path.join(scratch, x) for x in ("src", "silver", "ck"))
    sites = spark.read.parquet(os.path.join(small, "sites.parquet"))
    _stage(spark, frames[:10], src)
    jobs.await_all([jobs.silver_flow(_stream(spark, src), sites, out, ck, NOW)])
    _stage(spark, frames[10:], src + "_rest")
    for name in sorted(os.listdir(src + "_rest")):
        if name.endswith(".parquet"):
            os.rename(os.path.join(src + "_rest", name), os.path.join(src, "z-" + name))
    jobs.await_all([jobs.silver_flow(_stream(spark, src), sites, out, ck, NOW)])
    streamed = {(r.location_name, r.window_start): r.sample_count for r in spark.read.parquet(out).collect()}

    allrows = frames[0]
    for f in frames[1:]:
        allrows = allrows.unionByName(f)
    enriched = enrich.enrich_flow(allrows, sites)
    kept = replay.admitted(enriched)
    emitted = replay.emitted_windows(rollup.flow_window_rollup(kept), replay.max_event_time(enriched))
    replayed = {(r.location_name, r.window_start): r.sample_count for r in emitted.collect()}
    assert len(streamed) == len(set(streamed)) and streamed
    # The replay emits through the final watermark; the stream at least through the one in force last.
    assert all(replayed.get(k) == v for k, v in streamed.items())
    assert kept.count() < enriched.count()  # some made-up late rows are dropped


def test_rolling_rollup_equals_batch_rollup(spark, small, scratch):
    readings = spark.read.parquet(os.path.join(small, "flow_readings.parquet"))
    sites = spark.read.parquet(os.path.join(small, "sites.parquet"))
    parts = readings.randomSplit([1.0, 1.0, 1.0], seed=7)
    src, out, ck = (os.path.join(scratch, x) for x in ("src", "rollup", "ck"))
    _stage(spark, parts, src)
    jobs.await_all([jobs.rolling_rollup(_stream(spark, src), sites, out, ck, NOW)])
    streamed = jobs.latest_rollup(spark, out)
    batch = rollup.flow_window_rollup(enrich.enrich_flow(readings, sites))
    key = ["location_name", "window_start"]
    s = {tuple(r[k] for k in key): (r.sample_count, r.min_speed_kmh, r.frc_code) for r in streamed.collect()}
    b = {tuple(r[k] for k in key): (r.sample_count, r.min_speed_kmh, r.frc_code) for r in batch.collect()}
    assert s == b


def test_gold_batch_replay_changes_nothing(spark, small, scratch):
    from roadlake.jobs.warehouse import Dimensions
    d = Dimensions(spark, small)
    dims = {"date": d.date, "time": d.time, "location": d.location}
    readings = spark.read.parquet(os.path.join(small, "flow_readings.parquet"))
    sites = spark.read.parquet(os.path.join(small, "sites.parquet"))
    windows = rollup.flow_window_rollup(enrich.enrich_flow(readings, sites))
    path = os.path.join(scratch, "fact")
    load = jobs.flow_fact_loader(path, lambda _s: dims)
    load(windows, 3)
    first = spark.read.parquet(path).count()
    load(windows, 3)  # the same batch again, as after a failure
    load(windows.limit(5), 0)  # a new checkpoint counts its batches from 0 again
    facts = spark.read.parquet(path)
    assert facts.count() == first == windows.count()
    assert facts.select("flow_sk").distinct().count() == first
    load(windows.limit(0), 4)  # empty batches write nothing
    assert spark.read.parquet(path).count() == first


def test_bronze_partitions_by_fetch_date(spark, scratch):
    rows = [_reading(ingested_at=2255), _reading(ingested_at=_ms(2025, 3, 1, 23, 59, 59, 999))]
    src, out, ck = (os.path.join(scratch, x) for x in ("src", "bronze", "ck"))
    _stage(spark, [_readings(spark, rows)], src)
    jobs.await_all([jobs.bronze_archive(_stream(spark, src), out, ck, NOW)])
    got = sorted((r.year, r.month, r.day) for r in spark.read.parquet(out).collect())
    assert got == [(1970, 1, 1), (2025, 3, 1)]


@pytest.mark.parametrize("name", ["silver_incident_stream", "stream_incident_dedupe"])
def test_restart_adds_nothing(spark, small, name):
    from roadlake.jobs import streams
    out = getattr(streams, name)(spark, small)
    reports = spark.read.parquet(os.path.join(small, "incident_reports.parquet")).count()
    n = out.count()
    assert (n == reports) if name == "silver_incident_stream" else (0 < n <= reports)


def test_gold_stream_loads_each_emitted_window_once(spark, small, scratch):
    from roadlake.jobs.warehouse import Dimensions
    d = Dimensions(spark, small)
    dims = {"date": d.date, "time": d.time, "location": d.location}
    frames = _batch_frames(spark, _late_batches(), name="capital_ring_hub")
    src, out, ck = (os.path.join(scratch, x) for x in ("src", "fact", "ck"))
    _stage(spark, frames, src)
    sites = spark.read.parquet(os.path.join(small, "sites.parquet"))
    jobs.await_all([jobs.gold_flow(_stream(spark, src), sites, out, ck, lambda _s: dims, NOW)])
    jobs.await_all([jobs.gold_flow(_stream(spark, src), sites, out, ck, lambda _s: dims, NOW)])  # restart
    rows = sorted((r.window_start_utc.strftime("%H:%M"), r.sample_count, r.location_sk is not None, r.time_key)
                  for r in spark.read.parquet(out).collect())
    assert rows == [("10:00", 3, True, 40), ("10:15", 1, True, 41)]


def test_stream_dedupe_drops_copies_within_the_watermark(spark, scratch):
    # Made-up reports: the same incident seen twice in one slot, from an inner and an outer box.
    schema = ("ingested_at bigint, bbox_name string, category string, start_time string, from_location string, "
              "to_location string, lat double, lon double")
    t = _ms(2025, 1, 6, 10, 1)
    rows = [(t, "inner_box", "Jam", "2025-01-06T09:00:00Z", "A", "B", 28.1, 32.1),
            (t + 500, "outer_box", "Jam", "2025-01-06T09:00:00Z", "A", "B", 28.1, 32.1),
            (t + 900_000, "outer_box", "Jam", "2025-01-06T09:00:00Z", "A", "B", 28.1, 32.1)]
    src, out, ck = (os.path.join(scratch, x) for x in ("src", "dedupe", "ck"))
    os.makedirs(src)
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(src + "/part")
    stream = spark.readStream.schema(schema).parquet(src + "/part")
    q = (jobs.dedupe_stream(stream).writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", ck).trigger(availableNow=True).start())
    jobs.await_all([q])
    assert spark.read.parquet(out).count() == 2


def test_reports_of_another_checkpoint_stay(spark, small, scratch):
    from roadlake.jobs.warehouse import Dimensions
    d = Dimensions(spark, small)
    dims = {"date": d.date, "time": d.time, "location": d.location, "category": d.category,
            "sites": spark.read.parquet(os.path.join(small, "sites.parquet"))}
    reports = spark.read.parquet(os.path.join(small, "incident_reports.parquet"))
    schema, out = reports.schema, os.path.join(scratch, "fact")
    for run, rows in enumerate((reports.limit(40), reports.limit(25))):
        src = os.path.join(scratch, f"src{run}")
        rows.coalesce(1).write.parquet(src)
        for _ in range(2):  # run, then restart
            stream = spark.readStream.schema(schema).parquet(src)
            jobs.await_all([jobs.gold_incidents(stream, out, os.path.join(scratch, f"ck{run}"), lambda _s: dims, NOW)])
    loaded = spark.read.parquet(out)
    assert loaded.count() == 65 == loaded.select("incident_sk").distinct().count()


def test_location_changes_sent_again_add_nothing(spark, small):
    from roadlake.plans import dimensions
    changes = spark.read.parquet(os.path.join(small, "site_changes.parquet"))
    once = dimensions.location_scd2(dimensions.dim_location(spark.read.parquet(os.path.join(small, "sites.parquet"))), changes)
    twice = dimensions.location_scd2(once, changes)
    assert sorted(map(str, twice.collect())) == sorted(map(str, once.collect()))


def test_waiting_files_share_a_batch(spark, scratch):
    from roadlake.jobs.streams import table_stream
    spark.range(60).repartition(3).write.parquet(os.path.join(scratch, "numbers.parquet"))
    seen = []
    query = (table_stream(spark, scratch, "numbers").writeStream.foreachBatch(lambda rows, _: seen.append(rows.count()))
             .option("checkpointLocation", os.path.join(scratch, "ck")).trigger(**NOW).start())
    jobs.await_all([query])
    assert seen == [60]


def test_catching_up_in_few_batches_drops_the_same_late_rows(spark, scratch):
    from roadlake.functions.flow import event_time
    *frames, last = _batch_frames(spark, _late_batches())
    first = frames[0]
    for f in frames[1:]:
        first = first.unionByName(f)
    arrivals = replay.interval_watermarks(first.unionByName(last).withColumn("event_time", event_time("ingested_at")))
    src, out, ck = (os.path.join(scratch, x) for x in ("src", "silver", "ck"))
    _stage(spark, [first, last], src)
    jobs.await_all([jobs.silver_flow(_stream(spark, src), _sites(spark), out, ck, NOW, arrivals=arrivals)])
    assert _silver_rows(spark, out) == [("10:00", 3), ("10:15", 1)]
