"""Streaming-layer jobs over a landed-table folder.

Jobs that only need each record once read the landed table as a file
stream and run it to the end (``availableNow``) with a checkpoint, then run
it again from that checkpoint to show that a restart adds nothing. Jobs whose
result depends on the 15-minute trigger and the watermark (silver and gold
flow) compute exactly what that stream emits with the batch replay of its
watermark rule (see ``roadlake.streaming.replay``).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake import catalog
from roadlake.jobs import sqltext as q
from roadlake.jobs.warehouse import DIM_LOCATION_CTE, INCIDENT_FACT_CTE, Dimensions
from roadlake.operators import enrich, facts, rollup
from roadlake.plans import bootstrap, rules
from roadlake.session import pin_utc, run_dir
from roadlake.functions.timeparts import utc_date
from roadlake.sources import topics as tp
from roadlake.sources import versions
from roadlake.sources.tables import read_table
from roadlake.streaming import jobs, layers, replay

AVAILABLE_NOW = {"availableNow": True}
TRIGGER_BYTES = 256 << 20
RESUME_SPLIT = dt.datetime(2025, 2, 15, tzinfo=dt.timezone.utc)
BACKFILL_FIRST = dt.date(2025, 2, 1)
BACKFILL_LAST = dt.date(2025, 2, 7)


def file_pattern(base: str, name: str) -> str:
    """A pattern that only the one file of a landed table matches, as file streams watch folders or patterns."""
    return os.path.join(base, f"{name[:-1]}[{name[-1]}].parquet")


def table_stream(spark: SparkSession, base: str, name: str, max_bytes: int = TRIGGER_BYTES) -> DataFrame:
    """A landed table read as a file stream; a trigger takes in waiting files up to ``max_bytes``, however many they are."""
    schema = read_table(spark, base, name).schema
    return (spark.readStream.schema(schema).option("basePath", base)
            .option("maxBytesPerTrigger", max_bytes).parquet(file_pattern(base, name)))


def _run_twice(start) -> None:
    """Run a stream to the end, then again from the same checkpoint (a restart)."""
    for _ in range(2):
        jobs.await_all([start()])


# ---- silver and gold flow: exact watermark replay ---------------------------------------------

def _enriched(spark: SparkSession, base: str, readings: DataFrame | None = None) -> DataFrame:
    pin_utc(spark)
    readings = readings if readings is not None else read_table(spark, base, "flow_readings")
    return enrich.enrich_flow(readings, read_table(spark, base, "sites"))


def emitted_silver_windows(spark: SparkSession, base: str) -> DataFrame:
    """Windows the 15-minute-trigger stream with a 2-minute watermark has emitted after its last micro-batch."""
    enriched = _enriched(spark, base)
    kept = replay.admitted(enriched)
    return replay.covered_windows(rollup.flow_window_rollup(kept), replay.last_batch_watermark(enriched))


def _write_silver(windows: DataFrame, path: str) -> None:
    """Dynamic overwrite of the (city, window_date) partitions present in ``windows``.

    Range-partitioning on the partition columns (then location and window)
    gives each task a contiguous key range: few files per partition, and a
    hot city-day is still split across tasks.
    """
    dated = windows.withColumn("window_date", utc_date(F.col("window_start")))
    (dated.repartitionByRange("city", "window_date", "location_name", "window_start")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("city", "window_date").parquet(path))


def silver_flow_emitted(spark: SparkSession, base: str) -> DataFrame:
    """Silver flow windows the stream emits, computed in batch, written partitioned by city and read back."""
    path = os.path.join(run_dir(spark, "silver_flow"), "silver_flow")
    _write_silver(emitted_silver_windows(spark, base), path)
    return spark.read.parquet(path).select("location_name", "city", "window_start", "window_end", "avg_speed_kmh",
                                           "sample_count")


def stream_late_data(spark: SparkSession, base: str) -> DataFrame:
    """Per emitted window: readings the stream counted, readings that exist, and the difference.

    Covers the windows closed by the watermark in force in the last micro-batch,
    which every run of the stream has emitted whatever happens after it.
    """
    enriched = _enriched(spark, base)
    emitted = emitted_silver_windows(spark, base).select("location_name", "window_start", F.col("sample_count").alias("emitted_count"))
    totals = (enriched.groupBy("location_name", F.window("event_time", catalog.WINDOW).start.alias("window_start"))
              .agg(F.count(F.lit(1)).alias("total_count")))
    out = emitted.join(totals, ["location_name", "window_start"], "left")
    return out.select("location_name", "window_start", "emitted_count", "total_count",
                      (F.col("total_count") - F.col("emitted_count")).alias("dropped_count"))


def silver_flow_resumed(spark: SparkSession, base: str) -> DataFrame:
    """Silver flow replayed in batch over two runs split at 2025-02-15 (arrival), resumed from a checkpoint.

    The first run writes what the stream carries across a restart: the rows
    of windows it admitted and the greatest event time of each arrival interval. The second run
    starts from that checkpoint; the silver rows written over both runs equal
    one uninterrupted run.
    """
    root = run_dir(spark, "stream_resume")
    readings = read_table(spark, base, "flow_readings")
    cut = F.lit(RESUME_SPLIT)
    first = _enriched(spark, base, readings.filter(F.col("broker_ts") < cut))
    second = _enriched(spark, base, readings.filter(F.col("broker_ts") >= cut))

    state = os.path.join(root, "checkpoint")
    replay.admitted(first).write.parquet(os.path.join(state, "admitted"))
    replay.interval_maxima(first).write.parquet(os.path.join(state, "maxima"))

    kept2 = replay.admitted(second, earlier=spark.read.parquet(os.path.join(state, "maxima")))
    last = replay.last_batch_watermark(first.unionByName(second))
    kept = spark.read.parquet(os.path.join(state, "admitted")).unionByName(kept2)
    path = os.path.join(root, "silver_flow")
    _write_silver(replay.covered_windows(rollup.flow_window_rollup(kept), last), path)
    return spark.read.parquet(path).select("location_name", "window_start", "sample_count", "avg_speed_kmh")


def silver_flow_backfill(spark: SparkSession, base: str, first: dt.date = BACKFILL_FIRST,
                         last: dt.date = BACKFILL_LAST) -> DataFrame:
    """Rebuild silver windows for a UTC date range in batch, replacing only that range."""
    path = os.path.join(run_dir(spark, "silver_backfill"), "silver_flow")
    _write_silver(emitted_silver_windows(spark, base), path)
    readings, sites = read_table(spark, base, "flow_readings"), read_table(spark, base, "sites")
    for _ in range(2):  # a second run replaces the same windows with the same rows
        layers.rebuild_windows(spark, path, readings, sites, first, last)
    rows = versions.read(spark, path).filter(F.col("window_date").between(F.lit(first), F.lit(last)))
    return rows.select("location_name", "city", "window_start", "sample_count", "avg_speed_kmh", "congestion_level")


def gold_flow_stream(spark: SparkSession, base: str) -> DataFrame:
    """Flow facts of the emitted windows, loaded if absent."""
    d = Dimensions(spark, base)
    windows = emitted_silver_windows(spark, base)
    fact = facts.fact_traffic_flow(windows, d.date, d.time, d.location)
    path = os.path.join(run_dir(spark, "gold_flow"), "fact_traffic_flow")
    keys = ["location_name", "window_start_utc"]
    rules.load_if_absent(spark, fact, path, keys, "flow_sk", within="date_key")
    return spark.read.parquet(path).select("location_name", "window_start_utc", "date_key", "time_key",
                                           "location_sk", "sample_count")


# ---- streams over landed tables ---------------------------------------------------------------

def warehouse_tables(spark: SparkSession, base: str, root: str) -> dict[str, str]:
    d = Dimensions(spark, base)
    shape_flow = facts.fact_traffic_flow(
        rollup.flow_window_rollup(enrich.enrich_flow(read_table(spark, base, "flow_readings").limit(0),
                                                     read_table(spark, base, "sites"))), d.date, d.time, d.location)
    shape_inc = facts.fact_incidents(
        enrich.enrich_incidents(read_table(spark, base, "incident_reports").limit(0), read_table(spark, base, "sites")),
        d.date, d.time, d.location, d.category)
    return bootstrap.bootstrap_warehouse(spark, os.path.join(root, "warehouse"),
                                         read_table(spark, base, "public_holidays"),
                                         read_table(spark, base, "sites"), read_table(spark, base, "category_seed"),
                                         shape_flow, shape_inc)


def warehouse_bootstrap(spark: SparkSession, base: str) -> DataFrame:
    """Create the warehouse once (dimensions seeded, facts empty); a second call changes nothing."""
    pin_utc(spark)
    root = run_dir(spark, "warehouse")
    warehouse_tables(spark, base, root)
    paths = warehouse_tables(spark, base, root)
    return bootstrap.table_counts(spark, paths)


def silver_incident_stream(spark: SparkSession, base: str) -> DataFrame:
    """Every incident report enriched and appended to silver partitioned by city, read back."""
    pin_utc(spark)
    root = run_dir(spark, "silver_incidents")
    sites = read_table(spark, base, "sites")
    path, ck = os.path.join(root, "silver_incidents"), os.path.join(root, "_checkpoint")
    _run_twice(lambda: jobs.silver_incidents(table_stream(spark, base, "incident_reports"), sites, path, ck,
                                             AVAILABLE_NOW))
    return spark.read.parquet(path).select("bbox_name", "event_time", "city", "category", "start_time_parsed",
                                           "end_time_parsed", "incident_duration_minutes", "is_active")


def gold_incident_stream(spark: SparkSession, base: str) -> DataFrame:
    """Incident facts loaded from the report stream, replay-safe, with dimensions read per batch."""
    from roadlake.streaming.medallion import dimension_reader
    pin_utc(spark)
    root = run_dir(spark, "gold_incidents")
    paths = warehouse_tables(spark, base, root)
    reader = dimension_reader(os.path.dirname(paths["dim_date"]), os.path.join(base, "sites.parquet"))
    path, ck = os.path.join(root, "fact_incidents"), os.path.join(root, "_checkpoint")
    _run_twice(lambda: jobs.gold_incidents(table_stream(spark, base, "incident_reports"), path, ck, reader,
                                           AVAILABLE_NOW, keep=("bbox_name",)))
    return spark.read.parquet(path).select(F.col("window_start_utc").alias("event_time"), "bbox_name", "date_key",
                                           "time_key", "location_sk", "category_sk", "delay_seconds")


def stream_tumbling_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Incremental 15-minute rollup of the reading stream (no watermark), latest values read back."""
    pin_utc(spark)
    root = run_dir(spark, "rolling_rollup")
    sites = read_table(spark, base, "sites")
    path, ck = os.path.join(root, "rollup"), os.path.join(root, "_checkpoint")
    _run_twice(lambda: jobs.rolling_rollup(table_stream(spark, base, "flow_readings"), sites, path, ck,
                                           AVAILABLE_NOW))
    return jobs.latest_rollup(spark, path).select("location_name", "city", "window_start", "window_end",
                                                  "avg_speed_kmh", "min_congestion_ratio", "sample_count")


def stream_incident_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """Reports with repeats of one slot and incident dropped, state kept only within the watermark."""
    pin_utc(spark)
    root = run_dir(spark, "incident_dedupe")
    path, ck = os.path.join(root, "deduped"), os.path.join(root, "_checkpoint")

    def start():
        deduped = jobs.dedupe_stream(table_stream(spark, base, "incident_reports"))
        return (deduped.writeStream.format("parquet").outputMode("append").option("path", path)
                .option("checkpointLocation", ck).trigger(availableNow=True).start())

    _run_twice(start)
    return spark.read.parquet(path)


def incident_load_replay(spark: SparkSession, base: str) -> DataFrame:
    """Load incident facts from the topic keyed by message identity; replaying the upper half adds nothing."""
    d = Dimensions(spark, base)
    msgs = read_table(spark, base, "topic_messages")
    path = os.path.join(run_dir(spark, "incident_replay"), "fact_incidents")
    keys = ["topic", "kafka_partition", "msg_offset"]

    def fact_rows(messages: DataFrame) -> DataFrame:
        records = tp.decoded(tp.decode_incidents(messages), tp.INCIDENT_FIELDS)
        enriched = enrich.enrich_incidents(records, read_table(spark, base, "sites"))
        return facts.fact_incidents(enriched, d.date, d.time, d.location, d.category, keep=tuple(keys))

    rules.load_if_absent(spark, fact_rows(msgs), path, keys, "incident_sk")
    incidents = msgs.filter(F.col("topic") == catalog.INCIDENT_TOPIC)
    medians = incidents.groupBy("kafka_partition").agg(F.percentile_approx("msg_offset", 0.5).alias("_median"))
    replayed = incidents.join(medians, "kafka_partition").filter(F.col("msg_offset") >= F.col("_median")).drop(
        "_median")
    rules.load_if_absent(spark, fact_rows(replayed), path, keys, "incident_sk")
    return spark.read.parquet(path).select("kafka_partition", "msg_offset", "date_key", "time_key", "category_sk",
                                           "delay_seconds", "is_active_at_ingestion")


# ---- DuckDB statements of the same results ----------------------------------------------------

REPLAY_CTE = f"""{q.ENRICHED_FLOW_CTE},
ivs AS (SELECT floor(epoch_us(broker_ts) / 900000000) AS iv, max(event_time) AS mx FROM enriched GROUP BY 1),
wm AS (SELECT iv, max(mx) OVER (ORDER BY iv RANGE BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
                  - INTERVAL 120 SECOND AS watermark FROM ivs),
admitted AS (SELECT e.* FROM enriched e JOIN wm ON floor(epoch_us(e.broker_ts) / 900000000) = wm.iv
             WHERE wm.watermark IS NULL OR {q.slot('e.event_time')} + INTERVAL 15 MINUTE > wm.watermark),
{q.rollup_over('admitted', 'arollup')},
emitted AS (SELECT * FROM arollup
            WHERE window_end <= (SELECT max(mx) FROM ivs WHERE iv < (SELECT max(iv) FROM ivs)) - INTERVAL 120 SECOND)"""

SILVER_FLOW_EMITTED_SQL = f"""WITH {REPLAY_CTE}
SELECT location_name, city, window_start, window_end, avg_speed_kmh, sample_count FROM emitted"""

SILVER_FLOW_RESUMED_SQL = f"""WITH {REPLAY_CTE}
SELECT location_name, window_start, sample_count, avg_speed_kmh FROM emitted"""

STREAM_LATE_DATA_SQL = f"""WITH {REPLAY_CTE},
totals AS (SELECT location_name, {q.slot('event_time')} AS window_start, count(*) AS total_count
           FROM enriched GROUP BY ALL)
SELECT e.location_name, e.window_start, e.sample_count AS emitted_count, t.total_count,
  t.total_count - e.sample_count AS dropped_count
FROM emitted e LEFT JOIN totals t ON e.location_name = t.location_name AND e.window_start = t.window_start"""

GOLD_FLOW_STREAM_SQL = f"""WITH {REPLAY_CTE}, {DIM_LOCATION_CTE}
SELECT e.location_name, e.window_start AS window_start_utc,
  CASE WHEN {q.utc_date('e.window_start')} BETWEEN DATE '2024-01-01' AND DATE '2026-12-31'
       THEN {q.date_key('e.window_start')} END AS date_key,
  {q.time_key('e.window_start')} AS time_key, dloc.location_sk, e.sample_count
FROM emitted e LEFT JOIN dloc ON e.location_name = dloc.location_key"""

SILVER_FLOW_BACKFILL_SQL = f"""WITH {q.ROLLUP_CTE}
SELECT location_name, city, window_start, sample_count, avg_speed_kmh, congestion_level FROM rollup
WHERE {q.utc_date('window_start')} BETWEEN DATE '2025-02-01' AND DATE '2025-02-07'"""

STREAM_TUMBLING_ROLLUP_SQL = f"""WITH {q.ROLLUP_CTE}
SELECT location_name, city, window_start, window_end, avg_speed_kmh, min_congestion_ratio, sample_count
FROM rollup"""

SILVER_INCIDENT_STREAM_SQL = f"""WITH {q.ENRICHED_INCIDENT_CTE}
SELECT bbox_name, event_time, city, category, start_time_parsed, end_time_parsed, incident_duration_minutes,
  is_active FROM ienriched"""

GOLD_INCIDENT_STREAM_SQL = f"""WITH {INCIDENT_FACT_CTE}
SELECT window_start_utc AS event_time, bbox_name, date_key, time_key, location_sk, category_sk, delay_seconds
FROM finc"""

WAREHOUSE_BOOTSTRAP_SQL = """SELECT 'dim_date' AS "table", CAST(1096 AS BIGINT) AS "rows"
UNION ALL SELECT 'dim_time', 96
UNION ALL SELECT 'dim_location', (SELECT count(*) FROM sites WHERE kind = 'point')
UNION ALL SELECT 'dim_incident_category', (SELECT count(*) FROM category_seed)
UNION ALL SELECT 'fact_traffic_flow', 0
UNION ALL SELECT 'fact_incidents', 0"""


def _replay_sql() -> str:
    from roadlake.jobs.ingest import _decode_cte
    from roadlake.jobs.warehouse import incident_fact_body
    return f"""WITH {q.CITIES_CTE}, {DIM_LOCATION_CTE},
{_decode_cte(catalog.INCIDENT_TOPIC, catalog.INCIDENT_SCHEMA_ID, tp.INCIDENT_FIELDS)},
{incident_fact_body('d', ('kafka_partition', 'msg_offset'))}
SELECT kafka_partition, msg_offset, date_key, time_key, category_sk, delay_seconds, is_active_at_ingestion FROM finc"""


INCIDENT_LOAD_REPLAY_SQL = _replay_sql()
