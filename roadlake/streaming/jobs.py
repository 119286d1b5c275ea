"""Structured Streaming jobs of the medallion layers.

Bronze archives decoded records unfiltered; silver enriches them (flow is
rolled up to 15-minute windows under a 2-minute watermark, append mode);
gold resolves surrogate keys in ``foreachBatch`` and loads the facts. Every
query has its own checkpoint, and every gold load can be repeated: facts with a
natural key are loaded if absent, whatever batch or checkpoint they come from.
Reports without an identity are written under their stream's id and batch, so
a batch that runs again replaces its own output and nothing else.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from roadlake import catalog
from roadlake.functions.timeparts import utc_date, utc_date_of_ms
from roadlake.operators import enrich, facts, rollup
from roadlake.plans.rules import load_if_absent, next_key, path_exists, with_keys
from roadlake.streaming import replay

log = logging.getLogger("roadlake.streaming")

DEFAULT_TRIGGER = {"processingTime": "15 minutes"}
BATCH_ROWS = "batch_rows"


def count_batches(df: DataFrame, name: str = BATCH_ROWS) -> DataFrame:
    """Attach an observed row count; each micro-batch reports it in its progress."""
    return df.observe(name, F.count(F.lit(1)).alias("rows"))


class BatchCountLogger(StreamingQueryListener):
    """Logs the observed row count of every processed micro-batch (the job log)."""

    def onQueryStarted(self, event):
        log.info("query %s started", event.name or event.id)

    def onQueryProgress(self, event):
        p = event.progress
        rows = p.observedMetrics.get(BATCH_ROWS)
        if rows is not None:
            log.info("query %s batch %s: %s rows", p.name or p.id, p.batchId, rows["rows"])

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        log.info("query %s terminated", event.id)


@cache
def log_batch_counts(spark: SparkSession) -> BatchCountLogger:
    """Log the counts of all streams of the session; a session gets one listener, however often this is called."""
    listener = BatchCountLogger()
    spark.streams.addListener(listener)
    return listener


def _trigger(writer, trigger: dict | None):
    t = trigger or DEFAULT_TRIGGER
    return writer.trigger(**t)


def with_archive_partitions(records: DataFrame) -> DataFrame:
    """year, month, day of ``ingested_at`` (UTC calendar of the epoch milliseconds)."""
    d = utc_date_of_ms(F.col("ingested_at"))
    return records.withColumns({"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)})


def bronze_archive(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                   name: str | None = None) -> StreamingQuery:
    """Append decoded records unfiltered as Parquet partitioned by year/month/day."""
    writer = (with_archive_partitions(records).writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint)
              .partitionBy("year", "month", "day"))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start()


def silver_flow_windows(readings: DataFrame, sites: DataFrame, watermark: str = catalog.WATERMARK,
                        window: str = catalog.WINDOW, arrivals: DataFrame | None = None) -> DataFrame:
    """Enriched readings rolled up per location window under the watermark (append semantics).

    A stream that catches up takes many arrival intervals into one batch. ``arrivals``, the
    ``replay.interval_watermarks`` of the readings, then drops the late ones that a batch for each interval would drop.
    """
    enriched = enrich.enrich_flow(readings, sites)
    if arrivals is not None:
        enriched = replay.in_time(enriched, arrivals)
    out = rollup.flow_window_rollup(enriched, window=window, watermark=watermark)
    return out.withColumn("window_date", utc_date(F.col("window_start")))


def silver_flow(readings: DataFrame, sites: DataFrame, path: str, checkpoint: str,
                trigger: dict | None = None, watermark: str = catalog.WATERMARK,
                arrivals: DataFrame | None = None) -> StreamingQuery:
    """Emit each closed window once, to Parquet partitioned by city (and window date)."""
    windows = silver_flow_windows(count_batches(readings), sites, watermark, arrivals=arrivals)
    writer = (windows.writeStream.format("parquet").outputMode("append").option("path", path)
              .option("checkpointLocation", checkpoint).partitionBy("city", "window_date"))
    return _trigger(writer, trigger).start()


def silver_incidents(reports: DataFrame, sites: DataFrame, path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Every enriched report, appended to Parquet partitioned by city; no state, no watermark."""
    enriched = enrich.enrich_incidents(reports, sites)
    writer = (enriched.writeStream.format("parquet").outputMode("append").option("path", path)
              .option("checkpointLocation", checkpoint).partitionBy("city"))
    return _trigger(writer, trigger).start()


DimensionReader = Callable[[SparkSession], dict]


def write_batch_partition(batch: DataFrame, path: str, batch_id: int, run_id: str | None = None) -> None:
    """Overwrite this batch's own partition: a replay of the batch replaces, never adds.

    ``run_id`` keeps apart the batches of streams with different checkpoints.
    """
    parts = {"run_id": F.lit(run_id)} if run_id else {}
    parts["batch_id"] = F.lit(batch_id).cast("long")
    (batch.withColumns(parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(path))


def stream_id(spark: SparkSession) -> str:
    """Id of the stream whose batch is being processed; it is kept in the checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"


def flow_fact_loader(fact_path: str, read_dimensions: DimensionReader) -> Callable[[DataFrame, int], None]:
    """foreachBatch callback loading emitted windows into the flow fact table."""

    def load(windows: DataFrame, batch_id: int) -> None:
        spark = windows.sparkSession
        windows = windows.persist()
        try:
            n = windows.count()
            log.info("flow gold batch %s: %s windows", batch_id, n)
            if n == 0:
                return
            dims = read_dimensions(spark)  # afresh per batch: new dimension rows apply without restart
            fact = facts.fact_traffic_flow(windows.drop("window_date"), dims["date"], dims["time"], dims["location"])
            load_if_absent(spark, fact, fact_path, ["location_name", "window_start_utc"], "flow_sk", within="date_key")
        finally:
            windows.unpersist()

    return load


def incident_fact_loader(fact_path: str, read_dimensions: DimensionReader,
                         keep: tuple[str, ...] = (), keys: tuple[str, ...] = ()) -> Callable[[DataFrame, int], None]:
    """foreachBatch callback loading enriched reports into the incident fact table.

    ``keys`` are the kept columns that identify a report, such as its topic,
    partition and offset.
    """
    from roadlake.functions.geo import point_geometry

    def load(reports: DataFrame, batch_id: int) -> None:
        spark = reports.sparkSession
        reports = reports.persist()
        try:
            n = reports.count()
            log.info("incident gold batch %s: %s reports", batch_id, n)
            if n == 0:
                return
            dims = read_dimensions(spark)
            enriched = enrich.enrich_incidents(reports, dims["sites"])
            fact = facts.fact_incidents(enriched, dims["date"], dims["time"], dims["location"], dims["category"],
                                        keep=keep)
            fact = fact.withColumn("geom", point_geometry("lat", "lon"))
            if keys:
                load_if_absent(spark, fact, fact_path, list(keys), "incident_sk", within="date_key")
                return
            loaded = spark.read.parquet(fact_path) if path_exists(spark, fact_path) else None
            fact = with_keys(fact, "incident_sk", next_key(loaded, "incident_sk"))
            write_batch_partition(fact.withColumn("inserted_at", F.current_timestamp()), fact_path, batch_id,
                                  stream_id(spark))
        finally:
            reports.unpersist()

    return load


def gold_flow(readings: DataFrame, sites: DataFrame, fact_path: str, checkpoint: str,
              read_dimensions: DimensionReader, trigger: dict | None = None, arrivals: DataFrame | None = None) -> StreamingQuery:
    windows = silver_flow_windows(readings, sites, arrivals=arrivals)
    writer = (windows.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(flow_fact_loader(fact_path, read_dimensions)))
    return _trigger(writer, trigger).start()


def gold_incidents(reports: DataFrame, fact_path: str, checkpoint: str, read_dimensions: DimensionReader,
                   trigger: dict | None = None, keep: tuple[str, ...] = (),
                   keys: tuple[str, ...] = ()) -> StreamingQuery:
    writer = (reports.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(incident_fact_loader(fact_path, read_dimensions, keep, keys)))
    return _trigger(writer, trigger).start()


def rolling_rollup(readings: DataFrame, sites: DataFrame, path: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Incremental 15-minute rollup without a watermark; each batch appends the windows it updated.

    The current value of a window is its row from the latest batch
    (``latest_rollup``), so the table can be read at any time.
    """
    windows = rollup.flow_window_rollup(enrich.enrich_flow(readings, sites))

    def append_updates(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, path, batch_id)

    writer = (windows.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(append_updates))
    return _trigger(writer, trigger).start()


def latest_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Latest version of every window written by ``rolling_rollup``."""
    rows = spark.read.parquet(path)
    keys = ["location_name", "city", "window_start"]
    latest = rows.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, [*keys, "batch_id"]).drop("batch_id")


def dedupe_stream(reports: DataFrame, within: str = "30 minutes") -> DataFrame:
    """Drop repeated reports of one slot and incident identity, keeping state only within the watermark."""
    from roadlake.functions.flow import event_time as event_time_expr
    from roadlake.functions.timeparts import slot_start
    from roadlake.operators.incident_analytics import IDENTITY

    keyed = (reports.withColumn("event_time", event_time_expr("ingested_at"))
             .withColumn("slot", slot_start(F.col("event_time"))))
    return keyed.withWatermark("event_time", within).dropDuplicatesWithinWatermark(["slot", *IDENTITY])


def await_all(queries: list[StreamingQuery], timeout_s: float | None = None) -> None:
    """Wait for every query (availableNow runs end by themselves); re-raise the first failure."""
    for q in queries:
        q.awaitTermination(timeout_s)
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def layer_paths(root: str, warehouse: str | None = None) -> dict[str, str]:
    """Folder of each layer; the fact tables lie in the warehouse, if there is one."""
    layers = {n: os.path.join(root, n) for n in
              ("bronze_flow", "bronze_incidents", "silver_flow", "silver_incidents", "dead_letters_flow", "dead_letters_incidents")}
    return layers | {n: os.path.join(warehouse or root, n) for n in ("fact_traffic_flow", "fact_incidents")}
