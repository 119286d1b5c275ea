"""Entry point that loads the bronze, silver and optional gold layers from both topics.

Each topic is one stream. A batch is read and decoded once and fanned out:
bronze archives every decoded record, dead letters receive what does not
decode, silver merges readings into windows and enriches reports, and gold (when
a warehouse folder is given) loads the facts. Sites and dimensions are read
afresh per batch. The layers are versioned tables; read them with ``sources.versions.read``.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadlake import catalog
from roadlake.operators import enrich
from roadlake.sources import avro
from roadlake.sources import topics as tp
from roadlake.sources.offsets import offset_ranges
from roadlake.sources.tables import read_dimension
from roadlake.streaming import jobs, layers

log = logging.getLogger("roadlake.streaming")


@dataclass
class MedallionConfig:
    """Where the streams read and write.

    ``source`` is the Kafka bootstrap address (``fmt='kafka'``) or a landed
    message folder (``fmt='parquet'``); ``root`` holds the layers and their
    checkpoints; ``warehouse`` holds the dimension and fact tables written by the
    bootstrap, and gold runs, and loads those facts, only when it is set. A trigger takes in all
    messages that wait, unless ``max_per_trigger`` bounds them. ``encoding`` is
    that of the records, ``json`` or ``avro``; ``options`` go to the stream's reader. Checkpoints lie under
    ``root`` unless ``checkpoints`` names another folder.
    """

    source: str
    root: str
    sites: str
    warehouse: str | None = None
    fmt: str = "kafka"
    trigger: dict | None = None
    max_per_trigger: int | None = None
    encoding: str = "json"
    options: dict | None = None
    checkpoints: str | None = None


def dimension_reader(warehouse: str, sites_path: str):
    """Read the four dimensions (and the site catalogue) afresh; used once per gold batch."""

    def read(spark: SparkSession) -> dict:
        return {
            "date": read_dimension(spark, os.path.join(warehouse, "dim_date")),
            "time": read_dimension(spark, os.path.join(warehouse, "dim_time")),
            "location": read_dimension(spark, os.path.join(warehouse, "dim_location")),
            "category": read_dimension(spark, os.path.join(warehouse, "dim_incident_category")),
            "sites": read_dimension(spark, sites_path),
        }

    return read


def _classified(cfg: MedallionConfig, messages: DataFrame, topic: str) -> DataFrame:
    if topic == catalog.FLOW_TOPIC:
        return avro.decode_flow_avro(messages) if cfg.encoding == "avro" else tp.decode_flow(messages)
    return avro.decode_incidents_avro(messages) if cfg.encoding == "avro" else tp.decode_incidents(messages)


def batch_loader(cfg: MedallionConfig, topic: str) -> Callable[[DataFrame, int], None]:
    """Load one batch of a topic's messages into every layer; a batch loaded before changes nothing."""
    flow = topic == catalog.FLOW_TOPIC
    paths = jobs.layer_paths(cfg.root, cfg.warehouse)
    name = "flow" if flow else "incidents"

    def load(messages: DataFrame, batch_id: int) -> None:
        spark = messages.sparkSession
        classified = _classified(cfg, messages, topic).persist()
        try:
            batch = offset_ranges(classified)
            log.info("%s batch %s: messages %s", name, batch_id, batch)
            if not batch:
                return
            records = tp.decoded(classified, tp.FLOW_FIELDS if flow else tp.INCIDENT_FIELDS)
            sites = read_dimension(spark, cfg.sites)  # afresh per batch: a new site gets its city without a restart
            dims = dimension_reader(cfg.warehouse, cfg.sites)(spark) if cfg.warehouse else None
            layers.archive(spark, paths[f"bronze_{name}"], records, batch)
            layers.reject(spark, paths[f"dead_letters_{name}"], classified, batch)
            if flow:
                layers.merge_windows(spark, paths["silver_flow"], records, sites, batch)
                if dims:
                    layers.load_flow_facts(spark, paths["fact_traffic_flow"], paths["silver_flow"], dims)
            else:
                enriched = enrich.enrich_incidents(records, sites)
                layers.append_messages(spark, paths["silver_incidents"], enriched, batch, ("city",))
                if dims:
                    layers.load_incident_facts(spark, paths["fact_incidents"], enriched, dims, batch)
        finally:
            classified.unpersist()

    return load


def medallion_streams(spark: SparkSession, cfg: MedallionConfig,
                      topics: tuple[str, ...] = (catalog.FLOW_TOPIC, catalog.INCIDENT_TOPIC)) -> list[StreamingQuery]:
    """Start one stream per topic; gold is loaded only when a warehouse is configured."""
    started = []
    for topic in topics:
        messages = tp.read_topic(spark, cfg.source, topic, cfg.max_per_trigger, cfg.fmt, cfg.options, tolerate_loss=False)
        started.append(messages.writeStream.foreachBatch(batch_loader(cfg, topic)).queryName(topic)
                       .option("checkpointLocation", os.path.join(cfg.checkpoints or os.path.join(cfg.root, "_checkpoints"), topic))
                       .trigger(**(cfg.trigger or jobs.DEFAULT_TRIGGER)).start())
    return started


def run_until_stopped(spark: SparkSession, cfg: MedallionConfig) -> None:
    """Start the streams and block until any of them ends (then stop the rest)."""
    queries = medallion_streams(spark, cfg)
    try:
        spark.streams.awaitAnyTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
