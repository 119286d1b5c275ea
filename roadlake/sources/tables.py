"""Batch readers for the landed tables of a warehouse folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "sites", "site_changes", "flow_readings", "incident_reports", "flow_responses",
    "incident_responses", "topic_messages", "avro_messages", "public_holidays", "category_seed",
)


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base, name))


def read_dimension(spark: SparkSession, path: str, fmt: str = "parquet",
                   options: dict | None = None) -> DataFrame:
    """Read a dimension afresh (called once per micro-batch by the gold loads).

    ``fmt`` may be ``parquet`` or ``jdbc``; for JDBC pass ``url``/``dbtable`` in options.
    """
    reader = spark.read.format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path) if fmt != "jdbc" else reader.load()
