"""Flow facts that break a warehouse rule wait in a quarantine table until they no longer do.

Every fact is in one of two versioned tables, the loaded or the held ones. A load
adds to the loaded table first and then clears the quarantine, so one that
breaks off in between is completed by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.operators.lookups import date_key_lookup
from roadlake.plans.rules import with_broken_rules
from roadlake.sources import versions

KEYS = ["location_name", "window_start_utc"]
_RIVALS = ["date_key", "time_key", "location_sk"]


def _settle(spark: SparkSession, loaded: str, held: str, rows: DataFrame, dims: dict, status: str) -> None:
    """Judge some facts together with those that share their date, time and location, and put each where it belongs."""
    before, waiting = versions.version(spark, loaded), versions.version(spark, held)
    rows = rows.withColumn("status", F.lit(status))
    there = [versions.read(spark, path, state).drop("broken_rules") for path, state in ((loaded, before), (held, waiting)) if state]
    judged = rows
    for table in there:
        rivals = table.join(rows.select(*_RIVALS).distinct(), _RIVALS, "left_semi").join(rows.select(*KEYS), KEYS, "left_anti")
        judged = judged.unionByName(rivals)
    judged = with_broken_rules(judged, dims["location"], dims["date"]).persist()
    try:
        bad = judged.where(F.size("broken_rules") > 0).withColumn("status", F.lit("held"))
        good, stale = judged.where(F.size("broken_rules") == 0), []
        if before:
            good = good.join(there[0].select(*KEYS), KEYS, "left_anti")
            stale = versions.folders_with(spark, loaded, before, bad, KEYS)
            kept = versions.read_folders(spark, loaded, before, stale).drop("_folder").join(bad.select(*KEYS), KEYS, "left_anti")
            good = good.unionByName(kept).select(*before.schema.names)
        versions.commit(spark, loaded, good.repartition("date_key"), ["date_key"], drop=stale, based_on=before)
        if waiting:
            others = versions.read(spark, held, waiting).join(judged.select(*KEYS), KEYS, "left_anti")
            bad = bad.unionByName(others).select(*waiting.schema.names)
        versions.commit(spark, held, bad, drop=waiting.folders if waiting else (), based_on=waiting)
    finally:
        judged.unpersist()


def offer_facts(spark: SparkSession, loaded: str, held: str, fact: DataFrame, dims: dict) -> None:
    """Load the facts that break no rule and hold back the others; facts offered before are left as they are."""
    for path in (loaded, held):
        if versions.version(spark, path):
            fact = fact.join(versions.read(spark, path).select(*KEYS), KEYS, "left_anti")
    _settle(spark, loaded, held, fact, dims, "loaded")


def release_facts(spark: SparkSession, loaded: str, held: str, dims: dict) -> None:
    """Look held facts up again, after the calendar has grown, and load those that no longer break a rule."""
    rows = versions.read(spark, held).drop("broken_rules", "status")
    columns = rows.columns
    rows = rows.join(versions.read(spark, loaded).select(*KEYS), KEYS, "left_anti")
    rows = date_key_lookup(rows.drop("date_key"), "window_start_utc", dims["date"]).select(*columns)
    _settle(spark, loaded, held, rows, dims, "released")
