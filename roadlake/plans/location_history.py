"""The location history kept right while site changes arrive late, out of order or again.

All changes are recorded. When some arrive, the versions of their locations are
made anew from the first one and every recorded change, so the order and grouping of
arrivals leave no trace: a late change splits the period it falls in. Loaded
facts then move to the version that is valid on their date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.operators.lookups import location_asof_lookup
from roadlake.plans.dimensions import DIM_LOCATION_COLUMNS, location_scd2
from roadlake.sources import versions


def record_changes(spark: SparkSession, path: str, changes: DataFrame) -> None:
    """Add changes to the record, each ``change_id`` once."""
    state = versions.version(spark, path)
    new = changes.dropDuplicates(["change_id"])
    if state:
        new = new.join(versions.read(spark, path, state).select("change_id"), "change_id", "left_anti").select(*state.schema.names)
    versions.commit(spark, path, new, based_on=state)


def rebuild_versions(spark: SparkSession, path: str, recorded: DataFrame, sites: DataFrame) -> None:
    """Make the versions of some locations (``site_name``) anew; versions that exist keep their ``location_sk``.

    The dimension is as small as the site catalogue and is written as a whole.
    """
    state = versions.version(spark, path) or versions.adopted(spark, path)
    dim = versions.read(spark, path, state)
    named = sites.select(F.col("site_name").alias("location_key")).distinct()
    first = (dim.where("version_number = 1").join(named, "location_key", "left_semi")
             .withColumns({"valid_to": F.lit(None).cast("date"), "is_current": F.lit(True)}).select(*DIM_LOCATION_COLUMNS))
    made = location_scd2(first, recorded.join(sites.select("site_name").distinct(), "site_name", "left_semi"))
    known = dim.select("location_key", "version_number", F.col("location_sk").alias("_known"))
    top = dim.agg(F.max("location_sk")).first()[0] or 0
    made = made.join(known, ["location_key", "version_number"], "left").withColumn(
        "location_sk", F.coalesce("_known", F.col("location_sk") + top).cast("int")).select(*DIM_LOCATION_COLUMNS)
    others = dim.join(named, "location_key", "left_anti").select(*DIM_LOCATION_COLUMNS)
    versions.commit(spark, path, others.unionByName(made), drop=state.folders, based_on=state)


def move_facts(spark: SparkSession, path: str, dim: DataFrame, sites: DataFrame) -> None:
    """Give the facts of some locations the version valid on their date; only folders with facts that move are written."""
    state = versions.version(spark, path) or versions.adopted(spark, path)
    named = dim.join(sites.select(F.col("site_name").alias("location_key")).distinct(), "location_key", "left_semi")
    rows = versions.read_folders(spark, path, state, state.folders).where("location_sk is not null")
    moved = location_asof_lookup(rows, "location_name", "window_start_utc", named, out="_valid").where("_valid <> location_sk")
    stale = versions.holding(path, state, [r[0] for r in moved.select("_folder").distinct().collect()])
    if not stale:
        return
    rows = location_asof_lookup(versions.read_folders(spark, path, state, stale), "location_name", "window_start_utc", named, out="_valid")
    valid = F.when(F.col("location_sk").isNotNull(), F.coalesce("_valid", "location_sk"))
    rows = rows.withColumn("location_sk", valid.cast(state.schema["location_sk"].dataType)).select(*state.schema.names)
    versions.commit(spark, path, rows, ["date_key"], drop=stale, based_on=state)


def load_changes(spark: SparkSession, changes: DataFrame, record: str, dim: str, facts: str) -> None:
    """Take in a batch of changes; the same batch again, in part or in whole, changes nothing."""
    sites = changes.select("site_name").distinct().persist()
    try:
        if sites.isEmpty():
            return
        record_changes(spark, record, changes)
        rebuild_versions(spark, dim, versions.read(spark, record), sites)
        move_facts(spark, facts, versions.read(spark, dim), sites)
    finally:
        sites.unpersist()


def fact_rows(dim: DataFrame, facts: DataFrame) -> DataFrame:
    """Every version with the number of loaded facts on it."""
    loaded = facts.groupBy(F.col("location_sk").alias("_sk")).agg(F.count("*").alias("_n"))
    return dim.join(loaded, F.col("location_sk") == F.col("_sk"), "left").withColumn(
        "fact_rows", F.coalesce("_n", F.lit(0)).cast("long")).drop("_sk", "_n")
