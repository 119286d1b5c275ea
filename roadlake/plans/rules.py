"""Warehouse load rules: constraint checks and insert-if-absent loads.

The rules mirror the warehouse table constraints, but run as Spark
aggregates before loading so that orphan and duplicate rows are reported
instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SMALLINT_MIN, SMALLINT_MAX = -32768, 32767


def _row_rules() -> dict[str, Column]:
    """Rules on single flow facts, each true where it is broken."""
    out_of_smallint = ((F.col("min_speed_kmh") < SMALLINT_MIN) | (F.col("min_speed_kmh") > SMALLINT_MAX)
                       | (F.col("max_speed_kmh") < SMALLINT_MIN) | (F.col("max_speed_kmh") > SMALLINT_MAX))
    return {
        "frc_code_max_5": F.length("frc_code") > 5,
        "speed_smallint": out_of_smallint,
        "sample_count_smallint": F.col("sample_count") > SMALLINT_MAX,
    }


def with_broken_rules(fact: DataFrame, dim_location: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Add ``broken_rules``, the names of the rules that each fact breaks, in alphabetical order."""
    keys = ["date_key", "time_key", "location_sk"]
    repeated = fact.dropna(subset=keys).groupBy(*keys).agg(F.count("*").alias("_n")).where("_n > 1")
    locations = dim_location.select(F.col("location_sk").alias("_lsk")).distinct()
    dates = dim_date.select(F.col("date_key").alias("_dk")).distinct()
    rows = (fact.join(repeated, keys, "left").join(locations, F.col("location_sk") == F.col("_lsk"), "left")
            .join(F.broadcast(dates), F.col("date_key") == F.col("_dk"), "left"))
    broken = _row_rules() | {
        "date_key_not_null": F.col("date_key").isNull(),
        "time_key_not_null": F.col("time_key").isNull(),
        "location_fk": F.col("location_sk").isNotNull() & F.col("_lsk").isNull(),
        "date_fk": F.col("date_key").isNotNull() & F.col("_dk").isNull(),
        "unique_date_time_location": F.col("_n").isNotNull(),
    }
    names = F.array_compact(F.array(*[F.when(broken[rule], F.lit(rule)) for rule in sorted(broken)]))
    return rows.withColumn("broken_rules", names).select(*fact.columns, "broken_rules")


def flow_fact_violations(fact: DataFrame, dim_location: DataFrame, dim_date: DataFrame) -> DataFrame:
    """One row per rule with the number of fact rows violating it (zero included).

    The facts are grouped once, by their unique key. Rules on single rows are
    counted within the groups, rules on keys once per group, so the facts are
    read and shuffled one time and a missing key shared by many rows is one
    group.
    """
    count = lambda cond: F.sum(F.when(cond, 1).otherwise(0))
    on_rows = _row_rules()
    groups = fact.groupBy("date_key", "time_key", "location_sk").agg(
        F.count(F.lit(1)).alias("_n"), *[count(cond).alias(rule) for rule, cond in on_rows.items()])

    loc_keys = dim_location.select(F.col("location_sk").alias("_lsk")).distinct()
    date_keys = dim_date.select(F.col("date_key").alias("_dk")).distinct()
    groups = (groups.join(loc_keys, F.col("location_sk") == F.col("_lsk"), "left")
              .join(F.broadcast(date_keys), F.col("date_key") == F.col("_dk"), "left"))
    date, time, location = (F.col(c).isNotNull() for c in ("date_key", "time_key", "location_sk"))
    on_keys = {
        "date_key_not_null": ~date,
        "time_key_not_null": ~time,
        "location_fk": location & F.col("_lsk").isNull(),
        "date_fk": date & F.col("_dk").isNull(),
        "unique_date_time_location": date & time & location & (F.col("_n") > 1),
    }
    totals = groups.agg(*[F.sum(rule).alias(rule) for rule in on_rows],
                        *[F.sum(F.when(cond, F.col("_n"))).alias(rule) for rule, cond in on_keys.items()])
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.coalesce(F.col(rule), F.lit(0)).cast("long").alias("violations"))
        for rule in totals.columns])).alias("s")).select("s.rule", "s.violations")


def with_keys(rows: DataFrame, sk_col: str, start: int = 0) -> DataFrame:
    """Give every row a key of its own from ``start`` on; keys have gaps and no order, so no row moves."""
    return rows.withColumn(sk_col, (F.monotonically_increasing_id() + F.lit(start)).cast("long"))


def next_key(table: DataFrame | None, sk_col: str) -> int:
    """A number above all keys of a table."""
    return 0 if table is None else (table.agg(F.max(sk_col)).first()[0] or 0) + 1


def insert_if_absent(target: DataFrame | None, rows: DataFrame, keys: list[str], sk_col: str,
                     loaded_at_col: str = "inserted_at", within: str | None = None) -> DataFrame:
    """New rows of ``rows`` whose natural key is not in ``target``.

    They get surrogate keys above those of the target and a load time. Keys
    already present keep the target's row, even when the new values differ.
    Rows repeated within ``rows`` under one key are loaded once. With
    ``within``, a column that follows from the key such as its date, only
    target rows between its bounds in ``rows`` are compared.
    """
    fresh = rows.dropDuplicates(keys)
    if target is not None:
        known = target
        if within:
            low, high = rows.agg(F.min(within), F.max(within)).first()
            known = target.where(F.col(within).isNull() | F.col(within).between(F.lit(low), F.lit(high)))
        fresh = fresh.join(known.select(*keys), keys, "left_anti")
    return with_keys(fresh, sk_col, next_key(target, sk_col)).withColumn(loaded_at_col, F.current_timestamp())


def load_if_absent(spark: SparkSession, rows: DataFrame, path: str, keys: list[str], sk_col: str,
                   loaded_at_col: str = "inserted_at", within: str | None = None) -> int:
    """Append the absent rows to the Parquet table at ``path``; returns the rows appended.

    Loading the same rows again appends nothing, whatever batch, run or
    checkpoint they come from. Assumes a single writer per table.
    """
    target = spark.read.parquet(path) if path_exists(spark, path) else None
    new = insert_if_absent(target, rows, keys, sk_col, loaded_at_col, within)
    if target is not None:
        new = new.select(*[F.col(f.name).cast(f.dataType) for f in target.schema])
    new = new.persist()
    n = new.count()
    if n:
        new.write.mode("append").parquet(path)
    new.unpersist()
    return n


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)
