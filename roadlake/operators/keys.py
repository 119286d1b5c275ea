"""Distributed surrogate keys.

A global ``row_number()`` without a partition puts every row in one task.
Instead: range-partition by the order, number rows inside each partition,
and add the row count of all earlier partitions (a table with one row per
partition, so its size is bounded by the partition count).

Range partitioning samples its input to choose bounds, and a recomputed
input may sample differently; the partitioned rows are therefore
checkpointed once (to the session's checkpoint folder) so that the counts
and the numbering see the same partitions, even after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.session import shared_dir


def ordinal(df: DataFrame, order: list[Column | str], name: str, start: int = 1,
            partitions: int | None = None) -> DataFrame:
    """Add ``name`` = position of each row in ``order`` (``start`` for the first).

    Rows that tie on ``order`` get distinct positions in an unspecified order;
    a total order gives the same numbering on every run.
    """
    spark = df.sparkSession
    shared_dir(spark)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = partitions or spark.sparkContext.defaultParallelism
    parted = (df.repartitionByRange(n, *cols).withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    counts = parted.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0))).drop("_n")
    numbered = parted.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*cols)))
    return (numbered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_rn") + (start - 1)))
            .drop("_pid", "_rn", "_offset"))
