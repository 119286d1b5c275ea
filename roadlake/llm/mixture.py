"""Mixing of sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
_BUCKETS = 4096


def source_targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` and ``rate`` (expected copies of a document) to rows of (source, source_size).

    Sources in code point order, null last, take the weights in turn and share
    the sum of all sizes by them. A target stops at ``MOST_COPIES`` times its
    source's size, and the others share what is left over: all of them stand
    at one level per unit of weight, which is the highest of the levels found
    when sources are filled up one after the other, the soonest full first.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), F.pmod(place - 1, F.lit(len(WEIGHTS))) + 1)
    rows = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * MOST_COPIES)
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = (F.sum("source_size").over(everything)
            - F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    rows = rows.withColumn("level", left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    share = F.max("level").over(everything) * F.col("weight")
    rows = rows.withColumn("share", share)
    full = F.col("share") >= F.col("most")
    return rows.select(
        "source", "source_size",
        F.when(full, F.col("most")).otherwise(F.col("share")).cast("double").alias("target"),
        F.when(full, F.lit(float(MOST_COPIES))).otherwise(F.col("share") / F.col("source_size")).alias("rate"))


def _earlier(keys: list[str], by: str) -> Column:
    """Sum of ``n`` over the rows with these keys that come before."""
    order = Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("n").over(order), F.lit(0))


def mix_sources(docs: DataFrame, size: Column | str, id_column: str = "doc_id", source_column: str = "source",
                seed: int = 17) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to every document.

    The documents of a source stand in order of their size, equal ones in an
    order drawn from their ids, and the expected copies are summed up along
    that order from one random offset. A document is taken once for every whole number that
    its part of the sum crosses. Since neighbours are alike in size, the words
    taken come close to the target.

    The running sum needs no source in one task: it is put together from sums
    over sizes, over buckets of ids within a size, and over the few documents
    within a bucket.

    Columns of ``docs`` with the names of new ones are replaced. Documents
    without a source form a source of their own. Null sizes count as
    0. Rows that repeat an id, or have none, are sampled one by one.
    """
    rows = docs.withColumns({
        "_size": F.coalesce(F.col(size) if isinstance(size, str) else size, F.lit(0)).cast("long"),
        "_source": F.col(source_column),
        "_draw": F.xxhash64(F.col(id_column), F.lit(seed))})
    rows = rows.withColumn("_bucket", F.pmod("_draw", F.lit(_BUCKETS)))

    blocks = rows.groupBy("_source", "_size", "_bucket").agg(F.count("*").alias("n"))
    sizes = blocks.groupBy("_source", "_size").agg(F.sum("n").alias("n"))
    totals = sizes.groupBy(F.col("_source").alias("source")).agg(F.sum(F.col("_size") * F.col("n")).alias("source_size"))
    sizes = (sizes.withColumn("smaller", _earlier(["_source"], "_size"))
             .join(source_targets(totals), F.col("_source").eqNullSafe(F.col("source")))
             .select(F.col("_source").alias("in_source"), F.col("_size").alias("in_size"),
                     "smaller", "source_size", "target", "rate"))
    blocks = (blocks.withColumn("before", _earlier(["_source", "_size"], "_bucket"))
              .join(sizes, F.col("_source").eqNullSafe(F.col("in_source")) & (F.col("_size") == F.col("in_size")))
              .select("in_source", "in_size", F.col("_bucket").alias("in_bucket"),
                      F.struct((F.col("smaller") + F.col("before")).alias("before"),
                               "source_size", "target", "rate").alias("_of")))

    found = rows.join(blocks, F.col("_source").eqNullSafe(F.col("in_source")) & (F.col("_size") == F.col("in_size"))
                      & (F.col("_bucket") == F.col("in_bucket")))
    order = Window.partitionBy("in_source", "in_size", "in_bucket").orderBy("_draw", F.col(id_column))
    found = found.withColumn("_place", F.col("_of.before") + F.row_number().over(order))
    offset = F.pmod(F.xxhash64("_source", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    crossed = (F.floor(offset + F.col("_place") * F.col("_of.rate"))
               - F.floor(offset + (F.col("_place") - 1) * F.col("_of.rate")))
    return (found.withColumns({"size": F.col("_size"), "source_size": F.col("_of.source_size"),
                               "target": F.col("_of.target"), "copies": F.coalesce(crossed, F.lit(0)).cast("int")})
            .drop("_size", "_source", "_draw", "_bucket", "_of", "_place", "in_source", "in_size", "in_bucket"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, numbered by ``copy``, which replaces a column of that name."""
    rows = docs.select("doc_id", "source", F.struct("*").alias("_row"))
    taken = mix_sources(rows, F.regexp_count("_row.text", F.lit(WORD))).where("copies > 0")
    return taken.select(*[F.col(f"_row.`{c}`") for c in docs.columns if c != "copy"], F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes from each document of the whole documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    words = docs.select("doc_id", "source", F.regexp_count("text", F.lit(WORD)).alias("words"))
    return mix_sources(words, "words").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
