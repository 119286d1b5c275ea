"""What each filter removes, on its own and after others, over every order in which they can be applied."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
REPEATS = "E"
FILTERS = "ABCD" + REPEATS
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column, words: Column) -> dict[str, Column]:
    """Which texts fail the filters on single texts.

    A: under 200 words. B: under half of the words distinct. C: over 3 % of the
    characters are capitals A-Z. D: holds one of ``#$%&*|``.
    """
    return {
        "A": F.size(words) < 200,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
        "C": F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.char_length(text) * 3,
        "D": F.regexp_like(text, F.lit("[#$%&*|]")),
    }


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by language and by the set of filters they fail.

    One row for each ``part`` (language, null counting as empty) and ``fails``
    (letters of the failed filters) with the number of documents, of good and
    of toxic ones. A null text is an empty one. Filter E fails for a text that
    a smaller id has too; a row without an id passes it, and so do all rows of
    the smallest id. An id labelled more than once is good or toxic if
    any of its labels says so.

    Texts are compared by their SHA-256. Copies are counted before they are
    brought together, so a text that a third of all documents share is a few rows.
    """
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split("text", SPACES), ""))
    failed = [F.when(fails, letter).otherwise("") for letter, fails in text_failures(F.col("text"), F.col("words")).items()]
    rows = rows.select("doc_id", "part", F.concat(*failed).alias("fails"), F.unhex(F.sha2("text", 256)).alias("digest"))

    marks = labels.groupBy("doc_id").agg(*[F.max(F.coalesce(F.col(c) == 1, F.lit(False)).cast("int")).alias(name)
                                           for c, name in (("quality", "good"), ("toxic", "toxic"))])
    rows = rows.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])

    same = ["digest", "part", "fails", "good", "toxic"]
    by_id = rows.groupBy("doc_id", *same).agg(F.count("*").alias("n"))
    copies = by_id.groupBy(*same).agg(
        F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))), F.lit(0)).alias("no_id"),
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("least"))
    first = copies.groupBy(F.col("digest").alias("text")).agg(F.min("least.doc_id").alias("first_id"))
    copies = copies.join(first, F.col("digest") == F.col("text"))
    passing = F.col("no_id") + F.when(F.col("least.doc_id") == F.col("first_id"), F.col("least.n")).otherwise(0)
    split = copies.select("part", "good", "toxic", F.explode(F.array(
        F.struct("fails", passing.alias("n")),
        F.struct(F.concat("fails", F.lit(REPEATS)).alias("fails"), (F.col("n") - passing).alias("n")))).alias("cell"))
    return (split.where("cell.n > 0").groupBy("part", "cell.fails")
            .agg(F.sum("cell.n").alias("documents"), F.sum(F.col("cell.n") * F.col("good")).alias("good"),
                 F.sum(F.col("cell.n") * F.col("toxic")).alias("toxic")))


def _steps(order: Column) -> Column:
    """What happens to the documents of a cell under one order: a struct of counts for each of its steps."""
    zero = F.lit(0).cast("long")

    def apply(state: Column, letter: Column) -> Column:
        fails, gone = F.contains("fails", letter), state["gone"]
        first = fails & ~gone
        counts = {"kept": (~fails & ~gone, "documents"), "removed": (first, "documents"),
                  "redundant": (fails & gone, "documents"), "unique_fails": (F.col("fails") == letter, "documents"),
                  "good_lost": (first, "good"), "toxic_lost": (first, "toxic")}
        step = F.struct(*[F.when(when, F.col(what)).otherwise(zero).alias(name) for name, (when, what) in counts.items()])
        return F.struct((gone | fails).alias("gone"), F.concat(state["steps"], F.array(step)).alias("steps"))

    step_type = ", ".join(f"{name}: bigint" for name in MEASURES)
    start = F.struct(F.lit(False).alias("gone"), F.array().cast(f"array<struct<{step_type}>>").alias("steps"))
    return F.aggregate(F.split(order, ""), start, apply, lambda state: state["steps"])


def audit_orders(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Apply the filters to the counted cells in every order.

    One row for each part, order and step: documents kept after the step,
    removed by it, failing its filter but removed before, and failing its filter only;
    good and toxic ones it removed; and ``shapley``, what its filter removes
    over all orders. A part has at most 2^filters cells, whose counts are added
    up element by element.
    """
    orders = ["".join(p) for p in permutations(filters)]
    order_array = F.split(F.lit(" ".join(orders)), " ")
    folded = cells.select("part", F.flatten(F.transform(order_array, _steps)).alias("steps"))
    add = lambda a, b: F.struct(*[(a[name] + b[name]).alias(name) for name in MEASURES])
    parts = folded.groupBy("part").agg(F.collect_list("steps").alias("cells"))
    summed = parts.select("part", F.aggregate(F.slice("cells", 2, len(orders)), F.element_at("cells", 1),
                                              lambda total, cell: F.zip_with(total, cell, add)).alias("steps"))
    rows = summed.select("part", F.posexplode("steps").alias("at", "counts"))
    rows = rows.select("part", F.element_at(order_array, F.floor(F.col("at") / len(filters)).cast("int") + 1).alias("filter_order"),
                       (F.col("at") % len(filters) + 1).alias("step"), "counts.*")
    rows = rows.withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
    totals = rows.groupBy(F.col("part").alias("of_part"), F.col("filter").alias("of_filter")).agg(
        F.sum("removed").alias("shapley"))
    return (rows.join(totals, (F.col("part") == F.col("of_part")) & (F.col("filter") == F.col("of_filter")))
            .select("part", "filter_order", "step", *MEASURES, "shapley"))


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit of five filters over the whole documents table, by language."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return audit_orders(failure_cells(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
