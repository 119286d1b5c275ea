"""Quality rules on whole texts and on the lines that many documents of a host share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
LINE_DOCUMENTS = 10
MOST_COMMON_PERCENT = 80
_WINDOW = 5
_PLACE_BITS = 24


def _pairs(values: str, join: Callable[[Column, Column], Column], apart: int = 1, other: str | None = None) -> Column:
    """``join`` of every element of an array column and the one ``apart`` places on, in ``other`` if given."""
    other = other or values
    return F.zip_with(values, F.slice(other, apart + 1, F.size(other)), join)


def _with_repeated_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the words inside 5-word windows found twice or more, from the array ``_words``.

    Windows are hashed by joining hashes of one, two and four words. Sorting
    brings equal windows together: a number holds the upper bits of a window's
    hash above its position, and neighbours with the same upper bits are equal
    if their whole hashes are. The positions found, in order, each cover the
    words up to the next one, a window's length at most.

    Every step is a column of its own, as Spark evaluates an array function
    once for each mention of it inside another.
    """
    place = F.lit((1 << _PLACE_BITS) - 1)
    none = F.array().cast("array<int>")
    joined = lambda a, b: F.xxhash64(a, b)
    rows = rows.withColumn("_one", F.transform("_words", lambda word: F.xxhash64(word)))
    rows = rows.withColumn("_two", _pairs("_one", joined))
    rows = rows.withColumn("_four", _pairs("_two", joined, 2))
    rows = rows.withColumn("_windows", F.slice(_pairs("_four", joined, 4, "_one"), 1,
                                               F.greatest(F.size("_words") - (_WINDOW - 1), F.lit(0))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    numbered = F.transform("_windows", lambda h, i: h.bitwiseOR(place).bitwiseXOR(place).bitwiseOR(i))
    rows = rows.withColumn("_at", F.when(repeats, F.transform(
        F.sort_array(numbered), lambda x: x.bitwiseAND(place).cast("int"))).otherwise(none))
    rows = rows.withColumn("_equal", _pairs("_at", lambda a, b: F.when(
        F.get("_windows", a) == F.get("_windows", b), F.array(a, b))))
    rows = rows.withColumn("_places", F.sort_array(F.array_distinct(F.flatten(F.array_compact("_equal")))))
    gaps = _pairs("_places", lambda a, b: F.coalesce(F.least(b - a, F.lit(_WINDOW)), F.lit(_WINDOW)))
    rows = rows.withColumn("n_repeat_words", F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap).cast("long"))
    return rows.drop("_one", "_two", "_four", "_windows", "_at", "_equal", "_places")


def text_measures(docs: DataFrame) -> DataFrame:
    """Add the counts that the text rules use; a null text counts as empty.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    line) and ``n_repeat_words`` (words in 5-word windows that occur twice or
    more).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    has_word = lambda line: F.translate(line, SPACES, "") != ""
    rows = docs.withColumns({
        "_words": F.array_remove(F.split(text, f"[{SPACES}]+"), ""),
        "_lines": F.filter(F.split(text, "\n"), has_word),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long")})
    rows = rows.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")})
    return _with_repeated_words(rows).drop("_words", "_lines")


def _line_hashes(text: str = "text") -> Column:
    """A hash for each line of a text column; case, digits and spacing don't tell lines apart."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), "[0-9]+", "0"), "[ \t\x0b\x0c\r]+", " ")
    return F.transform(F.split(plain, "\n"), lambda line: F.xxhash64(line))


def common_lines(docs: DataFrame, host: str = "source") -> DataFrame:
    """(_host, line) of the lines in more than ``LINE_DOCUMENTS`` of a host's documents, by their hashes.

    A document counts once, however often it repeats a line.
    """
    return (docs.select(F.col(host).alias("_host"), F.explode(F.array_distinct(_line_hashes())).alias("line"))
            .groupBy("_host", "line").agg(F.count("*").alias("n")).where(F.col("n") > LINE_DOCUMENTS)
            .select("_host", "line"))


def _common_places(docs: DataFrame, host: str) -> DataFrame:
    """(_host, _text, _common) of the texts with common lines: where those stand, and their characters.

    Texts go by their hash, as equal ones of a host have the same common lines.
    """
    lines = F.arrays_zip(_line_hashes().alias("line"),
                         F.transform(F.split("text", "\n"), lambda line: F.length(line)).alias("chars"))
    rows = docs.select(F.col(host).alias("_of"), F.xxhash64("text").alias("_text"), F.posexplode(lines).alias("at", "own"))
    common = common_lines(docs, host)
    return (rows.join(common, F.col("_of").eqNullSafe(F.col("_host")) & (F.col("own.line") == F.col("line")))
            .groupBy("_host", "_text").agg(F.collect_set(F.struct("at", "own.chars")).alias("_common")))


def check_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Add the text measures, ``base_failed``, ``common_chars``, ``kept`` and ``clean_text`` to every document.

    ``base_failed`` marks texts under ``LEAST_WORDS`` words or with over
    ``MOST_REPEATED_PERCENT`` percent of repeated words. ``common_chars``
    counts the characters in lines common on the host, and ``clean_text`` is
    the text without those lines. ``kept`` is false for texts that failed and
    for depleted ones, where common lines make up over ``MOST_COMMON_PERCENT``
    percent of the characters.

    Documents without a host form a host of their own. Null and empty texts
    fail. Repeated rows count each. Columns of ``docs`` with the names of new
    ones are replaced.
    """
    total = lambda values: F.aggregate(values, F.lit(0), lambda n, value: n + value)
    rows = text_measures(docs).withColumns({
        "_key": F.xxhash64("text"), "_all": total(F.transform(F.split("text", "\n"), lambda line: F.length(line)))})
    rows = rows.join(_common_places(docs, host),
                     F.col(host).eqNullSafe(F.col("_host")) & (F.col("_key") == F.col("_text")), "left")
    left = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_common.at", i))
    rows = rows.withColumns({
        "common_chars": F.coalesce(total(F.col("_common.chars")), F.lit(0)).cast("long"),
        "base_failed": (F.col("n_words") < LEAST_WORDS)
        | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT),
        "clean_text": F.when(F.col("_common").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))})
    depleted = F.col("common_chars") * 100 > F.col("_all") * MOST_COMMON_PERCENT
    return (rows.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(depleted, F.lit(False)))
            .drop("_key", "_host", "_text", "_common", "_all"))


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict for every document of the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return check_documents(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                        "n_repeat_words", "base_failed", "kept", "common_chars")
