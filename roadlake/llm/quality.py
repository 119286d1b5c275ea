"""Quality scores of documents from boosted trees over statistics of their text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.boosting import Trees, fit_trees
from roadlake.llm.textarrays import Slice, sequence_codes, slices, words

SAMPLE_ROWS = 20_000

# Bytes counted for each kind of character.
_KINDS = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "beyond_ascii": range(128, 256),
    "line_end": b"\n", "space": b" \t", "stop": b".?", "comma": b",;:", "shout": b"!", "mark": b"#*$%&", "bar": b"|",
    "markup": b"<>{}[]=/\\_~^`", "quote": b"\"'()-",
}
_CLASS = np.full(256, len(_KINDS), dtype=np.uint8)
for _k, _members in enumerate(_KINDS.values()):
    _CLASS[list(_members)] = _k
STATISTICS = [*_KINDS, "control", "log_words", "word_length", "long_words", "distinct_words", "same_as_next",
              "distinct_pairs", "top_word", "words_per_line", "distinct_lines", "marks_per_word"]


def text_statistics(part: Slice) -> np.ndarray:
    """One row of ``STATISTICS`` for each text of a slice; an empty text has zeros."""
    found = words(part)
    kinds, length = _CLASS[part.data], (found.end - found.start).astype(np.float64)
    marked = np.isin(kinds, [9, 10])
    out = np.zeros((len(part.offsets) - 1, len(STATISTICS)))
    for row in range(len(out)):
        begin, end = int(part.offsets[row]), int(part.offsets[row + 1])
        a, b = int(found.first[row]), int(found.first[row + 1])
        if a == b:
            continue
        code, n = found.code[a:b], b - a
        shares = np.bincount(kinds[begin:end], minlength=len(_KINDS) + 1) / (end - begin)
        counts = np.unique(code, return_counts=True)[1]
        pairs = sequence_codes(code, 2)
        lines = part.data[begin:end].tobytes().split(b"\n")
        out[row] = [*shares, np.log1p(n), length[a:b].mean(), (length[a:b] > 20).mean(), len(counts) / n,
                    (code[1:] == code[:-1]).mean() if n > 1 else 0, len(np.unique(pairs)) / max(1, len(pairs)),
                    counts.max() / n, n / len(lines), len(set(lines)) / len(lines), marked[begin:end].sum() / n]
    return out


def is_held_out(id_column: str = "doc_id") -> Column:
    """A third of all ids, never learned from, on which a classifier can be judged."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False))


def _learning_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [row for part in slices(batch.column(1)) for row in text_statistics(part).tolist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))],
                                         ["label", "statistics"])


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Learn ``labels.quality`` from at most ``sample_rows`` labelled documents outside the held-out third.

    The sample is drawn by a hash of the id, so it is the same on every run.
    Without any labels all scores are one half.
    """
    chosen = (labels.where("quality is not null and doc_id is not null").where(~is_held_out())
              .groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    # The sample's size is bounded, so its ids can go to every executor.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
            .mapInArrow(_learning_rows, "label double, statistics array<double>").toPandas())
    if rows.empty:
        return Trees(np.zeros((0, 1), dtype=np.int64), np.zeros((0, 1)), np.zeros((0, 2)), 0.0)
    order = rows.assign(statistics=rows.statistics.map(tuple)).sort_values(["label", "statistics"])
    return fit_trees(np.array(order.statistics.tolist()), order.label.to_numpy())


def score_quality(docs: DataFrame, model: Trees) -> DataFrame:
    """Add ``score`` (0 to 1) to every document; a null text scores as an empty one, a clashing column is replaced."""
    kept = [c for c in docs.columns if c != "score"]
    text = kept.index("text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.scores(text_statistics(part)) for part in slices(batch.column(text))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(found) if found else [], pa.float64())], [*kept, "score"])

    schema = docs.select(*[F.col(f"`{c}`") for c in kept], F.lit(0.0).alias("score")).schema
    return docs.select(*[F.col(f"`{c}`") for c in kept]).mapInArrow(scored, schema)


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that the classifier doesn't reject, with a ``score`` column of their own kept."""
    scored = score_quality(docs.withColumnRenamed("score", "_own_score"), fit_quality(docs, labels))
    return scored.where(F.col("score") >= least).drop("score").withColumnRenamed("_own_score", "score")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document of the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model).select("doc_id", is_held_out().alias("held_out"), "score",
                                             (F.col("score") >= 0.5).cast("int").alias("predicted"))
