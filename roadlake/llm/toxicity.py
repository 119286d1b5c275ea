"""Severity of toxic language by ordinal regression on sparse text features."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.quality import is_held_out
from roadlake.llm.textarrays import WORD_BYTES, Slice, lists, slices, words

SAMPLE_ROWS = 10_000
FEATURES = 4096
PREFIX_BYTES = (4, 5)
LEAST_DEVIATIONS = 3.5
GRADES = 4


def text_features(part: Slice) -> Iterator[np.ndarray]:
    """For each text, the sorted codes of its distinct words and word beginnings."""
    found = words(part, WORD_BYTES)
    codes = [found.code]
    for n in PREFIX_BYTES:
        # A word's first bytes, as words of their own: everything after them counts as a gap.
        inside = np.zeros(len(part.data), dtype=bool)
        cut = np.minimum(found.start + n, found.end)
        for k in range(n):
            inside[np.minimum(found.start + k, cut - 1)] = True
        heads = words(Slice(0, np.where(inside, part.data, 32).astype(np.uint8), part.offsets), WORD_BYTES)
        codes.append(heads.code ^ np.uint64(n))
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        yield np.unique(np.concatenate([code[a:b] for code in codes]))


class Severity(NamedTuple):
    """A cumulative-link model: one weight per feature, shared by the ordered thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, total: np.ndarray) -> np.ndarray:
        """Chance of each grade for summed weights, a row for each text."""
        below = 1 / (1 + np.exp(-np.clip(self.thresholds[None, :] - total[:, None], -50, 50)))
        return np.diff(below, axis=1, prepend=0.0, append=1.0)

    def total(self, codes: np.ndarray) -> float:
        """Sum of the weights of a text's features."""
        if not len(self.features):
            return 0.0
        at = np.minimum(np.searchsorted(self.features, codes), len(self.features) - 1)
        return float(self.weights[at[self.features[at] == codes]].sum())


def severity_grades(texts: list[np.ndarray], toxic: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Grade 0 for clean texts; toxic ones are graded in equal parts by how many telling features they hold."""
    telling = np.array([np.isin(codes, features).sum() for codes in texts])
    grades = np.zeros(len(texts), dtype=np.int64)
    if toxic.any():
        cuts = np.quantile(telling[toxic], np.arange(1, GRADES - 1) / (GRADES - 1))
        grades[toxic] = 1 + np.searchsorted(cuts, telling[toxic], side="left")
    return grades


def fit_severity(texts: list[np.ndarray], toxic: np.ndarray, steps: int = 600, rate: float = 0.05,
                 penalty: float = 1e-4) -> Severity:
    """Fit the model to texts that are marked toxic or not.

    The features are those that toxic and clean texts hold unequally often by
    more than ``LEAST_DEVIATIONS`` standard deviations. Weights and thresholds follow the gradient of the
    likelihood of the grades.
    """
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    codes, column = np.unique(np.concatenate(texts), return_inverse=True)
    held = np.bincount(column, toxic[row], len(codes)), np.bincount(column, ~toxic[row], len(codes))
    sizes = toxic.sum(), (~toxic).sum()
    share, all_share = (held[0] / sizes[0], held[1] / sizes[1]), (held[0] + held[1] + 0.5) / (len(texts) + 1)
    apart = (share[0] - share[1]) / np.sqrt(all_share * (1 - all_share) * (1 / sizes[0] + 1 / sizes[1]))
    chosen = np.argsort(-np.abs(apart), kind="stable")[:FEATURES]
    chosen = np.sort(chosen[np.abs(apart[chosen]) > LEAST_DEVIATIONS])
    telling = codes[chosen[(share[0] > 10 * share[1])[chosen]]]
    grades = severity_grades(texts, toxic, telling)

    place = np.full(len(codes), -1)
    place[chosen] = np.arange(len(chosen))
    used = place[column] >= 0
    row, column = row[used], place[column[used]]
    weights, thresholds = np.zeros(len(chosen)), np.linspace(1.0, 3.0, GRADES - 1)
    state = [np.zeros((2, len(weights))), np.zeros((2, len(thresholds)))]
    every = np.arange(len(texts))
    for step in range(1, steps + 1):
        total = np.bincount(row, weights[column], len(texts))
        below = 1 / (1 + np.exp(-np.clip(thresholds[None, :] - total[:, None], -50, 50)))
        slope = np.pad(below * (1 - below), ((0, 0), (1, 1)))
        edges = np.pad(below, ((0, 0), (1, 1)), constant_values=((0, 0), (0, 1)))
        chance = np.maximum(edges[every, grades + 1] - edges[every, grades], 1e-9)
        upper, lower = slope[every, grades + 1] / chance, slope[every, grades] / chance
        by_threshold = np.bincount(grades + 1, upper, GRADES + 1) - np.bincount(grades, lower, GRADES + 1)
        by_weight = np.bincount(column, (lower - upper)[row], len(weights)) / len(texts) - penalty * weights
        for values, gradient, (mean, square) in ((weights, by_weight, state[0]),
                                                 (thresholds, by_threshold[1:-1] / len(texts), state[1])):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            values += rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        thresholds.sort()
    return Severity(codes[chosen], weights, thresholds)


def _learning_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1)):
            found = list(text_features(part))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first_row, len(found)), lists(found)],
                                             ["toxic", "features"])


def learn_severity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Severity | None:
    """Fit the model to ``labels.toxic`` of at most ``sample_rows`` documents outside the held-out third.

    Half of the sample is toxic if there are enough toxic documents. The
    sample is drawn by a hash of the id, so it is the same on every run.
    Without labels of both kinds there is no model.
    """
    marked = (labels.where("toxic is not null and doc_id is not null").where(~is_held_out())
              .groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic")))
    drawn = lambda rows: rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows // 2)
    # The sample's size is bounded, so its ids can go to every executor.
    chosen = F.broadcast(drawn(marked.where("toxic")).union(drawn(marked.where("not toxic"))))
    rows = (docs.select("doc_id", "text").join(chosen, "doc_id").select("toxic", "text")
            .mapInArrow(_learning_rows, "toxic boolean, features array<long>").toArrow())
    toxic = rows.column("toxic").to_numpy()
    if not len(toxic) or toxic.all() or not toxic.any():
        return None
    features = rows.column("features").combine_chunks()
    flat, ends = features.values.to_numpy().view(np.uint64), features.offsets.to_numpy()
    return fit_severity([flat[a:b] for a, b in zip(ends[:-1], ends[1:])], toxic.astype(bool))


def score_severity(docs: DataFrame, model: Severity | None) -> DataFrame:
    """``doc_id``, expected ``severity`` (0 to 3), likeliest ``grade`` and ``toxic`` of every document.

    ``toxic`` is true when a grade above 0 is likelier than not. Null and
    empty texts have no features and score as clean; without a model all do.
    Rows with null or repeated ids are scored like any other.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if model is None:
                chances = np.eye(GRADES)[np.zeros(batch.num_rows, dtype=np.int64)]
            else:
                chances = model.chances(np.array([model.total(codes) for part in slices(batch.column(1))
                                                  for codes in text_features(part)], dtype=np.float64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(chances @ np.arange(GRADES)), pa.array(chances.argmax(axis=1).astype(np.int32)),
                 pa.array(chances[:, 0] < 0.5)], ["doc_id", "severity", "grade", "toxic"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scored, "doc_id long, severity double, grade int, toxic boolean")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Severity of toxic language in every document of the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_severity(docs, learn_severity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
