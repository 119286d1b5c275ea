"""Hard negatives: vectors of another label that score nearly as high with an anchor as one of its own label."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256
PER_ANCHOR = 5
PART_VALUES = 1 << 22
TREE_ANCHORS = 512
CHUNK_ROWS = 4096
_FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
_ANY = (None, None, -np.inf, np.inf)


class Vectors(NamedTuple):
    """Ids, labels and whole-number vectors; of the candidates of a part in the order of their ids."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray


def _vectors(batch: pa.RecordBatch) -> Vectors:
    """Vectors scaled and rounded down; shorter ones end in zeros."""
    lists = batch.column("embedding")
    flat = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    sizes = np.diff(lists.offsets.to_numpy())
    values = np.zeros((len(sizes), int(sizes.max(initial=0))))
    values[np.arange(values.shape[1]) < sizes[:, None]] = flat
    return Vectors(batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), values)


def _fit(values: np.ndarray, width: int) -> np.ndarray:
    """The same vectors with ``width`` components; those that others lack add nothing to a product."""
    return np.pad(values, ((0, 0), (0, max(0, width - values.shape[1]))))[:, :width]


def _exact(values: np.ndarray) -> np.ndarray:
    """Doubles while their products are exact, whole numbers for very long vectors."""
    return values if (values * values).sum(axis=1).max(initial=0) < 2 ** 52 else values.astype(np.int64)


def spanning_tree(values: np.ndarray) -> list[tuple[int, int, float]]:
    """Shortest tree over some vectors: (vector, its parent, their distance), parents first; the root is its own parent."""
    squares = (values * values).sum(axis=1)
    distance, parent = np.full(len(values), np.inf), np.zeros(len(values), dtype=int)
    distance[0], open_ = 0, np.ones(len(values), dtype=bool)
    tree = []
    for _ in range(len(values)):
        at = int(np.argmin(np.where(open_, distance, np.inf)))
        tree.append((at, int(parent[at]), float(distance[at])))
        open_[at] = False
        away = np.sqrt(np.maximum(squares + squares[at] - 2 * (values @ values[at]), 0))
        nearer = open_ & (away < distance)
        distance[nearer], parent[nearer] = away[nearer], at
    return tree


def _highest(scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the n highest scores, the first of equal ones."""
    places = np.arange(len(scores))
    if len(scores) > 4 * n:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - n)[len(scores) - n])
    return places[np.argsort(-scores[places], kind="stable")[:n]]


def _search(chunk: Vectors, anchors: Vectors, windows: list[list[tuple]], tree: list[tuple[int, int, float]],
            same_label: bool, n: int) -> Iterator[tuple]:
    """The first n candidates of a chunk in each score window of each anchor.

    The scores of an anchor's parent in the tree, plus and minus the distance
    between the two times a candidate's length, bound its own. Only candidates
    whose bounds meet the anchor's windows are scored. Where a window has no
    lower end, the parent's own finds give one: n candidates that score at least as much.
    """
    lengths = np.sqrt((chunk.values.astype(np.float64) ** 2).sum(axis=1))
    low, high = (np.full((len(anchors.ids), len(lengths)), end) for end in (-np.inf, np.inf))
    best: dict[int, np.ndarray] = {}
    for at, parent, distance in tree:
        own = anchors.values[at]
        fits = ((chunk.labels == anchors.labels[at]) == same_label) & (chunk.ids != anchors.ids[at])
        least, most = min((w[2] for w in windows[at]), default=np.inf), max((w[3] for w in windows[at]), default=-np.inf)
        if at != parent:
            slack = lengths * (distance * (1 + 1e-9)) + 1
            low[at], high[at] = low[parent] - slack, high[parent] + slack
            shared = best[parent][fits[best[parent]]]
            if least == -np.inf and len(shared) == n:
                least = (chunk.values[shared] @ own).min()
            fits &= (high[at] >= least) & (low[at] <= most)
        else:
            low[at] = high[at] = chunk.values @ own
        near = np.flatnonzero(fits)
        scores = chunk.values[near] @ own
        low[at, near] = high[at, near] = scores
        best[at] = near[:0]
        for positive, positive_score, begin, end in windows[at]:
            inside = np.flatnonzero((scores >= begin) & (scores <= end))
            top = inside[_highest(scores[inside], n)]
            best[at] = near[top]
            for place in top:
                yield (int(anchors.ids[at]), positive, positive_score, int(chunk.ids[near[place]]), int(scores[place]))


def _searched(rows: DataFrame, anchors: DataFrame, same_label: bool, n: int) -> DataFrame:
    """Search every anchor among all rows, part by part: the first n of each part in each window.

    A part holds a bounded number of vectors and sees all anchors, which stream
    past it in blocks with a tree of their own.
    """
    spark = rows.sparkSession
    total, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    parts = max(spark.sparkContext.defaultParallelism, -(-total * width // PART_VALUES))
    window_type = "array<struct<id: bigint, score: bigint, low: bigint>>"
    dealt = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"), F.lit(False).alias("is_anchor"),
                        "vec_id", "label", "embedding", F.lit(None).cast(window_type).alias("positives"))
    dealt = dealt.unionByName(anchors.select(
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(True).alias("is_anchor"),
        "vec_id", "label", "embedding", F.col("positives").cast(window_type).alias("positives")))
    dealt = dealt.repartitionById(parts, "part").sortWithinPartitions(
        "is_anchor", F.when(F.col("is_anchor"), F.col("label")), "vec_id", "label", "embedding").drop("part")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, part = [], None
        for batch in batches:
            first_anchor = len(batch) - batch.column("is_anchor").true_count
            if first_anchor:
                waiting.append(_vectors(batch.slice(0, first_anchor)))
            if first_anchor == len(batch) or not (waiting or part):
                continue
            if part is None:
                size = max(v.values.shape[1] for v in waiting)
                ids = np.concatenate([v.ids for v in waiting])
                once = np.append(True, ids[1:] != ids[:-1])
                part = Vectors(ids[once], np.concatenate([v.labels for v in waiting])[once],
                               _exact(np.concatenate([_fit(v.values, size) for v in waiting])[once]))
                waiting = []
            for start in range(first_anchor, len(batch), TREE_ANCHORS):
                block = batch.slice(start, TREE_ANCHORS)
                own = _vectors(block)
                own = own._replace(values=_exact(own.values))
                tree = spanning_tree(own.values.astype(np.float64))
                own = own._replace(values=_fit(own.values, part.values.shape[1]))
                windows = [[_ANY] if p is None else [(w["id"], w["score"], w["low"], w["score"]) for w in p]
                           for p in block.column("positives").to_pylist()]
                found = [row for at in range(0, len(part.ids), CHUNK_ROWS)
                         for row in _search(Vectors(*(v[at:at + CHUNK_ROWS] for v in part)), own, windows, tree, same_label, n)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)],
                                                     ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    return dealt.mapInArrow(search, _FOUND)


def _first(found: DataFrame, keys: str, n: int) -> DataFrame:
    """The n best of each group of finds with their rank: higher scores first, then smaller ids."""
    return found.selectExpr("*", f"row_number() over (partition by {keys} order by score desc, vec_id) as rank").where(
        F.col("rank") <= n)


def mine_negatives(rows: DataFrame, anchors: DataFrame, n: int = PER_ANCHOR) -> DataFrame:
    """For every anchor and each of its first n positives, the first n rows that are hard to tell from the positive.

    Both tables have ``vec_id``, ``label`` and ``embedding``. Components are
    multiplied by ``SCALE`` and rounded down; a score is the inner product of two
    such vectors. Positives are the other rows of the anchor's label. Negatives
    have another label and score at least 80 % of the positive's score and no more than it.
    Higher scores come first, then smaller ids.

    Rows without an id, label or vector take no part, nor do vectors with a
    null or infinite component or too long for their scores to fit a long.
    Missing components of shorter vectors count as 0. Of rows that share an id, the one with the smallest label and vector
    counts. A positive that scores below 0 has no negatives.
    """
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    fit = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (squares * SCALE ** 2 < 2.0 ** 61)
    rows, anchors = (t.where(fit).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
                     for t in (rows, anchors))
    anchors = anchors.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")

    positives = _first(_searched(rows, anchors.withColumn("positives", F.lit(None)), True, n), "anchor_id", n)
    window = F.struct(F.col("vec_id").alias("id"), "score", (F.col("score") - F.expr("score div 5")).alias("low"))
    positives = positives.where("score >= 0").groupBy("anchor_id").agg(F.collect_list(window).alias("positives"))
    anchors = anchors.join(positives, F.col("vec_id") == F.col("anchor_id"))
    negatives = _first(_searched(rows, anchors, False, n), "anchor_id, positive_id", n)
    return negatives.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                            F.col("score").alias("negative_score"))
