"""Removal of passages that repeat across documents, exactly or nearly.

Pasted text seldom keeps the line breaks around it, so every run of
``PASSAGE_WORDS`` words counts as a paragraph, wherever it begins. A band holds
``ROWS`` MinHashes of a paragraph's shingles. Neighbouring paragraphs mostly
share their band and then make one row. Two passages of 50 words or more with a
similarity of ``PERCENT`` have a whole paragraph in common, so one band finds
them all.

Paragraphs of equal bands are compared word by word, to both ends of the
passage around them. Each is compared with the first one of its band. Where
that is another passage, all paragraphs of the band are dealt anew by their
exact words, and then the first one always has the same passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.graphs import components, stage
from roadlake.llm.textarrays import SHINGLE_WORDS, mixed, sequence_codes, signed, slices, word_bounds, words

PASSAGE_WORDS = 25
ROWS = 3
PERCENT = 80
_APART = np.subtract.outer(np.arange(PASSAGE_WORDS + 1), np.arange(PASSAGE_WORDS + 1))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Where the least of each ``width`` neighbours is; of equal ones the first."""
    lower = lambda a, b: np.where(values[b] < values[a], b, a)
    at, step = np.arange(len(values)), 1
    while step * 2 <= width:
        at = lower(at[:-step], at[step:])
        step *= 2
    return lower(at[:step - width], at[width - step:]) if width > step else at


def bands(code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The band of each paragraph of a text, and the place of its first MinHash."""
    if len(code) < PASSAGE_WORDS:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    values = sequence_codes(code, SHINGLE_WORDS)
    place = _least(values, PASSAGE_WORDS - SHINGLE_WORDS + 1)
    band = values[place]
    for row in range(1, ROWS):
        values = mixed(values + np.uint64(row))
        band = mixed(band + values[_least(values, PASSAGE_WORDS - SHINGLE_WORDS + 1)])
    return band, place


def _texts(column: pa.Array) -> Iterator[np.ndarray]:
    """The word codes of each text."""
    for part in slices(column):
        found = words(part)
        for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
            yield found.code[a:b]


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, position, content) of every band that a text's paragraphs have in a row."""
    for batch in batches:
        for part in slices(batch.column(1)):
            found = words(part)
            band, place = bands(found.code)
            row = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
            # Runs of words that reach into the next text are no paragraphs.
            whole = row[:len(band)] == row[len(row) - len(band):]
            row = row[:len(band)]
            new = np.ones(len(band), dtype=bool)
            new[1:] = (band[1:] != band[:-1]) | (row[1:] != row[:-1])
            at = np.flatnonzero(new & whole)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row[at] + part.first_row)),
                 pa.array((place[at] - found.first[row[at]]).astype(np.int32)), pa.array(signed(band[at]))],
                ["doc_id", "position", "content"])


def _exact_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, position, content) of every paragraph whose band is asked for; ``content`` stands for all its words."""
    for batch in batches:
        for doc, asked, code in zip(*batch.columns[:2], _texts(batch.column(2))):
            at = np.flatnonzero(np.isin(signed(bands(code)[0]), asked.values.to_numpy()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc.as_py()] * len(at), pa.int64()), pa.array(at.astype(np.int32)),
                 pa.array(signed(sequence_codes(code, PASSAGE_WORDS)[at]))], ["doc_id", "position", "content"])


class Match(NamedTuple):
    """Words ``first`` to ``end`` of a text that repeat ``other_first`` to ``other_end`` of another."""

    first: int
    end: int
    other_first: int
    other_end: int


def _equal(a: np.ndarray, b: np.ndarray, i: int, j: int) -> int:
    """How many words are equal from here on."""
    start, step = i, 64
    while True:
        n = min(step, len(a) - i, len(b) - j)
        differs = a[i:i + n] != b[j:j + n]
        if differs.any():
            return i + int(differs.argmax()) - start
        i, j = i + n, j + n
        if n < step:
            return i - start
        step *= 2


class _Direction:
    """Two texts read from one end to the other.

    ``later`` is 1 or -1 if both are the same text, so that no place is
    compared with itself or a later one, and else 0.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray, later: int) -> None:
        self.a, self.b, self.later = a, b, later

    @cached_property
    def shingles(self) -> tuple[np.ndarray, np.ndarray]:
        return sequence_codes(self.a, SHINGLE_WORDS), sequence_codes(self.b, SHINGLE_WORDS)

    def ends(self, i: int, j: int) -> np.ndarray:
        """Where the equal words from here on end, and again after each difference, with the length of each run."""
        n, out = _equal(self.a, self.b, i, j), []
        while True:
            i, j = i + n, j + n
            out.append((i, j, n))
            if i == len(self.a) or j == len(self.b):
                return np.array(out)
            of_a, of_b = self.shingles
            again = np.equal.outer(of_a[i:i + PASSAGE_WORDS + 1], of_b[j:j + PASSAGE_WORDS + 1])
            apart = _APART[:again.shape[0], :again.shape[1]]
            if self.later:
                again &= (apart + (i - j)) * self.later > 0
            x, y = np.nonzero(again)
            if not len(x):
                return np.array(out)
            nearest = (x + y).argmin()
            x, y = int(x[nearest]), int(y[nearest])
            n = _equal(self.a, self.b, i + x, j + y)
            if n < max(x, y):
                return np.array(out)
            i, j = i + x, j + y


def _furthest(ends: np.ndarray, size: int, same: int) -> int:
    """The last end up to which both texts are similar, given the words and equal shingles on the other side."""
    equal = same + np.concatenate([[0], np.cumsum(np.maximum(ends[1:, 2] - SHINGLE_WORDS + 1, 0))])
    both = ends[:, 0] + ends[:, 1] + size - 2 * (SHINGLE_WORDS - 1)
    return int(np.flatnonzero((equal * (100 + PERCENT) >= both * PERCENT) | (np.arange(len(ends)) == 0))[-1])


def matches(a: np.ndarray, b: np.ndarray, places: list[tuple[int, int]], same_text: bool = False) -> list[Match]:
    """The passages of ``a`` that repeat one of ``b``, out of places where both have a run in common."""
    ahead, back = _Direction(a, b, int(same_text)), _Direction(a[::-1], b[::-1], -int(same_text))
    found: list[Match] = []
    seen: dict[int, int] = {}
    for i, j in sorted(places):
        if i < seen.get(i - j, 0) or any(m.first <= i < m.end and m.other_first <= j < m.other_end for m in found[-1:]):
            continue
        right, left = ahead.ends(i, j), back.ends(len(a) - i, len(b) - j)
        seen[i - j] = int(right[0, 0])
        middle = int(right[0, 2] + left[0, 2]) - SHINGLE_WORDS + 1
        right[:, :2] -= [i, j]
        left[:, :2] -= [len(a) - i, len(b) - j]
        r = l = 0
        more = lambda ends, k: int(np.maximum(ends[1:k + 1, 2] - SHINGLE_WORDS + 1, 0).sum())
        for _ in range(2):
            r = _furthest(right, int(left[l, 0] + left[l, 1]), middle + more(left, l))
            l = _furthest(left, int(right[r, 0] + right[r, 1]), middle + more(right, r))
        match = Match(i - int(left[l, 0]), i + int(right[r, 0]), j - int(left[l, 1]), j + int(right[r, 1]))
        if match.end - match.first >= PASSAGE_WORDS:
            found.append(match)
    return found


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of words that repeat (removed) and those that they repeat (not removed).

    A place without a passage in common gives a row with its ``content`` only.
    """
    for batch in batches:
        rows: list[tuple[int | None, ...]] = []
        for doc, other, places, a, b in zip(*batch.columns[:3], *map(_texts, batch.columns[3:])):
            doc, other = doc.as_py(), other.as_py()
            places = [(x["position"], x["other"], x["content"]) for x in places.as_py()]
            places = [x for x in places if x[0] < len(a) and x[1] < len(b)]
            inside = np.zeros(len(a) + 1, dtype=np.int64)
            for m in matches(a, b, [x[:2] for x in places], doc == other):
                rows += [(doc, m.first, m.end, other, True, None), (other, m.other_first, m.other_end, other, False, None)]
                inside[m.first] += 1
                inside[m.end] -= 1
            inside = np.cumsum(inside)
            rows += [(None,) * 5 + (content,) for content in {c for i, _, c in places if not inside[i]}]
        columns = list(zip(*rows)) or [()] * 6
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.bool_(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                         ["doc_id", "first_word", "end", "original_id", "removed", "content"])


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's spans, joined where they overlap; what is removed doesn't count as an original."""
    for batch in batches:
        rows: list[tuple[int, int, int, int, bool]] = []
        for doc, spans in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            cuts: list[list[int]] = []
            stays: list[list[int]] = []
            for x in sorted(spans, key=lambda x: x["first_word"]):
                own = cuts if x["removed"] else stays
                if own and x["first_word"] < own[-1][1]:
                    own[-1][1:] = [max(own[-1][1], x["end"]), min(own[-1][2], x["original_id"])]
                else:
                    own.append([x["first_word"], x["end"], x["original_id"]])
            rows += [(doc, first, end - first, original, True) for first, end, original in cuts]
            k = 0
            for first, end, original in stays:
                while k < len(cuts) and cuts[k][1] <= first:
                    k += 1
                n = k
                while first < end:
                    stop = min(end, cuts[n][0]) if n < len(cuts) else end
                    if first < stop:
                        rows.append((doc, first, stop - first, original, False))
                    first = cuts[n][1] if n < len(cuts) else end
                    n += 1
        columns = list(zip(*rows)) or [()] * 5
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.bool_()]
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                         ["doc_id", "first_word", "n_words", "original_id", "removed"])


def _repeats(places: DataFrame, texts: DataFrame) -> DataFrame:
    """Compare each place with the first one of equal content, where several documents have it."""
    shared = (places.groupBy("content").agg(F.min(F.struct("doc_id", "position")).alias("at"), F.max("doc_id").alias("last"))
              .where("at.doc_id < last").select("content", "at"))
    shared = stage(shared, "shared")
    pairs = (places.join(shared, "content").where("doc_id <> at.doc_id or position <> at.position")
             .groupBy("doc_id", F.col("at.doc_id").alias("other_id"))
             .agg(F.collect_set(F.struct("position", F.col("at.position").alias("other"), "content")).alias("places")))
    pairs = stage(pairs, "pairs")
    wanted = pairs.select("doc_id").union(pairs.select("other_id")).distinct()
    involved = stage(texts.join(wanted, "doc_id").distinct(), "involved")
    others = involved.select(F.col("doc_id").alias("other_id"), F.col("text").alias("other_text"))
    return stage(pairs.join(involved, "doc_id").join(others, "other_id")
                 .select("doc_id", "other_id", "places", "text", "other_text")
                 .mapInArrow(_compared, "doc_id long, first_word int, end int, original_id long, removed boolean, content long"),
                 "spans")


def _spans(texts: DataFrame) -> DataFrame:
    """All spans of ``texts`` (doc_id, text) that repeat or are repeated, before they are joined."""
    places = stage(texts.mapInArrow(_places, "doc_id long, position int, content long"), "places")
    near = _repeats(places, texts)
    apart = places.join(near.where("content is not null").select("content").distinct(), "content")
    asked = apart.groupBy("doc_id").agg(F.collect_set("content").alias("asked"))
    exact = asked.join(texts, "doc_id").select("doc_id", "asked", "text").mapInArrow(
        _exact_places, "doc_id long, position int, content long")
    rest = _repeats(stage(exact, "exact-places"), texts)
    return near.union(rest).where("doc_id is not null").drop("content")


def _joined(spans: DataFrame) -> DataFrame:
    """Each document's spans, joined where they overlap."""
    # Of spans that begin at one word the longest says all, so a document has no more of them than words.
    longest = spans.groupBy("doc_id", "removed", "first_word").agg(
        F.max("end").alias("end"), F.min("original_id").alias("original_id"))
    return (longest.groupBy("doc_id")
            .agg(F.collect_list(F.struct("first_word", "end", "original_id", "removed")).alias("spans"))
            .mapInArrow(_merged, "doc_id long, first_word int, n_words int, original_id long, removed boolean"))


def _with_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return texts.where("doc_id is not null")


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of words that repeat, exactly or nearly, in several documents.

    Returns ``doc_id``, ``first_word`` (from 0), ``n_words``, ``original_id``
    (the earlier document that has the passage), ``removed`` (false for the
    copy that stays) and ``cluster_id``, the smallest document that chains of
    common passages lead to. Overlapping passages of a document make one span.
    A passage counts from ``PASSAGE_WORDS`` words on, if ``PERCENT`` percent of
    the shingles of both copies are common. Further copies in one document are
    removed too, in the original as well.

    Which copy stays is decided for each passage alone, not for a cluster: a
    cluster may hold several passages, and each of them must stay once.

    Rows without an id, null texts and texts under 25 words have no spans. Of
    rows that repeat an id, all count as one document. Other columns are not
    read.
    """
    spans = _spans(_with_text(docs, id_column, text_column))
    clusters = components(spans.where("removed").select(F.col("doc_id").alias("a"), F.col("original_id").alias("b")))
    return (_joined(spans).join(clusters, F.col("doc_id") == F.col("node"), "left")
            .withColumn("cluster_id", F.coalesce("root", "doc_id")).drop("node", "root"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts without the words of their spans and the space after them."""
    for batch in batches:
        texts: list[str | None] = []
        for part in slices(batch.column(0)):
            start, _, first = word_bounds(part)
            start = np.append(start, len(part.data))
            for row, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                data, at = part.data, int(part.offsets[row])
                stop, kept = int(part.offsets[row + 1]), []
                for span in sorted(batch.column(1)[part.first_row + row].as_py() or [], key=lambda x: x["first_word"]):
                    begin, end = a + span["first_word"], a + span["first_word"] + span["n_words"]
                    kept.append(data[at:max(at, int(start[begin]))].tobytes())
                    at = stop if end >= b else max(at, int(start[end]))
                texts.append(b"".join([*kept, data[at:stop].tobytes()]).decode())
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), *batch.columns[2:]],
                                         ["text", *batch.schema.names[2:]])


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with each repeated passage left in its original only.

    Texts without a repeat stay as they are. A document of which nothing is
    left goes. ``n_chars``, if there is one, is counted again.
    """
    cuts = (_joined(_spans(_with_text(docs, "doc_id", "text"))).where("removed").groupBy("doc_id")
            .agg(F.collect_list(F.struct("first_word", "n_words")).alias("_cuts")))
    rows = docs.join(cuts.hint("shuffle_hash"), "doc_id", "left")
    rest = [c for c in docs.columns if c != "text"]
    changed = rows.where("_cuts is not null").select("text", "_cuts", *rest)
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in ["text", *rest])
    changed = changed.mapInArrow(_cut, schema).where(F.trim("text") != "")
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.where("_cuts is null").select(docs.columns).union(changed.select(docs.columns))


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages that repeat across documents, over the whole documents table."""
    return repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
