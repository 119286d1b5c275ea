"""Benchmark questions in documents, re-parameterised ones included.

Texts are reduced to templates: numbers, names and units of measure become
typed placeholders, so a question that was copied with other values still has
the windows of the original. What the placeholders stand for is then compared:
one value of the question must have one counterpart throughout the copy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.graphs import stage
from roadlake.llm.textarrays import WORD_BYTES, Slice, code_of, lists, sequence_codes, signed, slices, words

WINDOW = 8
LEAST_PLAIN = 5
LEAST_SHARE = 0.5
BLOCK_WINDOWS = 1_000_000

UNITS = """mm cm m km inch inches foot feet ft yard yards mile miles mg g gram grams kg kilogram kilograms ton tons
tonne tonnes ounce ounces oz pound pounds lb lbs ml l litre litres liter liters gallon gallons second seconds sec
minute minutes min hour hours day days week weeks month months year years dollar dollars cent cents euro euros usd eur
percent degree degrees celsius fahrenheit watt watts kw kwh volt volts amp amps hz khz mhz ghz byte bytes kb mb gb tb
kmh mph""".split()
_UNIT_CODES = np.sort(np.array([code_of(unit) for unit in UNITS], dtype=np.uint64))
_STOPS = np.isin(np.arange(256), list(b".!?:"))
NUMBER, NAME, UNIT = np.uint64(1), np.uint64(2), np.uint64(3)


class Reading(NamedTuple):
    """One way to read a text: its words with placeholders, and for each what stood there.

    ``place`` counts the words of the text's first reading, ``word`` those of
    the text. ``opener`` marks names that open a sentence, and ``guess`` those
    of them that the text nowhere shows to be names.
    """

    tokens: np.ndarray
    values: np.ndarray
    place: np.ndarray
    word: np.ndarray
    opener: np.ndarray
    guess: np.ndarray


def _reading(kind: np.ndarray, code: np.ndarray, opener: np.ndarray, guess: np.ndarray) -> Reading:
    """Replace words by the placeholders of their kind; those of one type in a row become one, within a sentence."""
    kept = np.ones(len(kind), dtype=bool)
    kept[1:] = (kind[1:] == 0) | (kind[1:] != kind[:-1]) | opener[1:]
    at = np.flatnonzero(kept)
    value = np.bitwise_xor.reduceat(code, at) if len(at) else code
    own = kind[at]
    return Reading(np.where(own > 0, own, value), np.where(own > 0, value, np.uint64(0)), np.arange(len(at)), at,
                   opener[at], guess[at])


def templates(part: Slice) -> Iterator[list[Reading]]:
    """The readings of each text.

    A word with a digit is a number, a unit is one that follows a number, and
    a name has a capital letter within a sentence. A capital that opens a
    sentence can belong to a name or to any word, so texts with such words
    have a second reading, in which they are names.
    """
    found = words(part, WORD_BYTES)
    digits = np.concatenate([[0], np.cumsum((part.data >= 48) & (part.data < 58))])
    number = digits[found.end] > digits[found.start]
    stops = np.concatenate([[0], np.cumsum(_STOPS[part.data])])
    breaks = np.concatenate([[0], np.cumsum(part.data == 10)])
    head = part.data[found.start]
    second = part.data[np.minimum(found.start + 1, len(part.data) - 1)] if len(head) else head
    # Capitals are A-Z and, of two bytes, the Latin letters from À to Þ.
    capital = ((head >= 65) & (head <= 90)) | ((head == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    before = np.concatenate([[0], found.end[:-1]]) if len(head) else found.end
    # Lines may be wrapped anywhere; only an empty line ends a sentence.
    opens = (stops[found.start] > stops[before]) | (breaks[found.start] > breaks[before] + 1)
    opens[found.first[:-1][found.first[:-1] < len(opens)]] = True
    kind = np.zeros(len(head), dtype=np.uint64)
    kind[capital & ~opens] = NAME
    kind[number] = NUMBER
    unit = _among(found.code, _UNIT_CODES)
    unit[1:] &= number[:-1]
    kind[unit & ~opens] = UNIT
    openers, none = capital & opens & (kind == 0), np.zeros(len(head), dtype=bool)
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        own, code, opener = kind[a:b], found.code[a:b], openers[a:b]
        readings = [_reading(own, code, none[a:b], none[a:b])]
        if opener.any():
            guess = opener & ~_among(code, np.sort(code[own == NAME]))
            other = _reading(np.where(opener, NAME, own), code, opener, guess)
            readings.append(other._replace(place=np.searchsorted(readings[0].word, other.word)))
        yield readings


def _windows(text: Reading, first: bool) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all windows with enough plain words, and where they begin; of later readings, only what is new."""
    codes = sequence_codes(text.tokens, WINDOW)
    if not len(codes):
        return codes, np.empty(0, dtype=np.int64)
    wanted = _inside(text.tokens > UNIT) >= LEAST_PLAIN
    if not first:
        wanted &= _inside(text.opener) > 0
    at = np.flatnonzero(wanted)
    return codes[at], at


def _inside(marked: np.ndarray) -> np.ndarray:
    """How many words of each window are marked."""
    total = np.concatenate([[0], np.cumsum(marked)])
    return total[WINDOW:] - total[:-WINDOW]


def _among(codes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which codes are among the sorted wanted ones."""
    if not len(wanted):
        return np.zeros(len(codes), dtype=bool)
    return wanted[np.minimum(np.searchsorted(wanted, codes), len(wanted) - 1)] == codes


def _window_rows(wanted: np.ndarray | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, template, place, word, sure, slots) of each window, or of those with a wanted template."""
    for batch in batches:
        for part in slices(batch.column(1)):
            rows, codes, places, starts, sure, slots = [], [], [], [], [], []
            for row, readings in enumerate(templates(part), part.first_row):
                for k, text in enumerate(readings):
                    code, at = _windows(text, k == 0)
                    if wanted is not None:
                        hit = _among(code, wanted)
                        code, at = code[hit], at[hit]
                    if len(at):
                        rows += [row] * len(code)
                        codes.append(code), places.append(text.place[at]), starts.append(text.word[at])
                        sure.append(_inside(text.guess)[at] == 0)
                        slots += [text.values[p:p + WINDOW] for p in at.tolist()]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(signed(np.concatenate(codes))),
                     pa.array(np.concatenate(places).astype(np.int32)), pa.array(np.concatenate(starts).astype(np.int32)),
                     pa.array(np.concatenate(sure)), lists(slots)], ["id", "template", "place", "word", "sure", "slots"])


_ROW = "id long, template long, place int, word int, sure boolean, slots array<long>"


class Copy(NamedTuple):
    """Windows of an item found in a document: their places, where the first begins, and what stands for each value."""

    places: set[int]
    first_word: int
    told: dict[int, int]


def _joined(told: dict[int, int], more: Iterable[tuple[int, int]]) -> dict[int, int] | None:
    """Both sets of values together, or nothing if a value would have two counterparts."""
    out = dict(told)
    return out if all(out.setdefault(asked, value) == value for asked, value in more) else None


def _copy(windows: list[dict]) -> Copy | None:
    """The windows found at one offset as a copy, if their values are consistent.

    Windows with a guessed name count where the guess holds: a first word that
    has several counterparts is no name.
    """
    told = _joined({}, ((x["asked"], x["told"]) for w in windows if w["sure"] for x in w["slots"]))
    if told is None:
        return None
    several: dict[int, set[int]] = {asked: {value} for asked, value in told.items()}
    for w in windows:
        for x in w["slots"]:
            several.setdefault(x["asked"], set()).add(x["told"])
    used = [w for w in windows if w["sure"] or all(len(several[x["asked"]]) == 1 for x in w["slots"])]
    if not used:
        return None
    return Copy({w["place"] for w in used}, min(w["word"] for w in used),
                {x["asked"]: x["told"] for w in used for x in w["slots"]})


def _best_copy(windows: list[dict], size: int) -> tuple[float, int, bool] | None:
    """Share, first word and exactness of the best copy of an item with ``size`` windows in one document."""
    if len({w["place"] for w in windows}) < size * LEAST_SHARE:
        return None
    by_shift: dict[int, list[dict]] = {}
    for w in windows:
        by_shift.setdefault(w["shift"], []).append(w)
    copies = {shift: copy for shift, own in sorted(by_shift.items()) if (copy := _copy(own))}
    joined = {}
    for shift, copy in copies.items():
        # A word more or less moves all that follow it, so what stands at near offsets belongs to the same copy.
        near = sorted((s for s in copies if 0 < abs(s - shift) <= size), key=lambda s: (abs(s - shift), s))
        for other in near:
            told = _joined(copy.told, copies[other].told.items())
            if told is not None:
                copy = Copy(copy.places | copies[other].places, min(copy.first_word, copies[other].first_word), told)
        joined[shift] = copy
    copies = joined
    best = max(((len(c.places) / size, all(a == b for a, b in c.told.items()), -c.first_word) for c in copies.values()),
               default=(0.0, False, 0))
    return (best[0], -best[2], best[1]) if best[0] >= LEAST_SHARE else None


def _copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, item_id, share, first_word, exact) of the pairs whose windows make a copy."""
    for batch in batches:
        found = [_best_copy(windows.as_py(), size.as_py()) for windows, size in zip(batch.column(2), batch.column(3))]
        at = pa.array([k for k, x in enumerate(found) if x], pa.int64())
        share, first, exact = zip(*filter(None, found)) if len(at) else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(at), batch.column(1).take(at), pa.array(share, pa.float64()),
             pa.array(first, pa.int32()), pa.array(exact, pa.bool_())],
            ["doc_id", "item_id", "share", "first_word", "exact"])


def find_questions(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that contain a benchmark item, word for word or with other values.

    Returns ``doc_id``, ``item_id``, ``share`` (of the item's windows that the
    document has in place), ``first_word`` (where the copy begins) and
    ``exact`` (whether all values are the item's own). A copy counts from a
    share of ``LEAST_SHARE`` on and if its values are consistent. Words may be
    put in or left out, as long as its parts lie no further apart than the
    item is long.

    The benchmark's templates are looked up in all documents, in blocks of a
    bounded number of windows, so only a block at a time is sent out.

    Null texts and ids find nothing, nor do items with no window of
    ``WINDOW`` words of which ``LEAST_PLAIN`` are plain. Rows that repeat an id
    count as one document or item. Other columns are not read.
    """
    items = (benchmark.select(F.col("item_id").cast("long").alias("id"), "text").where("id is not null").distinct()
             .mapInArrow(lambda batches: _window_rows(None, batches), _ROW))
    items = stage(items, "items")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null")
    blocks = max(1, -(-items.count() // BLOCK_WINDOWS))
    hits = []
    for block in range(blocks):
        own = items.where(F.pmod("template", F.lit(blocks)) == block).select("template").distinct().toArrow()
        wanted = np.sort(own.column("template").to_numpy().view(np.uint64))
        hits.append(texts.mapInArrow(lambda batches, wanted=wanted: _window_rows(wanted, batches), _ROW))
    found = hits[0]
    for more in hits[1:]:
        found = found.union(more)

    pairs = found.alias("d").join(items.alias("i"), "template").select(
        F.col("d.id").alias("doc_id"), F.col("i.id").alias("item_id"), F.struct(
            "i.place", "d.word", "i.sure", (F.col("d.place") - F.col("i.place")).alias("shift"),
            F.filter(F.arrays_zip(F.col("i.slots").alias("asked"), F.col("d.slots").alias("told")),
                     lambda x: x["asked"] != 0).alias("slots")).alias("window"))
    sizes = items.groupBy(F.col("id").alias("item_id")).agg(F.count_distinct("place").alias("all"))
    return (pairs.groupBy("doc_id", "item_id").agg(F.collect_set("window").alias("windows")).join(sizes, "item_id")
            .select("doc_id", "item_id", "windows", "all")
            .mapInArrow(_copies, "doc_id long, item_id long, share double, first_word int, exact boolean"))


def without_questions(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item."""
    return docs.join(find_questions(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")


def document_questions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in the whole documents table."""
    return find_questions(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
