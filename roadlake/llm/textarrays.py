"""Words and word shingles of Arrow text columns as numpy arrays.

Texts are read from the column's own buffers, a slice of whole rows at a
time, so the cost is a few array passes per byte and memory stays bounded by
the slice (or by one text, when a text is longer than a slice).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

# Bytes of a word: all but ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

# Bytes of a word that punctuation ends too: letters, digits and all characters beyond ASCII.
WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[48:58] = WORD_BYTES[65:91] = WORD_BYTES[97:123] = WORD_BYTES[128:] = True

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that near inputs give unrelated outputs."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _letters() -> np.ndarray:
    codes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    codes[65:91] = codes[97:123]  # A-Z count as a-z
    return codes


_LETTERS = _letters()
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power(which: str, n: int) -> np.ndarray:
    """Powers of the hash base (or of its inverse) for n byte positions."""
    if len(_powers[which]) < n:
        factor = _BASE if which == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(n, SLICE_BYTES * 2), factor, dtype=np.uint64)
        steps[0] = 1
        _powers[which] = np.cumprod(steps, dtype=np.uint64)
    return _powers[which][:n]


class Slice(NamedTuple):
    """Consecutive rows of a text column: their bytes and where each row begins and ends."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into runs of whole rows of about ``limit`` bytes; null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        last = min(max(last, row + 1), len(column))
        yield Slice(row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row])
        row = last


class Words(NamedTuple):
    """Words of a slice: byte positions, 64-bit codes, and the index of each row's first word (one more at the end)."""

    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray


def word_bounds(part: Slice, inside: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of ``inside`` bytes, never across rows, and each row's first run."""
    n = len(part.data)
    kept = inside[part.data]
    before, after = np.zeros(n, dtype=bool), np.zeros(n, dtype=bool)
    before[1:], after[:-1] = kept[:-1], kept[1:]
    heads = part.offsets[:-1][part.offsets[:-1] < n]
    before[heads] = False
    after[heads[heads > 0] - 1] = False
    start, end = np.flatnonzero(kept & ~before), np.flatnonzero(kept & ~after) + 1
    return start, end, np.searchsorted(start, part.offsets)


def words(part: Slice, inside: np.ndarray = NOT_SPACE, letters: np.ndarray = _LETTERS) -> Words:
    """Words of a slice; equal words have equal codes, A-Z counting as a-z."""
    start, end, first = word_bounds(part, inside)
    if not len(start):
        return Words(start, end, np.empty(0, dtype=np.uint64), first)
    total = letters[part.data]
    total *= _power("up", len(total))
    np.cumsum(total, out=total)
    code = total[end - 1] - np.where(start > 0, total[start - 1], np.uint64(0))
    return Words(start, end, mixed(code * _power("down", len(total))[start]), first)


def code_of(word: str) -> int:
    """The code that ``words`` gives to one word."""
    data = np.frombuffer(word.encode(), dtype=np.uint8)
    return int(words(Slice(0, data, np.array([0, len(data)])), np.ones(256, dtype=bool)).code[0])


def sequence_codes(code: np.ndarray, size: int) -> np.ndarray:
    """One code for every ``size`` consecutive word codes."""
    n = len(code) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = code[:n].copy()
    for j in range(1, size):
        out *= _STEP
        out += code[j:n + j]
    return mixed(out + np.uint64(size))


def shingle_sets(found: Words, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each row, its sorted distinct shingles; a shorter text is one shingle, an empty one has none."""
    runs = sequence_codes(found.code, size)
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        if b - a >= size:
            yield np.unique(runs[a:b - size + 1])
        else:
            yield sequence_codes(found.code[a:b], max(1, b - a))


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return np.ascontiguousarray(values, dtype=np.uint64).view(np.int64)


def lists(parts: list[np.ndarray]) -> pa.ListArray:
    """An Arrow column with one list of longs for each array."""
    ends = np.zeros(len(parts) + 1, dtype=np.int32)
    np.cumsum([len(p) for p in parts], out=ends[1:])
    flat = np.concatenate(parts) if parts else np.empty(0, dtype=np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(signed(flat)))
