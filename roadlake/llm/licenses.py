"""License mentions in texts, found by ordered signature rules."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.textarrays import WORD_BYTES, slices, word_bounds

_GAP = rb"[\x00-\x2f\x3a-\x60\x7b-\x7f]+"
_BEFORE, _AFTER = rb"(?<![0-9a-z\x80-\xff])", rb"(?![0-9a-z\x80-\xff])"

# Phrases that always count, by label.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

# label | words of the name, "?" after optional ones, "/" between choices | identifier in SPDX tags | path of its text
LICENSES = """
mit | mit | mit | opensource.org/licenses/mit
apache-2 | apache software? license? version? 2/v2 0? | apache-2.0 | apache.org/licenses/license-2.0
apache-1.1 | apache software? license? version? 1 1 | apache-1.1 | apache.org/licenses/license-1.1
gpl-2 | gnu general public license? version?/v? 2/v2 0? | gpl-2.0 | gnu.org/licenses/old-licenses/gpl-2.0
gpl-3 | gnu general public license? version?/v? 3/v3 0? | gpl-3.0 | gnu.org/licenses/gpl-3.0
gpl | gnu general public | gpl | gnu.org/licenses/gpl.
lgpl-2.1 | gnu lesser general public license? version? 2/v2 1 | lgpl-2.1 | gnu.org/licenses/old-licenses/lgpl-2.1
lgpl-3 | gnu lesser general public license? version? 3/v3 0? | lgpl-3.0 | gnu.org/licenses/lgpl-3.0
lgpl | gnu lesser/library general public | lgpl | gnu.org/licenses/lgpl.
agpl-3 | gnu affero general public license? version? 3/v3 0? | agpl-3.0 | gnu.org/licenses/agpl-3.0
gfdl | gnu free documentation | gfdl-1.3 | gnu.org/licenses/fdl
bsd-2 | bsd 2 clause | bsd-2-clause | opensource.org/licenses/bsd-2-clause
bsd-2 | simplified bsd | bsd-2-clause-views | opensource.org/license/bsd-2-clause
bsd-3 | bsd 3 clause | bsd-3-clause | opensource.org/licenses/bsd-3-clause
bsd-3 | new/modified/revised bsd | bsd-3-clause-clear | opensource.org/license/bsd-3-clause
bsd-4 | original bsd | bsd-4-clause | spdx.org/licenses/bsd-4-clause
isc | isc | isc | opensource.org/licenses/isc
mpl-2 | mozilla public license? version? 2/v2 0? | mpl-2.0 | mozilla.org/mpl/2.0
mpl-1.1 | mozilla public license? version? 1/v1 1 | mpl-1.1 | mozilla.org/mpl/1.1
epl-2 | eclipse public license? version? 2/v2 0? | epl-2.0 | eclipse.org/legal/epl-2.0
epl-1 | eclipse public license? version? 1/v1 0? | epl-1.0 | eclipse.org/legal/epl-v10
cddl | common development and distribution | cddl-1.0 | opensource.org/licenses/cddl
eupl | european union public | eupl-1.2 | eupl.eu
artistic-2 | artistic license? 2 0? | artistic-2.0 | perlfoundation.org/artistic-license-2-0
boost | boost software | bsl-1.0 | boost.org/license_1_0
zlib | zlib | zlib | zlib.net/zlib_license
unlicense | unlicense | unlicense | unlicense.org
wtfpl | do what the fuck you want to public | wtfpl | wtfpl.net
postgresql | postgresql | postgresql | opensource.org/licenses/postgresql
python | python software foundation | psf-2.0 | docs.python.org/3/license
ofl | sil open font | ofl-1.1 | scripts.sil.org/ofl
odbl | open database | odbl-1.0 | opendatacommons.org/licenses/odbl
odc-by | open data commons attribution | odc-by-1.0 | opendatacommons.org/licenses/by
cc0 | cc0/cc 0? universal? | cc0-1.0 | creativecommons.org/publicdomain/zero
cc-by-nc-nd | cc/commons by/attribution nc/noncommercial nd/noderivatives | cc-by-nc-nd-4.0 | creativecommons.org/licenses/by-nc-nd
cc-by-nc-sa | cc/commons by/attribution nc/noncommercial sa/sharealike | cc-by-nc-sa-4.0 | creativecommons.org/licenses/by-nc-sa
cc-by-nc | cc/commons by/attribution nc/noncommercial | cc-by-nc-4.0 | creativecommons.org/licenses/by-nc/
cc-by-nd | cc/commons by/attribution nd/noderivatives | cc-by-nd-4.0 | creativecommons.org/licenses/by-nd
cc-by-sa | cc/commons by/attribution sa/sharealike | cc-by-sa-4.0 | creativecommons.org/licenses/by-sa
cc-by | cc/commons by/attribution | cc-by-4.0 | creativecommons.org/licenses/by/
"""

# Wordings around a name or identifier, the surest first: score, keyword that the text must hold, pattern.
# {full} is a name that holds the word "license" itself.
WORDINGS = [
    (1.0, b"spdx", rb"spdx license identifier {tag}"),
    (0.95, b"licen", rb"(?:licensed|released|distributed|available|provided|published|is) under (?:the )?(?:terms of )?"
                     rb"(?:the )?{name}(?: (?:public )?licen[sc]e)?"),
    (0.9, b"://", rb"https? (?:www )?{path}"),
    (0.88, b"licen", rb"(?:the )?{full}"),
    (0.85, b"licen", rb"licen[sc]e {name}"),
    (0.8, b"licen", rb"(?:the )?{name} (?:public )?licen[sc]e"),
    (0.7, b"copying", rb"(?:see )?copying (?:for )?(?:the )?{name}"),
]

# Sentences of the licenses themselves and of the headers that they ask for: label | score | keyword | words, "?" after
# optional ones and "/" between choices. A longer sentence with a higher score hides a shorter one within it.
TEXTS = """
mit | 0.92 | hereby | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction
ncsa | 0.92 | hereby | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software without restriction
boost | 0.92 | hereby | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
ofl | 0.92 | hereby | permission is hereby granted free of charge to any person obtaining a copy of the font software
mit | 0.6 | hereby | permission is hereby granted free of charge
bsd | 0.75 | redistribution | redistribution and use in source and binary forms
bsd-3 | 0.9 | endorse | neither the name of the copyright holder/owner nor the names of its contributors may be used to endorse or promote products derived from this software
bsd-4 | 0.9 | advertising | all advertising materials mentioning features or use of this software must display the following acknowledgement/acknowledgment
isc | 0.9 | hereby | permission to use copy modify and or? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice
0bsd | 0.85 | hereby | permission to use copy modify and or? distribute this software for any purpose with or without fee is hereby granted
postgresql | 0.9 | hereby | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
zlib | 0.9 | misrepresented | the origin of this software must not be misrepresented you must not claim that you wrote the original software
apache-2 | 0.9 | contributor | subject to the terms and conditions of this license each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
apache-2 | 0.8 | unless | unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis
gpl-3 | 0.9 | copyleft | the gnu general public license is a free copyleft license for software and other kinds of works
gpl-2 | 0.97 | redistribute | redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either? version 2
gpl-3 | 0.97 | redistribute | redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either? version 3
lgpl-2.1 | 0.97 | redistribute | redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either? version 2 1
lgpl-3 | 0.97 | redistribute | redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either? version 3
agpl-3 | 0.97 | redistribute | redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either? version 3
mpl-2 | 0.97 | source | this source code form is subject to the terms of the mozilla public license v 2 0
epl-2 | 0.9 | accompanying | the accompanying program is provided under the terms of this eclipse public license
unlicense | 0.9 | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | 0.9 | verbatim | everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed as long as the name is changed
cc0 | 0.9 | deed | the person who associated a work with this deed has dedicated the work to the public domain
"""


@dataclass(frozen=True)
class Rule:
    """One signature: it is tried where all its keywords occur, and ranks by its place in the list."""

    label: str
    score: float
    keywords: tuple[bytes, ...]
    pattern: re.Pattern[bytes]


@dataclass(frozen=True)
class Mention:
    """A stretch of a text that a rule recognised, in bytes."""

    start: int
    end: int
    label: str
    score: float
    rank: int


def _name_pattern(name: str) -> bytes:
    """Words with choices and optional words as a pattern; the gaps before optional words are optional too."""
    out = b""
    for word in name.split():
        choice = b"(?:" + b"|".join(re.escape(w.rstrip("?").encode()) for w in word.split("/")) + b")"
        gap = _GAP if out else b""
        out += b"(?:" + gap + choice + b")?" if "?" in word else gap + choice
    return out


def _plain(text: str) -> bytes:
    return _GAP.join(re.findall(rb"[0-9a-z]+", text.encode()))


@cache
def rules() -> tuple[Rule, ...]:
    """All signatures: those of names by wording and then in the order of the license list, and those of texts."""
    found = []
    for score, keyword, wording in WORDINGS:
        for line in LICENSES.strip().splitlines():
            label, name, tag, path = (x.strip() for x in line.split("|"))
            needed = {"{tag}": tag, "{path}": path, "{name}": name, "{full}": name.replace("license?", "license")}
            part = next(k for k in needed if k.encode() in wording)
            named = part in ("{name}", "{full}")
            if part == "{full}" and "license?" not in name:
                continue
            inner = _name_pattern(needed[part]) if named else _plain(needed[part])
            first = re.split(r"[^0-9a-z]", needed[part])[0] if "/" not in name.split()[0] or not named else ""
            pattern = wording.replace(b" ", _GAP).replace(b")?" + _GAP, b")?")
            pattern = pattern.replace(part.encode(), inner)
            found.append(Rule(label, score, tuple(k for k in (keyword, first.encode()) if k),
                              re.compile(_BEFORE + pattern + _AFTER)))
    for line in TEXTS.strip().splitlines():
        label, sure, keyword, sentence = (x.strip() for x in line.split("|"))
        found.append(Rule(label, float(sure), (keyword.encode(),),
                          re.compile(_BEFORE + _name_pattern(sentence) + _AFTER)))
    return tuple(found)


@cache
def _keywords() -> tuple[bytes, ...]:
    """The first keyword of every signature: a text without any of them has no mention."""
    return tuple(dict.fromkeys(rule.keywords[0] for rule in rules()))


@cache
def _phrases() -> tuple[tuple[str, bytes, re.Pattern[bytes]], ...]:
    return tuple((label, max(phrase.split(), key=len).encode() if " by " not in phrase else phrase.split()[0].encode(),
                  re.compile(_BEFORE + _GAP.join(phrase.encode().split()) + _AFTER)) for label, phrase in PHRASES.items())


def phrase_places(text: bytes) -> list[tuple[int, str]]:
    """Where the fixed phrases stand in a lower-case text."""
    return [(m.start(), label) for label, keyword, pattern in _phrases() if keyword in text
            for m in pattern.finditer(text)]


def mentions(text: bytes) -> list[Mention]:
    """License mentions of a lower-case text.

    Every rule whose keywords occur is run. A mention that lies within that of
    an earlier rule, or within a longer one of the same wording, is dropped.
    """
    if not any(keyword in text for keyword in _keywords()):
        return []
    present = cache(lambda keyword: keyword in text)
    found = [Mention(m.start(), m.end(), rule.label, rule.score, rank) for rank, rule in enumerate(rules())
             if all(map(present, rule.keywords)) for m in rule.pattern.finditer(text)]
    # In this order, whatever contains a mention comes before it; furthest holds how far each wording has reached.
    found.sort(key=lambda m: (m.start, -m.end, -m.score, m.rank))
    furthest: dict[float, int] = {}
    kept = []
    for one in found:
        if all(end < one.end for score, end in furthest.items() if score >= one.score):
            kept.append(one)
        furthest[one.score] = max(one.end, furthest.get(one.score, 0))
    return kept


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for part in slices(batch.column(1)):
            start, _, first = word_bounds(part, WORD_BYTES)
            text = part.data.tobytes().lower()
            for row, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                begin, end = part.offsets[row], part.offsets[row + 1]
                own = text[begin:end]
                word = lambda at: int(np.searchsorted(start, begin + at, side="right")) - 1 - a
                places = [{"word": word(at), "label": label} for at, label in phrase_places(own)]
                found = [{"first_word": word(m.start), "last_word": word(m.end - 1), "label": m.label,
                          "score": m.score} for m in mentions(own)]
                rows.append((b - a, places, found))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([r[0] for r in rows], pa.int64()),
             pa.array([r[1] for r in rows], pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))),
             pa.array([r[2] for r in rows], pa.list_(pa.struct(
                 [("first_word", pa.int64()), ("last_word", pa.int64()), ("label", pa.string()),
                  ("score", pa.float64())])))], ["doc_id", "n_words", "phrases", "mentions"])


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fixed phrases and rule mentions of every text, with the words (from 0) where they stand.

    A-Z count as a-z. Null and empty texts have no words and no mentions; rows
    with null or repeated ids are scanned like any other. Other columns are
    not read.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(
        _scanned, "doc_id long, n_words long, phrases array<struct<word: long, label: string>>, "
        "mentions array<struct<first_word: long, last_word: long, label: string, score: double>>")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License labels of every document of the documents table."""
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    found = scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    sure = F.when(F.size("phrases") > 0, 1.0).otherwise(0.0)
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        joined("phrases.label").alias("base_labels"),
        joined(F.concat("phrases.label", "mentions.label")).alias("labels"),
        F.greatest(sure, F.coalesce(F.array_max("mentions.score"), F.lit(0.0))).alias("score"))
