"""Overlapping license mentions against a plain comparison of all pairs."""

from __future__ import annotations

import random

from roadlake.llm import licenses

WORDS = ("licensed under the terms of mit license apache version 2 0 gnu general public lesser cc by nc sa bsd 3 clause "
         "new see copying for zlib available https opensource.org/licenses/mit spdx-license-identifier: gpl-3.0").split()


def _not_within_another(text: bytes) -> list[licenses.Mention]:
    found = [licenses.Mention(m.start(), m.end(), rule.label, rule.score, rank)
             for rank, rule in enumerate(licenses.rules()) if all(k in text for k in rule.keywords)
             for m in rule.pattern.finditer(text)]
    order = lambda m: (-m.score, m.start - m.end, m.rank)
    return [m for m in found if not any(
        o.start <= m.start and m.end <= o.end and order(o) < order(m) for o in found)]


def test_suppression_matches_all_pairs():
    draw = random.Random(5)
    total = 0
    for _ in range(400):
        # Made-up word salad, dense in overlapping mentions.
        text = " ".join(draw.choices(WORDS, k=60)) + " licensed under the apache license version 2 0 and the mit license"
        found = licenses.mentions(text.encode())
        assert set(found) == set(_not_within_another(text.encode()))
        total += len(found)
    assert total > 800


def test_a_text_of_very_many_mentions():
    assert len(licenses.mentions(b"released under the mit license. " * 50_000)) == 50_000
