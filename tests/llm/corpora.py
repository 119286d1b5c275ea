"""Made-up texts for the tests."""

from __future__ import annotations

import random


def prose(seed: int, n: int) -> str:
    """Made-up words, different for every seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghijklmnoprstuvw") for _ in range(draw.randint(2, 9))) for _ in range(n))


#: Rows that no operator may fail on: no text, no words, one word, no id, a repeated row, a very long text.
ODD = [(1, None), (2, ""), (3, " \t\n "), (4, "word"), (None, "without an id " * 20), (6, "repeated row " * 30),
       (6, "repeated row " * 30), (7, prose(7, 60_000)), (8, "émigré Ünïcode ñandú " * 12, None)]
