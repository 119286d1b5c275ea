"""Hard negatives against a search of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlake.llm import hard_negatives
from roadlake.llm.hard_negatives import mine_negatives, spanning_tree

ROWS = "vec_id long, label int, embedding array<float>"


def _all_pairs(rows, is_anchor):
    whole = {}
    for i, label, v in sorted((r for r in rows if None not in r and None not in r[2] and all(map(math.isfinite, r[2]))), reverse=True):
        whole[i] = (label, [math.floor(256 * float(np.float32(x))) for x in v])
    out = set()
    for a, (label, v) in whole.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for i, (other, w) in whole.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            hard = [(-s, i) for s, i, same in scored if not same and 80 * -p <= 100 * -s <= 100 * -p][:5]
            out |= {(a, positive, rank, i, -p, s) for rank, (s, i) in enumerate(hard, 1)}
    return out


@pytest.mark.parametrize("chunk, tree", [(4096, 512), (16, 7)])
def test_negatives_equal_search_of_all_pairs(spark, monkeypatch, chunk, tree):
    monkeypatch.setattr(hard_negatives, "CHUNK_ROWS", chunk)
    monkeypatch.setattr(hard_negatives, "TREE_ANCHORS", tree)
    draw = random.Random(5)
    centres = [[draw.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = [(k, draw.randrange(4), [x + draw.gauss(0, .4) for x in draw.choice(centres)]) for k in range(400)]
    rows += [(1000 + k, k % 3, centres[0]) for k in range(60)]  # many equal vectors, so ties
    rows += [(2000, None, centres[1]), (2001, 1, None), (2002, 1, [None] * 8), (2003, 1, [math.nan] * 8), (2004, 2, [math.inf] * 8),
             (None, 1, centres[2]), (2005, 1, []), (2006, 1, centres[3][:5]), (2010, 1, [0.0] * 8), rows[10], (20, 3, centres[4])]
    table = spark.createDataFrame(rows, ROWS)
    found = mine_negatives(table.withColumn("score", F.lit("clash")), table.where("vec_id % 10 = 0")).collect()
    expected = _all_pairs(rows, lambda i: i % 10 == 0)
    assert len(found) == len(expected) > 500 and {tuple(r) for r in found} == expected


def test_very_long_vectors_are_scored_exactly(spark):
    rows = [(10, 1, [2.0 ** 20, 3.0]), (11, 1, [2.0 ** 20, 2.0]), (12, 2, [2.0 ** 20, 1.0]), (13, 2, [2.0 ** 40, 1.0])]
    table = spark.createDataFrame(rows, ROWS)
    assert {tuple(r) for r in mine_negatives(table, table.where("vec_id = 10")).collect()} == _all_pairs(rows[:3], lambda i: i == 10)


def test_no_rows(spark):
    table = spark.createDataFrame([], ROWS)
    assert mine_negatives(table, table).count() == 0


def test_tree_reaches_every_vector_from_the_first():
    values = np.random.default_rng(1).normal(size=(40, 3))
    tree = spanning_tree(values)
    seen = {0}
    for at, parent, distance in tree:
        assert parent in seen and distance == pytest.approx(np.linalg.norm(values[at] - values[parent]), abs=1e-6)
        seen.add(at)
    assert seen == set(range(40))
