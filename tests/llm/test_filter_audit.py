"""The audit of filter orders against the filters applied one after the other."""

from __future__ import annotations

import re
from itertools import permutations

from corpora import ODD, prose

from roadlake.llm.filter_audit import MEASURES, audit_orders, failure_cells

LABELS = "doc_id long, quality int, toxic int"


def _failures(rows):
    """Letters of the filters that each row fails, text by text."""
    out = []
    for i, text, *_ in rows:
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {"A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)),
                 "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, *_ in rows)}
        out.append({letter for letter, fails in tests.items() if fails})
    return out


def _audit(rows, langs, good, toxic):
    """Every order applied to every document."""
    out, fails = {}, _failures(rows)
    for order in map("".join, permutations("ABCDE")):
        for row, lang, failed in zip(rows, langs, fails):
            gone = False
            for step, letter in enumerate(order, 1):
                counts = out.setdefault((lang or "", order, step), dict.fromkeys(MEASURES, 0))
                hit = letter in failed
                counts["removed"] += hit and not gone
                counts["redundant"] += hit and gone
                counts["unique_fails"] += failed == {letter}
                counts["good_lost"] += hit and not gone and row[0] in good
                counts["toxic_lost"] += hit and not gone and row[0] in toxic
                gone = gone or hit
                counts["kept"] += not gone
    for (part, order, step), counts in out.items():
        counts["shapley"] = sum(c["removed"] for (p, o, s), c in out.items() if p == part and o[s - 1] == order[step - 1])
    return out


def test_audit_equals_filters_applied_in_turn(spark):
    plain = prose(1, 250)
    rows = [*ODD, (20, plain), (21, plain), (22, plain), (None, plain), (23, plain + " # sign"), (24, plain.upper()),
            (25, "to be or not " * 90), (26, "SHORT AND LOUD | text"), (27, plain), (28, "")]
    langs = [("en", "fr", None, "")[k % 4] for k in range(len(rows))]
    docs = spark.createDataFrame([(r[0], r[1], lang, k) for k, (r, lang) in enumerate(zip(rows, langs))],
                                 "doc_id long, text string, lang string, digest int")
    labels = spark.createDataFrame([(20, 1, 0), (21, 1, 1), (21, 0, None), (23, 0, 1), (26, None, 1), (None, 1, 1), (6, 1, 0)], LABELS)
    found = {(r.part, r.filter_order, r.step): {m: r[m] for m in (*MEASURES, "shapley")}
             for r in audit_orders(failure_cells(docs, labels)).collect()}
    assert found == _audit(rows, langs, good={20, 21, 6}, toxic={21, 23, 26})


def test_audit_of_nothing(spark, documents):
    assert audit_orders(failure_cells(documents().limit(0), spark.createDataFrame([], LABELS))).count() == 0
    alone = audit_orders(failure_cells(documents((1, prose(2, 300))), spark.createDataFrame([], LABELS))).collect()
    assert len(alone) == 600 and {(r.kept, r.removed, r.shapley) for r in alone} == {(1, 0, 0)}
