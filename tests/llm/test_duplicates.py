"""Near duplicates and repeated passages against brute force."""

from __future__ import annotations

import random

from corpora import ODD, prose

from roadlake.llm.jaccard_join import one_of_each, similar_texts
from roadlake.llm.passages import repeated_passages, without_repeats


def _sets(rows):
    out = {}
    for i, text, *_ in rows:
        w = (text or "").lower().split()
        out[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    return out


def _components(rows):
    """Smallest id reachable over all pairs with a similarity of 0.8."""
    sets = _sets(rows)
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if sets[a] and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def _variants(seed, base, n, edits):
    """Copies of a text with a few words replaced or left out."""
    draw, out = random.Random(seed), []
    for _ in range(n):
        w = base.split()
        for _ in range(draw.randint(0, edits)):
            at = draw.randrange(len(w))
            w[at:at + 1] = [] if draw.random() < 0.5 else [prose(draw.random(), 1)]
        out.append(" ".join(w))
    return out


def test_components_equal_brute_force(documents):
    texts = _variants(1, prose(1, 150), 60, 6) + _variants(2, prose(2, 12), 20, 1) + _variants(3, prose(3, 700), 20, 20)
    texts += [prose(100 + k, 5 + 7 * k) for k in range(30)] + ["same short text"] * 3 + ["Same SHORT text"]
    rows = list(enumerate(texts))
    random.Random(5).shuffle(rows)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(documents(*rows)).collect()}
    sets, expected = _sets(rows), _components(rows)
    assert found == {i: (len(sets[i]), expected[i]) for i in expected}


def test_odd_rows_link_with_nothing(documents):
    found = similar_texts(documents(*ODD)).collect()
    assert len(found) == len(ODD)
    by_id = {r.doc_id: r for r in found}
    assert [by_id[i].n_shingles for i in (1, 2, 3, 4)] == [0, 0, 0, 1]
    assert all(by_id[i].component_id == i for i in (1, 2, 3, 4, 6, 7, 8))
    assert similar_texts(documents(*ODD).limit(0)).count() == 0


def test_one_document_of_each_group_stays(documents):
    text = prose(9, 80)
    kept = one_of_each(documents((5, text), (3, text), (3, text), (4, prose(4, 50)), (None, text))).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept) == [(False, 3), (False, 4), (True, 0)]


def test_pasted_passage_is_found_and_cut(documents):
    passage = prose(20, 55)
    rows = [(k, f"{prose(30 + k, 20 + 3 * k)} {passage} {prose(60 + k, 31)}") for k in range(6)]
    clean = [(100 + k, prose(200 + k, 90)) for k in range(5)]
    docs = documents(*rows, *clean)
    spans = repeated_passages(docs).collect()
    assert {r.doc_id for r in spans} == set(range(6))
    assert {r.doc_id for r in spans if r.removed} == {1, 2, 3, 4, 5} and {r.original_id for r in spans} == {0}
    texts = {r.doc_id: r.text for r in without_repeats(docs).collect()}
    assert {i: texts[i] for i, _ in clean} == dict(clean) and texts[0] == rows[0][1]
    for i, text in rows[1:]:
        left = texts[i].split()
        assert len(text.split()) - 55 <= len(left) < len(text.split()) and set(left) <= set(text.split())


def test_every_copy_of_a_passage_goes_whole(documents):
    passage, apart = prose(20, 50), [prose(300 + k, 40) for k in range(8)]
    rows = [(0, f"{apart[0]} {passage} {apart[1]} {passage}"), (1, f"{apart[2]} {passage} {apart[3]} {passage} {apart[4]}"),
            (2, f"{passage} {apart[5]}"), (3, f"{apart[6]} {passage}")]
    texts = {r.doc_id: r.text.split() for r in without_repeats(documents(*rows)).collect()}
    assert texts == {0: f"{apart[0]} {passage} {apart[1]}".split(), 1: " ".join(apart[2:5]).split(),
                     2: apart[5].split(), 3: apart[6].split()}


def test_a_changed_word_does_not_hide_a_passage(documents):
    rows, rests = [], {}
    for k in range(40):
        passage, rest = prose(400 + k, 60).split(), prose(600 + k, 30)
        rows.append((k, f"{prose(500 + k, 30)} {' '.join(passage)}"))
        # The changed word moves from the sixth place to the sixth last.
        at = 5 + k * 49 // 39
        passage[at:at + 1] = [["changed"], [], [passage[at], "added"]][k % 3]
        rows.append((100 + k, f"{rest} {' '.join(passage)}"))
        rests[100 + k] = rest.split()
    texts = {r.doc_id: r.text.split() for r in without_repeats(documents(*rows)).collect()}
    assert {i: texts[i] for i in rests} == rests


def test_passages_of_odd_rows(documents):
    assert repeated_passages(documents(*ODD)).count() == 0
    kept = without_repeats(documents(*ODD))
    assert kept.count() == len(ODD) and kept.columns == documents(*ODD).columns
    assert without_repeats(documents(*ODD).limit(0)).count() == 0


def test_parts_in_earlier_documents_do_not_hide_near_copies(documents):
    passage = prose(700, 60).split()
    parts = [(k, f"{prose(710 + k, 20)} {' '.join(passage[at:at + 24])} {prose(760 + k, 20)}")
             for k, at in enumerate(range(0, 37, 3))]
    copies = []
    for k in range(100):
        text = list(passage)
        text[k * 59 // 99] = f"changed{k}"
        copies.append((100 + k, f"{prose(800 + k, 30)} {' '.join(text)} {prose(900 + k, 30)}"))
    spans = repeated_passages(documents(*parts, *copies)).collect()
    cut = {r.doc_id: r for r in spans if r.removed}
    assert set(cut) == set(range(101, 200)) and {r.cluster_id for r in spans} == {100}
    assert sum(r.n_words >= 50 for r in cut.values()) >= 90


def _repeated_words(rows):
    """Places of words in a run of 25 that an earlier document has too, by comparing all runs."""
    runs = {i: [tuple(text.split()[j:j + 25]) for j in range(len(text.split()) - 24)] for i, text in rows}
    out = set()
    for i, own in runs.items():
        earlier = {run for other, found in runs.items() if other < i for run in found}
        out |= {(i, k) for j, run in enumerate(own) if run in earlier for k in range(j, j + 25)}
    return out


def test_spans_hold_all_that_brute_force_finds(documents):
    draw = random.Random(11)
    blocks = [prose(1000 + k, draw.randint(8, 70)) for k in range(25)]
    rows, own = [], {}
    for i in range(60):
        parts = [(b, False) for b in draw.sample(blocks, 4)]
        parts.insert(draw.randint(0, 4), (prose(2000 + i, 40), True))
        rows.append((i, " ".join(text for text, _ in parts)))
        own[i] = [k for k, mine in enumerate(mine for text, mine in parts for _ in text.split()) if mine]
    removed = {(r.doc_id, k) for r in repeated_passages(documents(*rows)).collect() if r.removed
               for k in range(r.first_word, r.first_word + r.n_words)}
    assert _repeated_words(rows) <= removed
    assert not removed & {(i, k) for i, places in own.items() for k in places}
