"""Mixing, rules, licenses, benchmark search, quotations and URL lists on rows with known answers."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest
from corpora import ODD, prose

from roadlake.llm.licenses import mentions, phrase_places, rules, scan_licenses
from roadlake.llm.line_rules import check_documents
from roadlake.llm.mixture import mix_sources, mixed_documents
from roadlake.llm.quality import good_documents
from roadlake.llm.quotations import link_conversations, reply_links
from roadlake.llm.templates import find_questions, without_questions
from roadlake.llm.url_lists import check_captures


def test_mix_meets_its_targets(spark):
    # Sources a, b, c and null weigh 1, 2, 3 and 1; b is too small for its share.
    rows = [(k, s, 10 + k % 7) for k, s in enumerate(["a"] * 400 + ["b"] * 40 + ["c"] * 300 + [None] * 200)]
    out = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, words int"), "words").collect()
    assert len(out) == len(rows) and max(r.copies for r in out) <= 3
    total, by = sum(r[2] for r in rows), {r.source: r for r in out}
    assert sum(r.target for r in by.values()) == pytest.approx(total)
    assert by["b"].target == 3 * by["b"].source_size
    assert by["c"].target == pytest.approx(3 * by["a"].target) and by[None].target == pytest.approx(by["a"].target)
    taken = collections.Counter()
    for r in out:
        taken[r.source] += r.copies * r.size
    assert all(abs(taken[s] - r.target) <= 40 for s, r in by.items())


def test_mix_of_odd_rows(documents):
    docs = documents(*ODD)
    assert mixed_documents(docs).columns == [*docs.columns, "copy"]
    assert sorted(map(str, mixed_documents(docs).collect())) == sorted(map(str, mixed_documents(docs).collect()))
    assert mixed_documents(docs.limit(0)).count() == 0


def test_columns_with_clashing_names_stay(spark, documents):
    docs = documents(*[(k, prose(k, 20)) for k in range(20)]).selectExpr("*", "7 as size", "8 as score", "9 as copy")
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and {(r.size, r.score, r.copy) for r in mixed.collect()} == {(7, 8, 1)}
    good = good_documents(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert sorted(good.columns) == sorted(docs.columns) and {r.score for r in good.collect()} == {8}


def _measures(text):
    """The text measures, counted word by word."""
    w = (text or "").split()
    windows = collections.Counter(tuple(w[j:j + 5]) for j in range(len(w) - 4))
    inside = {k for j in range(len(w) - 4) if windows[tuple(w[j:j + 5])] > 1 for k in range(j, j + 5)}
    lines = [line for line in (text or "").split("\n") if line.split()]
    return (len(w), sum(map(len, w)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(inside))


def test_text_rules(documents):
    phrase = "one two three four five six seven eight"
    rows = [(1, f"{phrase} x {phrase} y {phrase}"), (2, "a b " * 40), (3, "# $ | <tag>\nline\nline\n \nother"),
            (4, prose(4, 300)), *[(10 + i, r[1]) for i, r in enumerate(ODD)]]
    out = {r.doc_id: r for r in check_documents(documents(*rows)).collect()}
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {i: tuple(out[i][n] for n in names) for i, _ in rows} == {i: _measures(text) for i, text in rows}
    assert out[4].kept and not out[2].kept and not out[10].kept


def test_common_lines_deplete_a_document(documents):
    menu = "home about contact imprint privacy terms login register search help"
    rows = [(k, f"{menu}\n{prose(k, 60)}") for k in range(30)] + [(99, f"{menu}\nonly this")]
    out = {r.doc_id: r for r in check_documents(documents(*rows)).collect()}
    assert not out[99].kept and not out[99].base_failed and out[99].clean_text == "only this"
    assert all(out[k].kept and menu not in out[k].clean_text for k in range(30))


def test_a_line_is_common_on_a_large_host_too(documents):
    menu = "home about contact imprint privacy terms login register search help"
    rows = [(k, f"{menu}\n{menu}\nonly {k}") for k in range(12)] + [(100 + k, prose(k, 12)) for k in range(1300)]
    out = {r.doc_id: r for r in check_documents(documents(*rows, rows[3])).collect()}
    assert all(out[k].common_chars == 2 * len(menu) + len(f"only {k}") and not out[k].kept for k in range(12))
    assert all(out[100 + k].common_chars == 0 for k in range(1300))


@pytest.mark.parametrize("text,labels", [
    ("Released under the MIT License.", {"mit"}), ("SPDX-License-Identifier: BSD-3-Clause", {"bsd-3"}),
    ("licensed under the GNU General Public License, version 3", {"gpl-3"}),
    ("see https://creativecommons.org/licenses/by-nc-sa/4.0/", {"cc-by-nc-sa"}), ("fahren Sie mit der License", set()),
    ("The MIT License", {"mit"}), ("the BSD 3-Clause license", {"bsd-3"}), ("the Mozilla Public License", set()),
    ("GNU General Public License, version 2", {"gpl-2"}), ("the submit license", set())])
def test_license_rules(text, labels):
    assert len(rules()) >= 200
    assert {m.label for m in mentions(text.lower().encode())} == labels


@pytest.mark.parametrize("text,labels", [
    ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
     "documentation files (the \"Software\"), to deal\nin the Software without restriction, including", {"mit"}),
    ("Permission is hereby granted, free of charge", {"mit"}),
    ("Permission is hereby granted, free of charge, to any person or organization\nobtaining a copy of the software and "
     "accompanying documentation covered by\nthis license", {"boost"}),
    ("# Redistribution and use in source and binary forms, with or without\n# modification, are permitted", {"bsd"}),
    ("you can redistribute it and/or modify it under the terms of the GNU General Public License as published by\n"
     "the Free Software Foundation, either version 3 of the License", {"gpl-3"}),
    ("Permission is granted to use the free source of water", set())])
def test_license_texts_without_a_name(text, labels):
    assert {m.label for m in mentions(text.lower().encode())} == labels


def test_phrase_words_stand_together(documents):
    assert phrase_places(b"xcc by nc cc-by-nc ccc by nc") == [(10, "cc-by-nc")]
    (row,) = scan_licenses(documents((1, "Émile: Apache License, Version 2.0"))).collect()
    assert row.n_words == 6 and [(p.word, p.label) for p in row.phrases] == [(1, "apache-2")]
    assert scan_licenses(documents(*ODD)).count() == len(ODD)


def test_changed_values_do_not_hide_a_question(spark, documents):
    ask = ("{} has {} apples and gives {} km of string to a friend before lunch, "
           "how many apples and how much string does {} keep until dinner today?").format
    items = spark.createDataFrame([(1, "So " + ask("Maria", 15, 4, "Maria")), (2, prose(2, 40)), (3, None)],
                                  "item_id long, text string")
    docs = documents((1, "So " + ask("Anna", 12, 3, "Anna")), (2, "So " + ask("Anna", 12, 3, "Bob")),
                     (3, f"{prose(5, 30)} {prose(2, 40)} {prose(6, 30)}"), (4, prose(7, 90)), *[(None, o[1]) for o in ODD])
    found = {(r.doc_id, r.item_id): r.exact for r in find_questions(docs, items).collect()}
    assert found == {(1, 1): False, (3, 2): True}
    assert {r.doc_id for r in without_questions(docs, items).collect()} == {2, 4, None}
    assert find_questions(docs, items.limit(0)).count() == 0


def test_names_may_open_sentences(spark, documents):
    twice = ("{0} has {1} apples and gives four of them to a friend. "
             "{0} keeps the others at home until dinner with all guests.").format
    ask = ("{} has {} apples and gives long pieces of string to a friend before lunch, "
           "how many apples and how much string does {} keep until dinner today?").format
    the = "The boy sells red apples at a market near his old school. The girl buys some of them for her mother and aunt."
    wrap = "on monday the tall Maria and her friend Peter walk to a river near town"
    items = spark.createDataFrame([(1, twice("Maria", 15)), (2, ask("Maria", 15, "Maria")), (3, the), (4, wrap)],
                                  "item_id long, text string")
    docs = documents((1, twice("Anna", 12)), (2, ask("Anna", 12, "Anna")), (3, ask("Anna", 12, "Bob")),
                     (4, the.replace("The girl", "A girl")), (5, wrap.replace(" ", "\n")),
                     (6, f"{prose(6, 30)} {twice('Anna', 12)}"))
    found = {(r.doc_id, r.item_id): (r.exact, r.share) for r in find_questions(docs, items).collect()}
    assert set(found) == {(1, 1), (2, 2), (4, 3), (5, 4), (6, 1)}
    assert found[1, 1] == found[6, 1] == found[2, 2] == (False, 1.0) and found[5, 4] == (True, 1.0)


def test_a_word_more_or_less_does_not_hide_a_question(spark, documents):
    w = prose(40, 30).split()
    named = lambda a, b: " ".join([*w[:5], a, *w[5:15], "really", *w[15:25], b, *w[25:]])
    items = spark.createDataFrame([(1, " ".join(w)), (2, named("Maria", "Maria").replace("really ", ""))],
                                  "item_id long, text string")
    docs = documents((1, " ".join([*w[:15], "really", *w[15:]])), (2, " ".join([*w[:14], *w[15:]])),
                     (3, named("Anna", "Anna")), (4, named("Anna", "Bob")),
                     (5, " ".join([*w[:15], prose(41, 200), *w[15:]])))
    found = {(r.doc_id, r.item_id) for r in find_questions(docs, items).collect()}
    assert found == {(1, 1), (2, 1), (3, 2)}


def test_replies_follow_their_quotes(spark):
    # Made-up mail: 2 answers 1, 3 answers 2 and quotes both, 4 answers 1 in part.
    rows = [(1, "Where is the map?\nAnd the key?"), (2, "In the car.\n> Where is the map?\n> And the key?"),
            (3, "> In the car.\n> > Where is  the MAP?\nThanks."), (4, ">And the key?\nOn the table."), (5, "> unknown\nHello"),
            (6, None), (None, "> In the car.\nNo id")]
    out = {r.message_id: r for r in link_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert {i: (r.conversation_id, r.parent_id, r.depth) for i, r in out.items()} == {
        1: (1, None, 0), 2: (1, 1, 1), 3: (1, 2, 2), 4: (1, 1, 1), 5: (5, None, 0), 6: (6, None, 0), None: (None, None, 0)}
    assert out[3].text == "Thanks." and out[4].text == "On the table."


def test_equal_messages_keep_their_own_replies(spark):
    # Made-up mail: 20 conversations with the same opening, and the same third message to different second ones.
    quote = lambda text: "\n".join(f"> {line}" for line in text.split("\n"))
    rows, expected = [], {}
    for k in range(20):
        texts = ["Hello all, who can help me?"]
        for own in (f"What is it about, {prose(k, 2)}?", "Thanks, solved.", f"Good to hear, {prose(50 + k, 2)}."):
            texts.append(f"{own}\n{quote(texts[-1])}")
        # The third messages are all sent before any of the fourth ones.
        ids = [10 * k, 10 * k + 1, 1000 + k, 2000 + k]
        rows += zip(ids, texts)
        expected |= {i: (ids[0], parent, depth) for depth, (i, parent) in enumerate(zip(ids, [None, *ids]))}
    mail = spark.createDataFrame(rows, "message_id long, text string")
    assert {r.message_id: (r.conversation_id, r.parent_id, r.depth) for r in link_conversations(mail).collect()} == expected
    assert link_conversations(mail.limit(0)).count() == 0


def test_links_equal_brute_force(spark):
    # Made-up mail of few different sentences, so that many messages are equal.
    draw, rows = random.Random(3), []
    for i in range(300):
        own = f"sentence {draw.randint(1, 12)}"
        rows.append((i, own if i % 4 == 0 else f"{own}\n> " + draw.choice(rows)[1].replace("\n", "\n> ")))
    levels = {i: [(line.count(">"), line.split("> ")[-1]) for line in text.split("\n")] for i, text in rows}
    expected = {}
    for i, lines in levels.items():
        for depth in (3, 2, 1):
            asked = [(n - 1, x) for n, x in lines if 1 <= n <= depth]
            same = [j for j in range(i) if [x for x in levels[j] if x[0] < depth] == asked and max(levels[j])[0] >= depth - 1]
            if len(asked) == depth and same:
                expected[i] = same[-1]
                break
    mail = spark.createDataFrame(rows, "message_id long, text string")
    assert {r.message_id: r.parent_id for r in reply_links(mail).collect()} == expected


def test_captures_see_the_list_of_their_day(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    entries = spark.createDataFrame(
        [("bad.example", day(5), True), ("bad.example", day(10), False), ("bad.example", day(20), True),
         ("sub.bad.example", day(7), True), (None, day(1), True)], "domain string, dated timestamp, listed boolean")
    rows = [("http://bad.example/x", 4, None), ("https://u@WWW.bad.example:80/", 5, "bad.example"),
            ("http://bad.example", 10, None), ("http://bad.example", 25, "bad.example"),
            ("http://a.sub.bad.example/?q", 8, "sub.bad.example"), ("http://notbad.example/", 6, None), (None, 6, None), ("junk", 6, None)]
    captures = spark.createDataFrame([(k, u, day(n)) for k, (u, n, _) in enumerate(rows)],
                                     "page_id int, url string, fetched_at timestamp")
    out = {r.page_id: r for r in check_captures(captures, entries).collect()}
    assert [out[k].listed_domain for k in range(len(rows))] == [r[2] for r in rows]
    assert [out[k].listed for k in range(len(rows))] == [r[2] is not None for r in rows]
