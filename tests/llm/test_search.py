"""Ranked search against scores of every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from hhreach.llm import search


def _terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def _ranked(documents, items, top):
    counted = [(doc, _terms(text)) for doc, text in documents]
    total = sum(sum(terms.values()) for _, terms in counted)
    filled = sum(bool(terms) for _, terms in counted)
    holding = Counter(term for _, terms in counted for term in terms)
    out = []
    for item, text in items:
        scores = []
        for doc, terms in counted:
            score = 0
            for term, times in _terms(text).items():
                if term in terms:
                    weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[term] + 1)))
                    length = 25 + 75 * sum(terms.values()) * filled // total
                    score += times * weight * (10**9 * terms[term] // (1000 * terms[term] + 8 * length))
            if score:
                scores.append((-score, doc is None, doc))
        out += [(item, place + 1, doc, -score) for place, (score, _, doc) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:top])]
    return out


def _tables(spark):
    draw = random.Random(4)
    vocabulary = ["the", "The", "naïve", "x", "xx", "a1", "Ünder", *(f"w{k}" for k in range(80))]
    text = lambda size: draw.choice([" ", ", ", "\n", "_"]).join(draw.choices(vocabulary, range(len(vocabulary), 0, -1), k=size))
    documents = [(k, text(draw.randint(1, 80))) for k in range(150)]
    documents += [(900, None), (901, ""), (902, " -- "), (None, text(30)), (950, "the " * 30_000)] + [(1000 + k, documents[3][1]) for k in range(25)]
    items = [(k, text(draw.randint(1, 40))) for k in range(12)] + [(50, None), (51, ""), (52, "unknown"), (53, "the the THE x"), (None, "w1 w2")]
    return documents, items


def test_ranking_equals_brute_force(spark, monkeypatch):
    documents, items = _tables(spark)
    left = spark.createDataFrame([(*row, "clash", 1) for row in documents], "doc_id long, text string, name string, score long").repartition(7)
    right = spark.createDataFrame([(*row, 2) for row in items], "item_id long, text string, doc_id long")
    want = sorted(_ranked(documents, items, search.TOP_DOCUMENTS), key=str)
    assert sorted(map(tuple, search.search(left, right).collect()), key=str) == want
    # More terms than fit one scan, and few documents at once, change nothing.
    monkeypatch.setattr(search, "SCAN_TERMS", 40)
    monkeypatch.setattr(search, "SLICE_SCORES", 30)
    assert sorted(map(tuple, search.search(left, right).collect()), key=str) == want


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([("a", "some words")], "item_id string, text string")
    assert search.search(empty, items).collect() == []
    assert search.search(spark.createDataFrame([(1, "some words")], "doc_id long, text string"), items.limit(0)).collect() == []
