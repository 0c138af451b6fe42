"""Periodic runs against a search over all periods and places."""

from __future__ import annotations

import random

import pytest

from hhreach.llm.repetition import MIN_LENGTH, find_runs


def _runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(MIN_LENGTH, 2 * period):
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def _collapsed(words, runs):
    dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(word for k, word in enumerate(words) if k not in dropped)


def _text(draw):
    kinds = draw.choice([1, 2, 3, 60])
    words = [draw.choice(["a", "A", "é"]) + str(draw.randrange(kinds)) for _ in range(draw.randint(0, 500))]
    if words and draw.random() < 0.7:
        at = draw.randrange(len(words))
        period = draw.randint(1, max(1, (len(words) - at) // 2))
        words = [word if k < at else words[at + (k - at) % period] for k, word in enumerate(words)]
    return draw.choice([" ", "\n", " \t "]).join(words)


@pytest.mark.parametrize("tile_words", [64, 1 << 15])
def test_runs_equal_brute_force(spark, tile_words):
    draw = random.Random(8)
    texts = [None, "", " \n", "one", "no break " * 8, *(_text(draw) for _ in range(120))]
    rows = [(k if k % 9 else None, text, "clash", k) for k, text in enumerate(texts)]
    rows += rows[-3:]
    table = spark.createDataFrame(rows, "doc_id long, text string, row string, runs long")
    want = []
    for doc, text, *_ in rows:
        words = [word.decode() for word in (text or "").encode().split()]
        runs = _runs(words)
        want.append((doc, runs, _collapsed(words, runs)))
    got = [(row.doc_id, [tuple(run) for run in row.runs], row.collapsed) for row in find_runs(table, tile_words).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_very_long_texts(spark):
    table = spark.createDataFrame([(1, "so " * 300_000), (2, "start " + "la la lo " * 100_000 + "end")], "doc_id long, text string")
    got = {row.doc_id: row for row in find_runs(table).collect()}
    assert [tuple(run) for run in got[1].runs] == [(0, 300_000, 1)] and got[1].collapsed == "so"
    assert (1, 300_000, 3) in [tuple(run) for run in got[2].runs] and got[2].collapsed == "start la la lo end"


def test_no_documents(spark):
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
