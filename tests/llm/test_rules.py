"""Quality signals against plain Python, and limits that follow from where documents come from."""

from __future__ import annotations

import random
import re

from hhreach.llm import queries, rules

SCHEMA = "doc_id long, text string, lang string, source string, n long, failed string"


def _signals(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = {}
    for k in range(len(words) - 4):
        places.setdefault(tuple(words[k:k + 5]), []).append(k)
    repeated = {k + d for found in places.values() if len(found) > 1 for k in found for d in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def _prose(draw, size, word_length=5):
    return " ".join("".join(draw.choices("abcdefgh", k=max(1, word_length + draw.choice([-1, 0, 1])))) for _ in range(size))


def test_signals_equal_brute_force(spark):
    draw = random.Random(2)
    few = [" ".join(draw.choices(["a", "bb", "é#", "<x>", "\n", "\t", "b b\n", "|"], k=draw.randint(0, 60))) for _ in range(80)]
    texts = [None, "", " \n ", "a b c d e", "a b c d e " * 2, "same line\n" * 12, "a " * 50_000, *few]
    table = spark.createDataFrame([(k, text, None, "s", 1, "x") for k, text in enumerate(texts)], SCHEMA)
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    got = {row.doc_id: tuple(row[c] for c in columns) for row in rules.apply_rules(table).collect()}
    assert got == {k: _signals(text) for k, text in enumerate(texts)}


def test_limits_follow_language_and_source(spark):
    """Long words and symbols are usual in one source and stand out in the other."""
    draw = random.Random(3)
    rows = [(k, _prose(draw, 80), "en", "news", 0, "") for k in range(300)]
    rows += [(1000 + k, _prose(draw, 80, 12).replace(" ", " # "), "en", "code", 0, "") for k in range(300)]
    rows += [(2000, _prose(draw, 80, 12), "en", "news", 0, ""), (2001, _prose(draw, 80).replace(" ", " # "), "en", "news", 0, ""),
             (2002, _prose(draw, 80), None, None, 0, "")]
    got = {row.doc_id: row for row in rules.apply_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(got[doc].kept for doc, *_ in rows if doc < 2000)
    assert got[2000].failed == ["word_length"] and "symbol_share" in got[2001].failed
    assert not got[2000].kept and not got[2001].kept and got[2002].kept


def test_document_rules_keep_good_texts(spark, sf001):
    labels = {row.doc_id: row.quality for row in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = [row for row in queries.document_rules(spark, sf001).collect() if row.doc_id in labels and not row.base_failed]
    kept = {quality: [row.kept for row in rows if labels[row.doc_id] == quality] for quality in (0, 1)}
    assert sum(kept[1]) >= 0.99 * len(kept[1]) and sum(kept[0]) <= 0.1 * len(kept[0])


def test_no_documents(spark):
    assert rules.apply_rules(spark.createDataFrame([], SCHEMA)).collect() == []
