"""Near copies, benchmark passages and license notices against brute-force versions."""

from __future__ import annotations

import random
import re

from hhreach.llm import licenses, near_duplicates
from hhreach.llm.contamination import Phrases, build_index, contamination, search

DOCUMENTS = "doc_id long, text string, bucket string, items string"


def _table(spark, rows, schema=DOCUMENTS):
    """Rows with two more columns, named like columns that the operators make themselves."""
    return spark.createDataFrame([(*row, "x", "y") for row in rows], schema)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _texts(seed, count, words=60):
    draw = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)]
    return [" ".join(draw.choices(vocabulary, k=words)) for _ in range(count)]


def _edited(text, changes, seed):
    draw = random.Random(seed)
    parts = text.split()
    for at in draw.sample(range(len(parts)), changes):
        parts[at] = f"edit{seed}"
    return " ".join(parts)


def _shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
    return {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def _groups(rows):
    sets = [(doc, _shingles(text)) for doc, text in rows]
    smallest = {doc: doc for doc, _ in sets}
    for _ in sets:
        for a, left in sets:
            for b, right in sets:
                if left and right and 100 * len(left & right) >= 75 * len(left | right):
                    smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return {(doc, len(own), smallest[doc], smallest[doc] == doc) for doc, own in sets}


def test_near_copies_equal_brute_force(spark):
    base = _texts(1, 6)
    rows = [(i, text) for i, text in enumerate(base)]
    rows += [(100 + 10 * i + k, _edited(text, k, 10 * i + k)) for i, text in enumerate(base) for k in range(4)]
    rows += [(200, None), (201, ""), (202, " \t\n"), (203, "two words"), (204, "TWO  Words"), (205, "naïve ünder"), (206, base[0].upper()),
             (207, " ".join(base * 300))]
    found = near_duplicates.near_duplicates(_table(spark, rows)).collect()
    assert {tuple(row) for row in found} == _groups(rows)


def test_chains_of_near_copies_form_one_group(spark):
    """Each text differs a little from the one before, the last one entirely from the first."""
    parts = _texts(2, 1, words=200)[0].split()
    rows = []
    for k in range(20):
        rows.append((50 - k, " ".join(parts)))
        parts = [*parts[10:], *(f"new{k}x{j}" for j in range(10))]
    found = near_duplicates.near_duplicates(_table(spark, rows)).collect()
    assert {tuple(row) for row in found} == _groups(rows)
    assert {row["component_id"] for row in found} == {31}


def test_rows_without_id_and_repeated_rows_share_groups(spark):
    text = _texts(3, 1)[0]
    found = near_duplicates.near_duplicates(_table(spark, [(1, text), (1, text), (None, text), (None, "alone here")])).collect()
    assert sorted((row["doc_id"] or 0, row["component_id"] or 0, row["kept"]) for row in found) == [
        (0, 0, True), (0, 1, False), (1, 1, True), (1, 1, True)]


def _contaminated(rows, items, size=10):
    windows = {}
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for item, text in items:
        own = pattern.findall(_lower(text))
        for k in range(max(1, len(own) - size + 1) if own else 0):
            windows.setdefault(tuple(own[k:k + size]), set()).add(item)
    out = []
    for doc, text in rows:
        own, hit, found = pattern.findall(_lower(text)), set(), set()
        for window, names in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= names
        out.append((doc, len(own), len(hit), tuple(sorted(x for x in found if x is not None))))
    return sorted(out, key=repr)


def test_benchmark_passages_equal_brute_force(spark):
    passages = _texts(4, 4, words=25)
    items = [(f"i{k}", text) for k, text in enumerate(passages)] + [
        ("short", "three Short words"), ("none", None), ("empty", "--"), (None, "no item id here"), ("i0", passages[0])]
    other = _texts(5, 3)
    rows = [(1, f"{other[0]} {passages[0]}, {other[1]}"), (2, " ".join(passages[1].split()[3:14]).upper()),
            (3, " ".join(passages[1].split()[:9])), (4, None), (5, ""), (6, "x three-short WORDS three short words"), (7, "no item id here"),
            (8, other[2]), (8, other[2]), (None, passages[2]), (9, f"{' '.join(other * 500)} {passages[3]}"), (10, f"{passages[3]} " * 3)]
    benchmark = _table(spark, items, "item_id string, text string, doc_id string, postings string")
    for block_words in (500_000, 10):
        found = contamination(_table(spark, rows), benchmark, block_words=block_words).collect()
        assert sorted(((row["doc_id"], row["n_words"], row["n_hit"], tuple(row["items"])) for row in found), key=repr) == (
            _contaminated(rows, items))


def test_passages_with_a_word_added_are_near_matches(spark):
    passage = _texts(6, 1, words=12)[0]
    parts = passage.split()
    rows = [(1, " ".join([*parts[:5], "added", *parts[5:]])), (2, passage), (3, " ".join(parts[::-1]))]
    items = _table(spark, [("i", passage)], "item_id string, text string, a string, b string")
    found = {row["doc_id"]: (row["n_hit"], row["near_items"]) for row in contamination(_table(spark, rows), items).collect()}
    assert found == {1: (0, ["i"]), 2: (12, ["i"]), 3: (0, [])}


def test_license_notices_are_found_in_long_texts(spark):
    noise = _texts(7, 2, words=3000)
    rows = [(number, f"{noise[0]}\n{notice}\n{noise[1]}") for number, (_, notice) in enumerate(licenses.TEMPLATES)]
    rows += [(1000, None), (1001, ""), (1002, noise[0]), (1003, "The license of the driver was valid for many years, they said.")]
    found = {row["doc_id"]: {m["license"] for m in row["matches"]} for row in licenses.find_licenses(_table(spark, rows)).collect()}
    assert all(name in found[number] for number, (name, _) in enumerate(licenses.TEMPLATES))
    assert not any(found[number] for number in (1000, 1001, 1002, 1003))


def test_versions_and_variants_of_licenses_are_told_apart(spark):
    header = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published "
              "by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    start = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
             "conditions are met:")
    terms = (f"{start} 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
             "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
             "following disclaimer in the documentation and/or other materials provided with the distribution.")
    names = ("3. Neither the name of the University nor the names of its contributors may be used to endorse or promote products derived "
             "from this software without specific prior written permission.")
    end = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES'
    work = "This work is licensed under"
    notices = [
        (f"{work} the GNU General Public License, version 2.", {"GPL-2.0"}), (f"{work} the GNU General Public License, version 3.", {"GPL-3.0"}),
        (f"{work} the GNU General Public License, version 7.", set()), (f"{work} the GNU Lesser General Public License, version 2.1.", {"LGPL-2.1"}),
        (header.format("program", "General", 2), {"GPL-2.0-or-later"}), (header.format("program", "General", 3), {"GPL-3.0-or-later"}),
        (header.format("program", "Affero General", 3), {"AGPL-3.0-or-later"}), (header.format("library", "Lesser General", 2.1), {"LGPL-2.1-or-later"}),
        (header.format("program", "General", 7), set()),
        (f"{terms} {end}", {"BSD-2-Clause"}), (f"{terms} {names} {end}", {"BSD-3-Clause"}), (start, {"BSD"}),
        (f"{terms} {names} {end} {' '.join(_texts(9, 1))} {start}", {"BSD", "BSD-3-Clause"}),
        (f"{work} a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License.", {"CC-BY-NC-SA-3.0"}),
        ("This program is made available under the terms of the Eclipse Public License 2.0", {"EPL-2.0"}),
        ("Published under the Creative Commons CC0 1.0 Universal Public Domain Dedication", {"CC0-1.0"}),
        (f"{header.format('program', 'General', 2)} {header.format('program', 'General', 3)}", {"GPL-2.0-or-later", "GPL-3.0-or-later"})]
    noise = _texts(8, 2, words=300)
    rows = [(number, f"{noise[0]}\n{notice}\n{noise[1]}") for number, (notice, _) in enumerate(notices)]
    found = {row["doc_id"]: {m["license"] for m in row["matches"]} for row in licenses.find_licenses(_table(spark, rows)).collect()}
    assert [found[number] for number in range(len(notices))] == [wanted for _, wanted in notices]


def test_one_word_over_and_over(spark):
    """Equal windows of an item count once, so neither side's repetitions multiply."""
    found = contamination(_table(spark, [(1, "so " * 200_000), (2, "so " * 9)]), spark.createDataFrame([("i", "so " * 5000)], "item_id string, text string"))
    assert sorted((row.doc_id, row.n_hit, tuple(row["items"])) for row in found.collect()) == [(1, 200_000, ("i",)), (2, 0, ())]


def test_one_index_serves_several_benchmarks(spark):
    texts = _texts(7, 4)
    documents = _table(spark, list(enumerate(texts))).selectExpr("doc_id", "text", "xxhash64(text) text_key")
    index = build_index(documents, 16)
    for number, text in enumerate(texts):
        phrases = Phrases.of(["i"], [" ".join(text.split()[5:20])], 10)
        assert [(row.doc_id, row.places) for row in search(index, phrases, 16, 3).collect()] == [(number, list(range(5, 20)))]
