"""Fingerprints, mixing, empty tables and the cleaning pipeline."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hhreach.llm import archives, contamination, extraction, licenses, merkle, mixing, near_duplicates, quality, secrets, toxicity


def test_edited_copies_and_fingerprints(spark):
    draw = random.Random(1)
    texts = ["\n".join("".join(draw.choices("abcdé 𝄞xyz", k=90)) for _ in range(6)) for _ in range(6)] + [None, "", "abc", "one\ntwo", "one\ntwo"]
    rows = [(10 * i, text, "x") for i, text in enumerate(texts)]
    found = {row["doc_id"]: row for row in merkle.compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string, next string")).collect()}
    assert len(found) == len(rows)
    for k, text in enumerate(texts):
        text, following, row = text or "", texts[(k + 1) % len(texts)] or "", found[10 * k]
        quarter = len(text) // 4
        assert row["n_chars"] == len(text)
        assert row["edited_text"] == text[:len(text) - quarter] + following[:quarter]
        assert (row["fingerprint"] == row["edited_fingerprint"]) == (text == row["edited_text"])
        assert (row["near_next"] == 1) == (text == following)
        if k < 5:
            assert 0.4 < row["near_edited"] < 0.8 and row["near_next"] < 0.1


def _changed(one, other):
    pairs = itertools.zip_longest(one.split("\n"), other.split("\n"))
    return [k for k, (left, right) in enumerate(pairs, 1) if left != right]


def _likeness(one, other):
    """Shared pieces of 32 characters of a paragraph or 8 of the first 64, out of all of both texts."""
    def pieces(text):
        return ({text[k:min(k + 8, 64)] for k in range(0, min(64, len(text)), 8)}
                | {part[k:k + 32] for part in text.split("\n") for k in range(0, len(part), 32)})

    a, b = pieces(one), pieces(other)
    return 1.0 if one == other else len(a & b) / max(1, len(a | b))


def test_edits_and_likeness_equal_brute_force(spark):
    draw = random.Random(8)
    pairs = [("", ""), ("", "\n"), ("a", "a\n"), ("abc", ""), ("one\ntwo", "one\ntwo")]
    for count in (1, 15, 16, 17, 40, 100):
        parts = ["".join(draw.choices("abc dé𝄞", k=draw.randint(1, 90))) for _ in range(count)]
        edited = [part + "x" if draw.random() < 0.1 else part for part in parts]
        pairs += [("\n".join(parts), "\n".join(edited)), ("\n".join(parts), "\n".join(edited[:count // 2])), ("\n".join(parts), "\n".join(["new", *parts]))]
    prints = spark.createDataFrame(pairs, "a string, b string").select("a", "b", merkle.fingerprint(F.col("a")).alias("x"), merkle.fingerprint(F.col("b")).alias("y"))
    compared = prints.select("a", "b", merkle.changed_paragraphs(F.col("x"), F.col("y")).alias("changed"), merkle.likeness(F.col("x"), F.col("y")).alias("near"))
    for row in compared.collect():
        assert row["changed"] == _changed(row["a"], row["b"])
        assert math.isclose(row["near"], _likeness(row["a"], row["b"]))


def test_repeated_ids_and_rows_without_id_have_fingerprints(spark):
    rows = [(1, "b text"), (1, "a text"), (None, "c text"), (2, "d text of more words")]
    found = merkle.compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(row["edited_text"] for row in found) == ["a texd", "b texd", "c tex", "d text of more a tex"]


MIXED = "doc_id long, text string, source string, passes int, block string, copies int"


def _mixed_rows():
    sizes = {"hot": 600, "middle": 60, "small": 6, None: 12}
    return [(i, "word " * 20, source, 1, "b", 9) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]


def test_mixture_meets_its_limits(spark):
    documents = spark.createDataFrame(_mixed_rows(), MIXED)
    limits = mixing.MixtureLimits(max_repeats=3.0, evenness=0.8)
    found = mixing.mix_sources(documents, limits).collect()
    assert len(found) == documents.count() and found[0].asDict().keys() >= {"passes", "block"}
    read = {}
    for row in found:
        assert 1 <= row["copies"] == len(row["reads"]) <= 3
        read[row["source"]] = read.get(row["source"], 0) + row["copies"] * row["n_words"]
    weights = {row["source"]: row["weight"] for row in found}
    assert math.isclose(sum(weights.values()), 1)
    total = sum(read.values())
    assert all(abs(read[source] / total - weight) < 0.02 for source, weight in weights.items())
    assert -sum(w * math.log(w) for w in weights.values()) <= 0.8 * math.log(4) + 1e-6


def test_exponent_equals_search_over_all_exponents(spark):
    draw = random.Random(9)
    for evenness, repeats in ((0.97, 4.0), (0.6, 50.0), (0.8, 3.0), (1.0, 1e9)):
        sizes = [draw.randint(1, 10**draw.randint(1, 6)) for _ in range(12)]
        shares = [math.log(size / max(sizes)) for size in sizes]

        def keeps(exponent):
            weights = [math.exp(exponent * share) for share in shares]
            entropy = -sum(w / sum(weights) * math.log(w / sum(weights)) for w in weights)
            return entropy <= evenness * math.log(12) + 1e-9 and math.exp(-(1 - exponent) * min(shares)) <= repeats + 1e-9

        found = mixing.find_exponent(spark.createDataFrame([(share,) for share in shares], "log_share double"), mixing.MixtureLimits(repeats, evenness))
        assert abs(found - next((k / 10_000 for k in range(10_001) if keeps(k / 10_000)), 1.0)) <= 2e-4


def test_sources_without_words_leave_the_mixture_as_it_is(spark):
    rows = _mixed_rows()
    empty = [(9000 + k, text, "silent", 1, "b", 9) for k, text in enumerate([None, "", " "])]
    limits = mixing.MixtureLimits(max_repeats=12.0, evenness=0.8)
    plain, found = ({row["doc_id"]: (row["weight"], row["copies"]) for row in mixing.mix_sources(spark.createDataFrame(table, MIXED), limits).collect()}
                    for table in (rows, rows + empty))
    assert [found.pop(row[0]) for row in empty] == [(0.0, 1)] * 3
    assert found.keys() == plain.keys()
    assert all(math.isclose(found[i][0], plain[i][0]) and found[i][1] == plain[i][1] for i in plain)
    only = mixing.mix_sources(spark.createDataFrame(empty, MIXED)).collect()
    assert [(row["weight"], row["copies"]) for row in only] == [(0.0, 1)] * 3


def test_mixture_is_the_same_in_every_run(spark):
    documents = spark.createDataFrame(_mixed_rows(), MIXED)
    first, second = ({(row["doc_id"], tuple(row["reads"])) for row in mixing.mix_sources(table).collect()}
                     for table in (documents, documents.repartition(7)))
    assert first == second


def test_empty_tables(spark, out_dir):
    documents = spark.createDataFrame([], "doc_id long, text string, source string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    items = spark.createDataFrame([], "item_id string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    archives.write_archive(pages, out_dir)
    results = {
        "archive": archives.read_archive(spark, out_dir),
        "toxicity": toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, labels)),
        "quality": quality.resample(quality.score_quality(documents, quality.fit_quality(documents, labels))),
        "main text": extraction.extract_text(pages, extraction.learn_weights(pages)),
        "secrets": secrets.find_secrets(documents, secrets.fit_model(documents)),
        "mixture": mixing.mix_sources(documents),
        "contamination": contamination.contamination(documents, items),
        "fingerprints": merkle.compare_with_edits(documents),
        "near copies": near_duplicates.near_duplicates(documents),
        "licenses": licenses.find_licenses(documents),
    }
    assert {name: table.count() for name, table in results.items()} == dict.fromkeys(results, 0)


@pytest.fixture()
def corpus(spark, tmp_path):
    """Ordinary texts, a near copy, junk, a benchmark passage and a made-up credential."""
    draw = random.Random(8)
    words = [a + b for a in ("mal", "ter", "vin", "sor", "pel") for b in ("ado", "enti", "ura", "osk", "imel")]
    texts = [" ".join(draw.choices(words, k=120)) for _ in range(60)]
    rows = [(i, text) for i, text in enumerate(texts)]
    rows += [(100, texts[0] + " added"), (101, "#$%0{}<>|" * 60), (102, f"{texts[1][:300]} {' '.join(words[:12])}"),
             (103, f"{' '.join(draw.choices(words, k=80))} password = hunter2hunter2"), (104, None), (104, None), (None, texts[5][::-1])]
    documents = spark.createDataFrame([(i, text, "en", f"s{k % 3}", len(text or ""), "x", *range(5)) for k, (i, text) in enumerate(rows)],
                                      "doc_id long, text string, lang string, source string, n_chars long, passes string, "
                                      "row_id long, _shared long, row long, removed long, content long")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(60)] + [(101, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("i", " ".join(words[:12]))], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_keeps_clean_documents_only(spark, corpus):
    found = corpus_pipeline.run(spark, corpus).collect()
    texts = {row["doc_id"]: row["text"] for row in found}
    assert set(range(60)) <= texts.keys() and not {100, 101, 102} & texts.keys()
    assert texts[103].endswith("[SECRET]") and texts[104] is None
    assert all(row["copies"] >= 1 and row["passes"] == "x" for row in found)
    assert {tuple(row[name] for name in ("row_id", "_shared", "row", "removed", "content")) for row in found} == {tuple(range(5))}
    assert sum(row["doc_id"] == 104 for row in found) == 1


def test_rows_without_id_and_texts_that_share_one_are_judged_by_themselves(spark, corpus):
    draw = random.Random(11)
    clean = [" ".join(draw.choices([f"w{k}" for k in range(300)], k=60)) for _ in range(5)]
    passage = spark.read.parquet(f"{corpus}/benchmark.parquet").first()["text"]
    rows = [(None, f"{clean[0]} {passage}"), (1, f"{clean[1]} {passage}"), (1, clean[2]), (2, clean[3]), (3, clean[3]), (3, clean[4]),
            (None, clean[3]), (None, clean[0]), (None, clean[0]), (None, f"{clean[0]} added")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(row) for row in corpus_pipeline.drop_benchmark_passages(spark, documents, corpus).collect()]
    assert sorted(left, key=repr) == sorted(rows[2:], key=repr)
    left = [tuple(row) for row in corpus_pipeline.drop_near_copies(spark, documents.where(~F.col("text").contains(passage)), corpus).collect()]
    assert len(left) == 4 and {(1, clean[2]), (2, clean[3]), (3, clean[4])} < set(left)
    assert {text for i, text in left if i is None} < {clean[0], f"{clean[0]} added"}


def test_pipeline_of_an_empty_table(spark, corpus, tmp_path):
    folder = tmp_path / "none"
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(str(folder / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(folder)).count() == 0
