"""Ranked lexical search that reads documents instead of an index of them.

The terms of all items form an Aho-Corasick automaton, each guarded by a space on both
sides, which every task holds.  One scan counts how often each term stands in a text; a
table then maps terms to the items that contain them.  Scores weigh rare terms more and
repetitions and long documents less, in whole numbers, so they are the same everywhere.
Documents are read twice: for the number of documents with each term, and for the scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hhreach.llm import words
from hhreach.sources.sinks import cut_lineage

#: Documents reported for an item.
TOP_DOCUMENTS = 10
#: Terms of the items scanned for together, about 100 MB in a task; more items take more scans.
SCAN_TERMS = 200_000
#: Bytes of text, and scores of documents by items, that a task holds at once.
SLICE_BYTES, SLICE_SCORES = 4 << 20, 4 << 20
#: Parts in which the candidates of an item are ranked before they meet.
RANKING_PARTS = 64

_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SPACED = bytes(b + 32 if 65 <= b <= 90 else b if words.ALPHANUMERIC[b] else 32 for b in range(256))


@dataclass(frozen=True)
class ItemTerms:
    """Terms of some items; term ``t`` belongs to ``items[starts[t]:starts[t + 1]]``, ``counts`` times in each."""

    names: list[str]
    terms: list[str]
    starts: np.ndarray
    items: np.ndarray
    counts: np.ndarray

    def automaton(self) -> ahocorasick.Automaton:
        """Finds the terms in a spaced text.  Bytes of UTF-8 serve as characters."""
        out = ahocorasick.Automaton()
        for number, term in enumerate(self.terms):
            out.add_word(f" {term.encode().decode('latin-1')} ", number)
        out.make_automaton()
        return out


def read_items(items: DataFrame) -> Iterator[ItemTerms]:
    """Terms of ``items`` (item_id, text), as many items at a time as ``SCAN_TERMS`` allows."""
    lowered = F.translate("text", _CAPITALS, _CAPITALS.lower())
    counted = cut_lineage(items.select(F.col("item_id").cast("string").alias("name"), F.explode(F.regexp_extract_all(lowered, F.lit(_TERM), F.lit(0))).alias("term"))
                               .groupBy("name", "term").agg(F.count("*").alias("n")))
    parts = math.ceil(counted.count() / SCAN_TERMS)
    for part in range(parts):
        rows = counted.where(F.pmod(F.xxhash64("name"), F.lit(parts)) == part).orderBy("term", "name").toArrow()
        if not rows.num_rows:
            continue
        terms, names = (rows.column(c).combine_chunks().dictionary_encode(null_encoding="encode") for c in ("term", "name"))
        numbers = terms.indices.to_numpy()
        yield ItemTerms(names.dictionary.to_pylist(), terms.dictionary.to_pylist(),
                        np.searchsorted(numbers, np.arange(len(terms.dictionary) + 1)),
                        names.indices.to_numpy(), rows.column("n").to_numpy())


def _count_terms(texts: pa.Array, automaton: ahocorasick.Automaton) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of each text, and the rows, terms and counts of those that the automaton knows."""
    end, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    data, rows = words.text_bytes(pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), end, space))
    spaced = b" " + data.tobytes().translate(_SPACED)
    inside = np.frombuffer(spaced, np.uint8) != 32
    sizes = np.diff(np.searchsorted(np.flatnonzero(inside[1:] & ~inside[:-1]), rows))
    found = np.fromiter(chain.from_iterable(automaton.iter(spaced.decode("latin-1"))), np.int64).reshape(-1, 2)
    at = np.searchsorted(rows, found[:, 0] - 1, side="right") - 1
    keys, counts = np.unique(found[:, 1] * len(texts) + at, return_counts=True)
    return sizes, keys % max(len(texts), 1), keys // max(len(texts), 1), counts


def _statistics(documents: DataFrame, scan: ItemTerms) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and the documents that hold each item term."""
    shared = documents.sparkSession.sparkContext.broadcast(scan.automaton())
    n_terms = len(scan.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_terms + 2, np.int64)
        for whole in batches:
            for batch in words.slices(whole, "text", SLICE_BYTES):
                sizes, _, terms, _ = _count_terms(batch.column("text"), shared.value)
                totals[:n_terms] += np.bincount(terms, minlength=n_terms)
                totals[n_terms:] += [np.count_nonzero(sizes), sizes.sum()]
        yield pa.RecordBatch.from_pydict({"term": np.flatnonzero(totals), "n": totals[totals > 0]})

    totals = np.zeros(n_terms + 2, np.int64)
    counted = documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    totals[counted.column("term").to_numpy()] = counted.column("n").to_numpy()
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def _best(scores: np.ndarray, ids: np.ndarray, missing: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Items and columns of the ``top`` positive scores of each row, equal ones by ascending id."""
    if scores.shape[1] > top:
        lowest = np.partition(scores, -top, axis=1)[:, -top]
    else:
        lowest = np.zeros(len(scores), np.int64)
    item, column = np.nonzero((scores >= lowest[:, None]) & (scores > 0))
    order = np.lexsort((ids[column], missing[column], -scores[item, column], item))
    item, column = item[order], column[order]
    place = np.arange(len(item)) - np.searchsorted(item, item)
    return item[place < top], column[place < top]


def _candidates(documents: DataFrame, scan: ItemTerms, top: int) -> DataFrame:
    """The best documents of every task for each item."""
    n_documents, n_words, holding = _statistics(documents, scan)
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
    shared = documents.sparkSession.sparkContext.broadcast((scan.automaton(), scan))
    step = max(1, SLICE_SCORES // len(scan.names))

    def score(batch: pa.RecordBatch) -> np.ndarray:
        automaton, scan = shared.value
        sizes, rows, terms, counts = _count_terms(batch.column("text"), automaton)
        length = np.array([25 + 75 * n * n_documents // max(n_words, 1) for n in sizes.tolist()], np.int64)
        share = 1_000_000_000 * counts // (1000 * counts + 8 * length[rows])
        scores = np.zeros((len(scan.names), batch.num_rows), np.int64)
        cuts = np.flatnonzero(np.diff(terms, prepend=-1, append=-1))
        for start, end in zip(cuts, cuts[1:]):
            of_term = slice(scan.starts[terms[start]], scan.starts[terms[start] + 1])
            gained = (weights[terms[start]] * scan.counts[of_term])[:, None] * share[start:end]
            scores[scan.items[of_term][:, None], rows[start:end]] += gained
        return scores

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, ids, missing, found = (np.zeros(0, t) for t in (np.int64, np.int64, bool, np.int64))
        for whole in batches:
            for piece in words.slices(whole, "text", SLICE_BYTES):
                for batch in (piece.slice(k, step) for k in range(0, piece.num_rows, step)):
                    scores, column = score(batch), batch.column("doc_id")
                    batch_ids, unnamed = column.fill_null(0).to_numpy(), column.is_null().to_numpy(zero_copy_only=False)
                    item, at = _best(scores, batch_ids, unnamed, top)
                    items, ids, missing, found = (np.concatenate(x) for x in (
                        (items, item), (ids, batch_ids[at]), (missing, unnamed[at]), (found, scores[item, at])))
                    order = np.lexsort((ids, missing, -found, items))
                    items, ids, missing, found = (x[order] for x in (items, ids, missing, found))
                    best = np.arange(len(items)) - np.searchsorted(items, items) < top
                    items, ids, missing, found = (x[best] for x in (items, ids, missing, found))
        names = pa.array(shared.value[1].names, pa.string())
        yield pa.RecordBatch.from_arrays([names.take(pa.array(items)), pa.array(ids, mask=missing), pa.array(found)], names=["name", "doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(rank, "name string, doc_id long, score long")


def search(documents: DataFrame, items: DataFrame, top: int = TOP_DOCUMENTS) -> DataFrame:
    """The ``top`` documents of ``documents`` (doc_id, text) for every one of ``items`` (item_id, text).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, with fewer rows where fewer
    documents share a term with the item.  Terms are runs of letters and digits, ASCII letters
    in lower case.  Equal scores are ranked by doc_id, documents without one last.

    Null and empty texts have no terms: such items return nothing and such documents are never
    found.  Items that repeat an id are searched for as one text; documents that repeat an id
    are ranked each on their own.  Other columns are ignored, and an empty table on either side
    gives an empty result.
    """
    best = Window.partitionBy("name", "part").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    overall = Window.partitionBy("name").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    found = documents.sparkSession.createDataFrame([], "name string, doc_id long, score long")
    for scan in read_items(items):
        found = found.unionByName(_candidates(documents, scan, top))
    return (found.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(RANKING_PARTS)))
                 .withColumn("place", F.row_number().over(best)).where(F.col("place") <= top)
                 .withColumn("rank", F.row_number().over(overall)).where(F.col("rank") <= top)
                 .select(F.col("name").cast(items.schema["item_id"].dataType).alias("item_id"), "rank", "doc_id", "score"))
