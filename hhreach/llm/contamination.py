"""Passages of a benchmark inside training documents, found by a positional inverted index.

The index holds the places of every term of the documents, so one index serves any number of
benchmarks.  It is split into segments of a few megabytes of text, so building it moves no
data between machines.  A phrase is found by intersecting the posting lists of its terms,
shifted by the terms' offsets, from the segment's rarest term to its most common one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hhreach.llm import words
from hhreach.sources.sinks import cut_lineage

#: Consecutive words of an item that count as a match.
WINDOW_WORDS = 10
#: Words by which each term of a proximity match may be off its place.
SLACK_WORDS = 3
#: Benchmark words handled in one go; a larger benchmark takes several passes.
BLOCK_WORDS = 500_000
#: Bytes of text in a segment of the index.
SEGMENT_BYTES = 2 << 20
#: Possible matches looked at together, which bounds the memory of a search.
MATCHES_AT_ONCE = 1 << 18

_SEGMENT = ("doc_ids array<long>, text_keys array<long>, n_words array<long>, "
            "terms binary, n_postings long, postings binary")
_FOUND = "doc_id long, text_key long, places array<long>, items array<string>, near_items array<string>"


@dataclass(frozen=True)
class Phrases:
    """Windows of benchmark items over a sorted vocabulary of word hashes.

    ``terms`` and ``offsets`` have a row for each different window; shorter windows repeat
    their first term.  ``items`` names the items that hold it.
    """

    vocabulary: np.ndarray
    terms: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray
    items: list[set[str]]

    @staticmethod
    def of(item_ids: list[str | None], texts: list[str | None], size: int) -> Phrases:
        hashes, rows = words.word_hashes(pa.array(texts, pa.string()), words.ALPHANUMERIC)
        vocabulary, ids = np.unique(hashes, return_inverse=True)
        found: dict[tuple[int, bytes], set[str]] = {}
        for i, item in enumerate(item_ids):
            own = ids[rows[i]:rows[i + 1]]
            length = min(size, len(own))
            for start in range(len(own) - length + 1 if length else 0):
                window = own[start:start + length]
                holders = found.setdefault((length, np.append(window, np.full(size - length, window[0])).tobytes()), set())
                if item is not None:
                    holders.add(item)
        lengths = np.array([length for length, _ in found], np.int64)
        terms = np.frombuffer(b"".join(window for _, window in found), np.int64).reshape(-1, size)
        offsets = np.tile(np.arange(size), (len(terms), 1))
        offsets[offsets >= lengths[:, None]] = 0
        return Phrases(vocabulary, terms, offsets, lengths, list(found.values()))

    def rarest_first(self, counts: np.ndarray) -> Phrases:
        """Those windows whose terms all occur, with the terms that occur least first."""
        held = np.flatnonzero((counts[self.terms] > 0).all(axis=1))
        terms, offsets = self.terms[held], self.offsets[held]
        order = np.argsort(counts[terms], axis=1, kind="stable")
        return Phrases(self.vocabulary, np.take_along_axis(terms, order, 1), np.take_along_axis(offsets, order, 1),
                       self.lengths[held], [self.items[k] for k in held])


def _doc_starts(n_words: np.ndarray, gap: int) -> np.ndarray:
    """Place of each document's first word in its segment, with a gap that no match spans."""
    return gap + np.concatenate([[0], np.cumsum(n_words + gap)])


def build_index(documents: DataFrame, gap: int) -> DataFrame:
    """Index segments of ``documents`` (doc_id, text_key, text)."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in words.slices(whole, "text", SEGMENT_BYTES):
                hashes, rows = words.word_hashes(batch.column("text"), words.ALPHANUMERIC)
                n_words = np.diff(rows)
                starts = _doc_starts(n_words, gap)
                vocabulary, terms = np.unique(hashes, return_inverse=True)
                places = np.arange(len(hashes)) + np.repeat(starts[:-1] - rows[:-1], n_words)
                postings = np.sort(terms * starts[-1] + places)
                packed = pa.compress(np.diff(postings, prepend=0), codec="zstd", asbytes=True)
                yield pa.RecordBatch.from_pydict({
                    "doc_ids": [batch.column("doc_id")], "text_keys": [batch.column("text_key")], "n_words": [n_words],
                    "terms": [vocabulary.tobytes()], "n_postings": [len(postings)], "postings": [packed],
                }, schema=_segment_schema())

    return documents.select("doc_id", "text_key", "text").mapInArrow(index, _SEGMENT)


def _segment_schema() -> pa.Schema:
    longs = pa.list_(pa.int64())
    return pa.schema([("doc_ids", longs), ("text_keys", longs), ("n_words", longs),
                      ("terms", pa.binary()), ("n_postings", pa.int64()), ("postings", pa.binary())])


def _postings(segment: dict, vocabulary: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted postings of the terms in ``vocabulary``, as term * width + place, and how many each has."""
    raw = pa.decompress(segment["postings"], decompressed_size=8 * segment["n_postings"], codec="zstd", asbytes=True)
    postings, terms = np.cumsum(np.frombuffer(raw, np.int64)), np.frombuffer(segment["terms"], np.uint64)
    at = np.searchsorted(terms, vocabulary)
    known = np.append(terms, np.uint64(0))[at] == vocabulary
    known &= at < len(terms)
    first, last = np.searchsorted(postings, np.stack([at, at + 1]) * width)
    counts = np.where(known, last - first, 0)
    taken = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
    return postings[taken] + np.repeat((np.arange(len(vocabulary)) - at) * width, counts), counts


def _intersect(postings: np.ndarray, width: int, phrases: Phrases, slack: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows that occur, and the places where they start, in bounded pieces.

    With a slack, every term may be that many words off its place.
    """
    if not len(phrases.terms):
        return
    first, last = np.searchsorted(postings, np.stack([phrases.terms[:, 0], phrases.terms[:, 0] + 1]) * width)
    ends = np.cumsum(last - first)
    for piece in range(0, int(ends[-1]), MATCHES_AT_ONCE):
        number = np.arange(piece, min(piece + MATCHES_AT_ONCE, ends[-1]))
        window = np.searchsorted(ends, number, side="right")
        start = postings[number - ends[window] + last[window]] % width - phrases.offsets[window, 0]
        for k in range(1, phrases.terms.shape[1]):
            wanted = phrases.terms[window, k] * width + start + phrases.offsets[window, k]
            following = np.searchsorted(postings, wanted - slack)
            held = np.append(postings, np.iinfo(np.int64).max)[following] <= wanted + slack
            window, start = window[held], start[held]
        if len(window):
            yield window, start


def search(index: DataFrame, phrases: Phrases, gap: int, slack: int) -> DataFrame:
    """Documents of ``index`` that hold a window: the places of hit words and the items found."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in (row for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist()):
                starts = _doc_starts(np.array(segment["n_words"], np.int64), gap)
                postings, counts = _postings(segment, phrases.vocabulary, starts[-1])
                own = phrases.rarest_first(counts)
                # Words of the segment where a passage starts, less those where one ends.
                change = np.zeros(starts[-1] + 1, np.int64)
                items: dict[int, set[str]] = {}
                near_items: dict[int, set[str]] = {}
                for near, named in ((False, items), (True, near_items)):
                    for window, start in _intersect(postings, starts[-1], own, slack * near):
                        if not near:
                            np.add.at(change, start, 1)
                            np.add.at(change, start + own.lengths[window], -1)
                        doc = np.searchsorted(starts, start + slack * near, side="right") - 1
                        for d, w in np.unique(np.stack([doc, window]), axis=1).T.tolist():
                            named.setdefault(d, set()).update(own.items[w])
                hit = np.flatnonzero(np.cumsum(change))
                yield pa.RecordBatch.from_pylist(
                    [{"doc_id": segment["doc_ids"][d], "text_key": segment["text_keys"][d],
                      "places": hit[np.searchsorted(hit, starts[d]):np.searchsorted(hit, starts[d + 1])] - starts[d],
                      "items": sorted(items.get(d, ())), "near_items": sorted(near_items.get(d, ()))}
                     for d in sorted(items.keys() | near_items.keys())],
                    schema=pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()),
                                      ("places", pa.list_(pa.int64())), ("items", pa.list_(pa.string())),
                                      ("near_items", pa.list_(pa.string()))]))

    return index.mapInArrow(find, _FOUND)


def contamination(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                  slack_words: int = SLACK_WORDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Mark the words of ``documents`` (doc_id, text) that stand in a passage of ``benchmark`` (item_id, text).

    A passage is ``window_words`` consecutive words of an item; an item with fewer words
    is one passage.  Returns for each document ``doc_id``, ``n_words``, ``n_hit`` (words
    inside an occurring passage), ``items`` (sorted ids, as text, of the items found) and
    ``near_items`` (items of which a passage occurs with each word at most
    ``slack_words`` off its place; exact ones included).

    Words are runs of ASCII letters and digits and of anything beyond ASCII, compared in
    lower case.  Null or empty texts have no words.  Items without words match nothing;
    one without an id marks words but is not listed.  Repeated rows each get the same
    result.  The benchmark is read in blocks of about ``block_words`` words, so it may be
    of any size.
    """
    gap = window_words + 2 * slack_words
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                                 F.xxhash64("text").alias("text_key"))
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / 5 / block_words))
    index = cut_lineage(build_index(documents, gap))
    found = None
    for k in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        phrases = Phrases.of([x["item_id"] for x in own], [x["text"] for x in own], window_words)
        hits = search(index, phrases, gap, slack_words)
        found = hits if found is None else found.unionByName(hits)
    rows = index.select(F.explode(F.arrays_zip("doc_ids", "text_keys", "n_words")).alias("x")).select(
        F.col("x.doc_ids").alias("doc_id"), F.col("x.text_keys").alias("text_key"), "x.n_words")
    merged = cut_lineage(found).groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
        *(F.array_sort(F.array_distinct(F.flatten(F.collect_set(x)))).alias(x) for x in ("places", "items", "near_items")))
    none = F.array().cast("array<string>")
    return (rows.join(merged, [rows["doc_id"].eqNullSafe(merged["id"]), rows["text_key"] == merged["key"]], "left")
                .select("doc_id", "n_words",
                        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_hit"),
                        F.coalesce("items", none).alias("items"),
                        F.coalesce("near_items", none).alias("near_items")))
