"""Runs of words that repeat with a fixed period, such as a phrase said over and over.

A run is a stretch whose words equal those one period before, as long as it can be.  Long
texts are cut into overlapping tiles, one set of tiles for each octave of periods, as long
periods need long tiles.  Tiles are solved on their own: a run of period p crosses one of the
boundaries that stand closer together than p, and comparing the text at a boundary with the
text p words on, forwards and backwards, gives the run's ends within the tile.  Pieces of
runs then meet by text and period, and those that overlap by a period are one run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hhreach.llm import words
from hhreach.sources.sinks import cut_lineage

#: A run has at least this many words, and two periods.
MIN_LENGTH = 12
#: Words of the shortest tile.  Texts up to this length are one tile, solved where they are read.
TILE_WORDS = 1 << 15
#: Bytes of text solved at once.
SLICE_BYTES = 2 << 20

_PIECE = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("period", pa.int64())])
_TILE = pa.struct([("offset", pa.int64()), ("shortest", pa.int64()), ("longest", pa.int64()), ("words", pa.binary())])


class _Text:
    """Words of one or more texts, in which any two places can be compared at once.

    Blocks of 1, 4, 16... words have hashes at every position, so the common length of two
    places takes a few look-ups.  Each text ends with a mark that occurs nowhere else.
    """

    def __init__(self, hashes: np.ndarray, starts: np.ndarray):
        longest = int(np.diff(starts).max(initial=1))
        self.top = max(0, (longest.bit_length() - 1) // 2)
        self.pad = 4**self.top
        marks = starts + np.arange(len(starts)) + self.pad
        line = np.zeros(len(hashes) + len(starts) + 2 * self.pad, np.uint64)
        inside = np.ones(len(hashes) + len(starts), bool)
        inside[marks - self.pad] = False
        line[self.pad:len(line) - self.pad][inside] = hashes
        line[marks] = words.mix(np.arange(1, len(marks) + 1, dtype=np.uint64) << np.uint64(20))
        self.marks, self.blocks = marks, [line]
        for level in range(self.top):
            last, step = self.blocks[-1], 4**level
            size = len(last) - 3 * step
            joined = last[:size]
            for k in range(1, 4):
                joined = words.mix(joined) + last[k * step:k * step + size]
            self.blocks.append(joined)

    def forwards(self, here: np.ndarray, there: np.ndarray) -> np.ndarray:
        """Words that are the same from two places on."""
        same = np.zeros(len(here), np.int64)
        for level in range(self.top, -1, -1):
            for _ in range(3):
                same += (self.blocks[level][here + same] == self.blocks[level][there + same]) * 4**level
        return same

    def backwards(self, here: np.ndarray, there: np.ndarray) -> np.ndarray:
        """Words that are the same just before two places."""
        same = np.zeros(len(here), np.int64)
        for level in range(self.top, -1, -1):
            for _ in range(3):
                behind = same + 4**level
                same += (self.blocks[level][here - behind] == self.blocks[level][there - behind]) * 4**level
        return same

    def crossings(self, octave: int) -> tuple[np.ndarray, np.ndarray]:
        """Boundaries, ``octave`` words apart, and periods up to twice that at which a run may cross them."""
        periods = np.arange(octave, 2 * octave)
        # A run goes on for at least this long forwards or backwards.
        shared = (int((np.maximum(MIN_LENGTH, 2 * periods) - periods).min()) + 1) // 2
        level = min(self.top, (shared.bit_length() - 1) // 2)
        size = ((self.marks[-1] - self.pad) // octave + 2) * octave

        def equal(behind: int) -> np.ndarray:
            block = self.blocks[level][self.pad - behind:][:size]
            rows = np.pad(block, (0, size - len(block))).reshape(-1, octave)
            return rows[1:] == rows[:-1, :1]

        row, column = np.nonzero(equal(0) | equal(4**level))
        return self.pad + row * octave, octave + column


def find_pieces(hashes: np.ndarray, starts: np.ndarray, shortest: int = 1, longest: int | None = None) -> tuple[np.ndarray, ...]:
    """Runs in texts given as word hashes; text ``k`` holds ``hashes[starts[k]:starts[k + 1]]``.

    Returns text, start, end and period of each run with a period from ``shortest`` to
    ``longest``.  Of periods that fit the same stretch only the smallest is returned.
    """
    size = int(np.diff(starts).max(initial=0))
    longest = size // 2 if longest is None else min(longest, size // 2)
    if size < MIN_LENGTH or longest < shortest:
        return (np.zeros(0, np.int64),) * 4
    text = _Text(hashes, starts)
    found = [np.zeros((3, 0), np.int64)]
    # Period and end of a known run at each place: multiples of its period give the same run.
    known, until = np.ones(text.marks[-1] + 1, np.int64), np.zeros(text.marks[-1] + 1, np.int64)
    octave = 1 << (shortest.bit_length() - 1)
    while octave <= longest:
        at, period = text.crossings(octave)
        wanted = (period >= shortest) & (period <= longest) & (at + period <= text.marks[-1])
        at, period = at[wanted], period[wanted]
        new = (at + period >= until[at]) | (period % known[at] != 0)
        at, period = at[new], period[new]
        start = at - text.backwards(at, at + period)
        end = at + period + text.forwards(at, at + period)
        _, first = np.unique(start * octave + period - octave, return_index=True)
        first = first[end[first] - start[first] >= np.maximum(MIN_LENGTH, 2 * period[first])]
        first = first[(until[start[first]] != end[first]) | (period[first] % known[start[first]] != 0)]
        found.append(np.stack([start[first], end[first], period[first]]))
        for from_, to, step in found[-1][:, end[first] - start[first] >= 4 * octave].T.tolist():
            known[from_:to], until[from_:to] = step, to
        octave *= 2
    start, end, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    first = (np.diff(start, prepend=-1) != 0) | (np.diff(end, prepend=-1) != 0)
    start, end, period = start[first], end[first], period[first]
    of = np.searchsorted(text.marks, start, side="right") - 1
    return of, start - text.marks[of] - 1, end - text.marks[of] - 1, period


def cut_tiles(hashes: np.ndarray, tile_words: int) -> Iterator[dict]:
    """Tiles of one long text: for each octave of periods, stretches that overlap by twice its longest period."""
    shortest, length = 1, tile_words
    while shortest <= len(hashes) // 2:
        whole = length >= len(hashes)
        longest = len(hashes) // 2 if whole else length // 8
        for offset in range(0, max(1, len(hashes) - length // 4), length - length // 4):
            yield {"offset": offset, "shortest": shortest, "longest": longest, "words": hashes[offset:offset + length].tobytes()}
        shortest, length = longest + 1, 2 * length


def _read(documents: DataFrame, tile_words: int) -> DataFrame:
    """Words of each text in one line, with runs of short texts and tiles of long ones."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in words.slices(whole, "text", SLICE_BYTES):
                hashes, starts = words.word_hashes(batch.column("text"), words.SPACED, fold_case=False)
                sizes = np.diff(starts)
                short = sizes <= tile_words
                kept = np.concatenate([[0], np.cumsum(np.where(short, sizes, 0))])
                of, *piece = find_pieces(hashes[np.repeat(short, sizes)], kept)
                pieces = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(sizes) + 1)), pa.int32()),
                                                  pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in piece], fields=list(_PIECE)))
                tiles = [[] if short[k] else list(cut_tiles(hashes[starts[k]:starts[k + 1]], tile_words)) for k in range(len(sizes))]
                lines = [b" ".join((text or "").encode().split()).decode() for text in batch.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lines, pa.string()), pieces, pa.array(tiles, pa.list_(_TILE))],
                                                 names=["doc_id", "collapsed", "pieces", "tiles"])

    return documents.select("doc_id", "text").mapInArrow(
        read, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, collapsed string, "
              "pieces array<struct<start:long,end:long,period:long>>, "
              "tiles array<struct<offset:long,shortest:long,longest:long,words:binary>>")


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile in batch.to_pylist():
            hashes = np.frombuffer(tile["words"], np.uint64)
            _, start, end, period = find_pieces(hashes, np.array([0, len(hashes)]), tile["shortest"], tile["longest"])
            yield pa.RecordBatch.from_pydict({"row": np.full(len(start), tile["row"]), "start": start + tile["offset"],
                                              "end": end + tile["offset"], "period": period})


def _stitch(pieces: DataFrame) -> DataFrame:
    """Whole runs of each row: pieces of one period that share at least a period's words are joined."""
    before = Window.partitionBy("row", "period").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("row", "period").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    apart = F.coalesce(F.col("start") > F.max("end").over(before) - F.col("period"), F.lit(True))
    joined = (pieces.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(upto))
                    .groupBy("row", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    # A stretch that repeats with a period also does with its multiples.
    return joined.groupBy("row", "start", "end").agg(F.min("period").alias("period"))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = []
        for line, runs in zip(batch.column("collapsed").to_pylist(), batch.column("runs").to_pylist()):
            if runs:
                each = line.encode().split()
                change = np.zeros(len(each) + 1, np.int64)
                np.add.at(change, [run["start"] + run["period"] for run in runs], 1)
                np.add.at(change, [run["start"] + run["length"] for run in runs], -1)
                line = b" ".join(each[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)).decode()
            lines.append(line)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("runs"), pa.array(lines, pa.string())], names=["doc_id", "runs", "collapsed"])


def find_runs(documents: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """Find the repeating runs of every text of ``documents`` (doc_id, text) and write each of them once.

    Returns for each row ``doc_id``, ``runs`` (start, length and smallest period in words, by
    start and period) and ``collapsed``: the words joined by single spaces, of each run only
    the first period.  Words end at ASCII white space.  ``tile_words`` is a power of two.

    Null and empty texts have no runs and collapse to an empty text.  Rows that repeat an id
    or a text each get their own result, other columns are ignored, and an empty table gives
    an empty result.
    """
    read = _read(documents, tile_words)
    repeats = (F.size("pieces") > 0) | (F.size("tiles") > 0)
    rows = cut_lineage(read.where(repeats).withColumn("row", F.monotonically_increasing_id()))
    tiles = rows.select("row", F.inline("tiles")).repartition("row", "shortest", "offset")
    pieces = rows.select("row", F.inline("pieces")).unionByName(tiles.mapInArrow(_solve, "row long, start long, end long, period long"))
    run = F.struct("start", (F.col("end") - F.col("start")).alias("length"), "period")
    order = lambda a, b: F.when((a["start"] < b["start"]) | ((a["start"] == b["start"]) & (a["period"] < b["period"])), -1).otherwise(1)
    runs = _stitch(pieces).groupBy("row").agg(F.array_sort(F.collect_list(run), order).alias("runs"))
    none = F.array().cast("array<struct<start:long,length:long,period:long>>")
    with_runs = rows.select("row", "doc_id", "collapsed").join(runs, "row", "left").select("doc_id", F.coalesce("runs", none).alias("runs"), "collapsed")
    return (read.where(~repeats).select("doc_id", none.alias("runs"), "collapsed")
                .unionByName(with_runs.mapInArrow(_collapse, with_runs.schema)))
