"""Vectorised word hashing of text columns inside Arrow tasks.

Texts arrive as Arrow string arrays, whose bytes and row offsets NumPy can read
without copying.  A polynomial prefix hash over all bytes gives the hash of every
word from two look-ups, so no Python object is made per word.  Words never cross
rows, and memory beyond the text itself is a few bytes per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK = 1 << 16
_SEED = np.random.default_rng(20240930)
_BYTE_CODES = _SEED.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base & (2**64 - 1), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, _BLOCK)
_DOWN = _powers(_INVERSE, _BLOCK)

_LOWER = np.arange(256)
_LOWER[65:91] += 32
_FOLDED_CODES = _BYTE_CODES[_LOWER]

#: Bytes of words that end only at ASCII white space.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of words made of ASCII letters and digits and of anything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that ``column`` holds about ``max_bytes`` in each piece (one row at least)."""
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(lengths, dtype=np.int64) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offset of each row in them; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    rows = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(rows):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[rows[0]:rows[-1]], rows - rows[0]


def word_hashes(texts: pa.Array, letters: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a column, with ``fold_case`` as if ASCII letters were in lower case.

    Returns the hashes in text order and, for each row, the position of its first
    word in them (one more entry closes the last row).
    """
    data, rows = text_bytes(texts)
    inside = letters[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = rows[(rows > 0) & (rows < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    ends = np.flatnonzero(last) + 1
    del inside, first, last
    before, upto = _prefix(data, _FOLDED_CODES if fold_case else _BYTE_CODES, starts, ends)
    hashes = upto - before
    scale = _powers(pow(_INVERSE, _BLOCK, 2**64), len(data) // _BLOCK + 2)
    hashes *= _DOWN[starts % _BLOCK] * scale[starts // _BLOCK]
    return mix(hashes), np.searchsorted(starts, rows)


def _prefix(data: np.ndarray, codes: np.ndarray, *wanted: np.ndarray) -> list[np.ndarray]:
    """Polynomial hash of ``data`` up to each of the ascending positions in each array."""
    found = [np.empty(len(positions), np.uint64) for positions in wanted]
    done = [0] * len(wanted)
    carry, scale = 0, 1
    step = pow(_BASE, _BLOCK, 2**64)
    sums = np.zeros(_BLOCK + 1, np.uint64)
    for start in range(0, len(data) + 1, _BLOCK):
        block = data[start:start + _BLOCK]
        np.cumsum(codes[block] * _UP[:len(block)], out=sums[1:len(block) + 1])
        for k, positions in enumerate(wanted):
            upto = int(np.searchsorted(positions, start + _BLOCK))
            at = positions[done[k]:upto] - start
            found[k][done[k]:upto] = sums[at] * np.uint64(scale) + np.uint64(carry)
            done[k] = upto
        carry = (int(sums[len(block)]) * scale + carry) % 2**64
        scale = scale * step % 2**64
    return found


def shingles(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a row; a shorter row that has words is one run."""
    counts = np.diff(rows)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(ends[-1]) + np.repeat(rows[:-1] - ends[:-1], made)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    out = padded[at]
    short = np.repeat(counts < size, made)
    left = np.repeat(counts, made)[short]
    for k in range(1, size):
        following = padded[at + k]
        following[short] = np.where(k < left, following[short], 0)
        out = out * np.uint64(0xD6E8FEB86659FD93) + following
    return mix(out), ends
