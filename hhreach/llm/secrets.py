"""Credentials left in texts: fixed patterns plus a character model of random strings.

Patterns find assignments to telling names, access key ids and long hex runs.  Other
long strings are judged by two character Markov models, one of random strings and one of
ordinary identifiers and words: a string is reported when the first explains it better by
a wide margin, as a whole or in a stretch, so a key joined to a long name or path is found.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hhreach.llm import words
from hhreach.llm.selection import sample_rows

ASSIGN, ACCESS, HEX, RANDOM = "assign", "access", "hex", "random"
KINDS = (ASSIGN, ACCESS, HEX, RANDOM)
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_NAMES = ("password", "passwd", "secret", "token", "api")
_MIN_ASSIGNED = 8
#: A match must have this length in all, so shorter ones never start.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: Strings that the models judge.
MIN_LENGTH = 20
_STRING = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_LENGTH},}}")
#: What names, values and folders are made of within such a string.
_PART = re.compile(r"[^/=]+")
#: A random stretch takes in each part that it covers by half, or by this many characters.
_PART_CHARACTERS = 8

#: Labelled documents read to learn what ordinary strings look like.
TRAINING_DOCUMENTS = 2000
#: Characters of a text that is learned from, at most, as the sample passes through the driver.
TRAINING_CHARS = 20_000
#: Log-likelihood ratio, in nats for each character, from which a string counts as random.
MIN_RATIO = 1.2
#: Fewer different characters are a ruler or a counter, however unusual.
MIN_CHARACTERS = 8

_ALPHABET = string.ascii_letters + string.digits + "+/_=-"
_CODES = np.full(128, len(_ALPHABET), np.int64)
_CODES[[ord(c) for c in _ALPHABET]] = range(len(_ALPHABET))
#: Alphabets that keys are drawn from in practice, with equal shares of the random samples.
_KEY_ALPHABETS = (string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/",
                  string.ascii_letters + string.digits + "_-", string.ascii_lowercase + string.digits,
                  string.ascii_uppercase + string.digits)


def random_samples(count: int = 4000, seed: int = 7) -> list[str]:
    """Strings of 20 to 64 characters drawn evenly from the alphabets of common keys."""
    draw = random.Random(seed)
    return ["".join(draw.choices(_KEY_ALPHABETS[i % len(_KEY_ALPHABETS)], k=draw.randint(20, 64)))
            for i in range(count)]


def identifier_samples(words: list[str], seed: int = 8) -> list[str]:
    """Names as programs, files and addresses hold them, made of runs of two to four ordinary words."""
    draw = random.Random(seed)
    samples, at = [], 0
    while at < len(words):
        own = [word.lower() for word in words[at:at + draw.randint(2, 4)]]
        at += len(own)
        joint = draw.choice(("_", "-", "/", "", "camel"))
        name = "".join(map(str.capitalize, own)) if joint == "camel" else joint.join(own)
        name = name.upper() if draw.random() < 0.1 else name
        samples.append(name + draw.choice(("", joint[:1] if joint != "camel" else "")) + str(draw.randint(0, 10**draw.randint(1, 8)))
                       if draw.random() < 0.5 else name)
    return samples


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio of each character after the one before it: random over ordinary."""

    ratios: np.ndarray

    @staticmethod
    def fit(random_strings: list[str], ordinary: list[str]) -> RandomnessModel:
        return RandomnessModel(_log_transitions(random_strings) - _log_transitions(ordinary))

    def each(self, text: str) -> np.ndarray:
        """Ratio of each character of an ASCII string but the first."""
        codes = _CODES[np.frombuffer(text.encode("ascii"), np.uint8)]
        return self.ratios[codes[:-1], codes[1:]]


def _log_transitions(samples: list[str], even: float = 0.02, backing: float = 5.0) -> np.ndarray:
    """Log chance of each character after another; rare pairs fall back on how common the second one is."""
    counts = np.zeros((len(_ALPHABET) + 1,) * 2)
    for sample in samples:
        codes = _CODES[np.frombuffer(sample.encode("ascii"), np.uint8)]
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
    alone = (1 - even) * counts.sum(axis=0) / max(counts.sum(), 1) + even / len(counts)
    # Shares, not counts, so that the ratios mean the same for a small and a large sample.
    return np.log((1 - even) * (counts + backing * alone) / (counts.sum(axis=1, keepdims=True) + backing) + even * alone)


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of what the fixed patterns find, in code points."""
    spans = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        spans += [(*m.span(), ASSIGN) for m in _ASSIGN.finditer(text) if len(m[2]) >= _MIN_ASSIGNED]
    if "AKIA" in text:
        spans += [(*m.span(), ACCESS) for m in _ACCESS.finditer(text)]
    spans += [(*m.span(), HEX) for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda x: (x[0], KINDS.index(x[2])))


def _is_mixed(text: str) -> bool:
    return any(c.isdigit() for c in text) and any(c.isalpha() for c in text) and len(set(text)) >= MIN_CHARACTERS


def _random_stretches(run: str, model: RandomnessModel) -> list[tuple[int, int]]:
    """The whole of ``run`` if it looks random, or else the parts of it that do, in order."""
    if not _is_mixed(run):
        return []
    ratios = model.each(run)
    if ratios.mean() >= MIN_RATIO:
        return [(0, len(run))]
    sums = np.concatenate(([0.0], np.cumsum(ratios)))
    steps = MIN_LENGTH - 1
    likely = np.flatnonzero(sums[steps:] - sums[:-steps] >= steps * MIN_RATIO)
    if not len(likely):
        return []
    parts = np.array([m.span() for m in _PART.finditer(run)])
    found: list[tuple[int, int]] = []
    # Windows that overlap by half are one stretch, which is then cut to where it exceeds the limit most.
    excess = sums - MIN_RATIO * np.arange(len(sums))
    for windows in np.split(likely, np.flatnonzero(np.diff(likely) > steps // 2) + 1):
        own = excess[windows[0]:windows[-1] + steps + 1]
        last = int(np.argmax(own - np.minimum.accumulate(own)))
        start, end = int(windows[0] + np.argmin(own[:last + 1])), int(windows[0]) + last + 1
        near = parts[np.searchsorted(parts[:, 1], start, side="right"):np.searchsorted(parts[:, 0], end)]
        covered = np.minimum(near[:, 1], end) - np.maximum(near[:, 0], start)
        near = near[(covered >= _PART_CHARACTERS) | (2 * covered >= near[:, 1] - near[:, 0])]
        if not len(near):
            continue
        start, end = int(near[0, 0]), int(near[-1, 1])
        while run[end:end + 1] == "=":
            end += 1
        if found and start < found[-1][1]:
            start, end = found[-1][0], max(end, found.pop()[1])
        if end - start >= MIN_LENGTH and _is_mixed(run[start:end]):
            found.append((start, end))
    return found


def random_spans(text: str, known: list[tuple[int, int, str]], model: RandomnessModel) -> list[tuple[int, int, str]]:
    """Spans that look random, in what the spans ``known``, sorted by start, leave of the text."""
    found = []
    k = reached = 0
    for m in _STRING.finditer(text):
        at = max(m.start(), reached)
        while at < m.end():
            while k < len(known) and known[k][1] <= at:
                k += 1
            end = min(m.end(), max(at, known[k][0])) if k < len(known) else m.end()
            if end - at >= MIN_LENGTH:
                found += [(at + s, at + e, RANDOM) for s, e in _random_stretches(text[at:end], model)]
            at = end if end == m.end() else known[k][1]
            reached = max(reached, at)
    return found


def fit_model(documents: DataFrame, max_documents: int = TRAINING_DOCUMENTS, max_chars: int = TRAINING_CHARS) -> RandomnessModel:
    """Learn ordinary strings from about ``max_documents`` texts, chosen by doc_id.

    The patterns label the sample: what they match is a secret, other strings are
    ordinary.  Random strings come from :func:`random_samples` and the labelled secrets.
    """
    sample = sample_rows(documents.where(F.length("text") <= max_chars), "doc_id", max_documents).select("text").collect()
    secret, ordinary = random_samples(), []
    for row in sample:
        spans = pattern_spans(row["text"])
        secret += [m[0] for s, e, _ in spans for m in _STRING.finditer(row["text"], s, e)]
        ordinary += [m[0] for m in re.finditer(r"[A-Za-z0-9+/_=-]{4,}", row["text"])
                     if not any(s < m.end() and m.start() < e for s, e, _ in spans)]
    return RandomnessModel.fit(secret, ordinary + identifier_samples([x for x in ordinary if x.isalpha()]))


def find_secrets(documents: DataFrame, model: RandomnessModel) -> DataFrame:
    """Secrets in each row of ``documents`` (doc_id, text).

    Returns ``doc_id`` and ``spans``, an array of (start, end, kind) in code points with an
    exclusive end, ordered by start and then kind.  Null and empty texts have none;
    repeated rows each get their own result.
    """
    schema = "doc_id long, spans array<struct<start: long, end: long, kind: string>>"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        for whole in batches:
            for batch in words.slices(whole, "text"):
                found = []
                for text in batch.column("text").to_pylist():
                    spans = pattern_spans(text or "")
                    spans = sorted(spans + random_spans(text or "", spans, model), key=lambda x: (x[0], KINDS.index(x[2])))
                    found.append([{"start": s, "end": e, "kind": k} for s, e, k in spans])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], names=["doc_id", "spans"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, schema)


def redact(documents: DataFrame, model: RandomnessModel, mark: str = "[SECRET]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mark`` and ``n_chars`` counted anew."""
    fields = documents.schema

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in words.slices(whole, "text"):
                texts = []
                for text in batch.column("text").to_pylist():
                    spans = pattern_spans(text or "")
                    end = 0
                    pieces = []
                    for start, stop, _ in sorted(spans + random_spans(text or "", spans, model)):
                        if start >= end:
                            pieces += [text[end:start], mark]
                        end = max(end, stop)
                    texts.append("".join([*pieces, text[end:]]) if pieces else text)
                at = batch.schema.get_field_index("text")
                yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    out = documents.mapInArrow(replace, fields)
    return out.withColumn("n_chars", F.length("text").cast(fields["n_chars"].dataType)) if "n_chars" in fields.names else out
