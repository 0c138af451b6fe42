"""Toxic passages as maximum-scoring segments of word weights.

The weight of a word is its log-odds between toxic and clean labelled texts under a
Dirichlet prior, less what may be chance; every word also pulls a segment down a little.
One scan over a text finds every segment that cannot be improved.  Extreme-value statistics then say how far
the best segment exceeds what a clean text of that length reaches by chance, and a
logistic curve turns this into the probability of the label.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hhreach.llm import words
from hhreach.sources.sinks import cut_lineage

#: Labelled texts that the weights and the curve are learned from, at most.
TRAINING_DOCUMENTS = 20_000
#: Occurrences of a word in one text that count, so one repetitive text teaches little.
COUNTED_REPEATS = 5
#: Standard errors by which log-odds move towards zero, as rare words differ by chance.
CHANCE_ERRORS = 1.5
#: Weight of the prior, in words, shared out by each word's overall frequency.
PRIOR_WORDS = 500.0
#: Cost of each word inside a segment, whatever its log-odds.
DRIFT = 0.1

_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Word weights, the scale of chance scores, and the curve from surprise to probability."""

    weights: dict[str, float]
    scale: float
    slope: float = 1.0
    level: float = 0.0

    def passages(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words, and (first word, last word, score) of each maximal segment.

        A segment joins an earlier one only where that gives more than either has alone.
        """
        # First and last word, the sums before and after, and the last earlier segment with a lower sum before it.
        found: list[tuple[int, int, float, float, int]] = []
        total, last = 0.0, -1
        tokens = _WORD.findall(text.lower())
        weights = self.weights
        for i, word in enumerate(tokens):
            weight = weights.get(word)
            # A word said again at once adds nothing, or one rare word repeated at length would look toxic.
            if weight is None or i and word == tokens[i - 1]:
                continue
            total -= DRIFT * (i - last - 1)
            start, before = i, total
            total += weight
            last = i
            if weight <= 0:
                continue
            lower = len(found) - 1
            while lower >= 0:
                if found[lower][2] >= before:
                    lower = found[lower][4]
                elif found[lower][3] < total:
                    start, _, before, _, earlier = found[lower]
                    del found[lower:]
                    lower = earlier
                else:
                    break
            found.append((start, i, before, total, lower))
        return len(tokens), [(start, end, after - before) for start, end, before, after, _ in found]

    def surprise(self, n_words: int, score: float) -> float:
        """Minus the log of how many segments of this score a clean text holds by chance, within bounds."""
        return min(12.0, max(-12.0, self.scale * score - math.log(n_words + 1)))

    def probability(self, surprise: float) -> float:
        return 1 / (1 + math.exp(-(self.slope * surprise + self.level)))


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: tuple[Counter, Counter] = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            own = Counter(_WORD.findall(text.lower()))
            counts[int(bool(toxic))].update({word: min(n, COUNTED_REPEATS) for word, n in own.items()})
    found = sorted(counts[0].keys() | counts[1].keys())
    yield pa.RecordBatch.from_pydict(
        {"word": pa.array(found, pa.string()),
         **{name: pa.array([held[word] for word in found], pa.int64()) for name, held in zip(("clean", "toxic"), counts)}})


def _chance_scale(scores: np.ndarray, shares: np.ndarray) -> float:
    """The positive root x of sum(share * exp(x * score)) = 1, by bisection."""
    low, high = 1e-3, 10.0
    for _ in range(60):
        middle = (low + high) / 2
        if (shares * np.exp(middle * scores)).sum() < 1:
            low = middle
        else:
            high = middle
    return low


def _fit_curve(surprises: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and level of a logistic curve by Newton's method, held steady by a small ridge."""
    x = np.column_stack([surprises, np.ones(len(surprises))])
    beta = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 0.1
        beta += np.linalg.solve(curvature, x.T @ (labels - p) - 0.1 * beta)
    return float(beta[0]), float(beta[1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from ``documents`` (doc_id, text) that ``labels`` (doc_id, toxic) marks 0 or 1.

    At most ``max_documents`` labelled ids are used, chosen by a hash of the id.  Rows
    without a label, id or text teach nothing; of repeated labels the highest counts.
    Without toxic or clean texts every text gets the same middling score.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    sample = cut_lineage(documents.where("text is not null").select("doc_id", "text")
                                  .join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    counted = cut_lineage(sample.distinct().mapInArrow(_count_batches, "word string, clean long, toxic long")
                                .groupBy("word").agg(*(F.sum(x).alias(x) for x in ("clean", "toxic"))))
    clean_words, toxic_words, kinds = counted.agg(F.sum("clean"), F.sum("toxic"), F.count("*")).first()
    if not clean_words or not toxic_words:
        return ToxicityModel({}, 1.0)
    prior = F.lit(PRIOR_WORDS / (clean_words + toxic_words)) * (F.col("clean") + F.col("toxic")) + 0.5
    rest = PRIOR_WORDS + kinds / 2
    toxic, clean = F.col("toxic") + prior, F.col("clean") + prior
    log_odds = F.log(toxic / (toxic_words + rest - toxic)) - F.log(clean / (clean_words + rest - clean))
    sure = F.signum(log_odds) * F.greatest(F.abs(log_odds) - CHANCE_ERRORS * F.sqrt(1 / toxic + 1 / clean), F.lit(0.0))
    # Words whose log-odds may all be chance cost the same as unknown ones.
    held = counted.select("word", "clean", (sure - DRIFT).alias("weight")).where(F.col("weight") != -DRIFT).orderBy("word").collect()
    shares = np.array([(row["clean"] + 0.5) / clean_words for row in held])
    scale = _chance_scale(np.array([-DRIFT, *(row["weight"] for row in held)]), np.array([max(0.0, 1 - shares.sum()), *shares]))
    model = ToxicityModel({row["word"]: row["weight"] for row in held}, scale)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.passages(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([model.surprise(n, max((s[2] for s in own), default=0.0)) for n, own in found], pa.float64()),
                 batch.column("toxic").cast(pa.int32())], names=["surprise", "toxic"])

    seen = sample.mapInArrow(measure, "surprise double, toxic int").toPandas()
    slope, level = _fit_curve(seen["surprise"].to_numpy(), (seen["toxic"] > 0).to_numpy(float))
    return ToxicityModel(model.weights, scale, slope, level)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Probability that each whole text of ``documents`` (doc_id, text) is toxic, with its passages.

    Returns ``doc_id``, ``score`` and ``passages``: (first_word, last_word, score) of each
    segment that a clean text of that length would hold less than once by chance.  Null and
    empty texts score as texts without weighted words; repeated rows each get a row.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("score", pa.float64())]))
        for whole in batches:
            for batch in words.slices(whole, "text"):
                scores, passages = [], []
                for text in batch.column("text").to_pylist():
                    n_words, found = model.passages(text or "")
                    scores.append(model.probability(model.surprise(n_words, max((s[2] for s in found), default=0.0))))
                    passages.append([{"first_word": a, "last_word": b, "score": s} for a, b, s in found
                                     if model.surprise(n_words, s) > 0])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(passages, kind)],
                    names=["doc_id", "score", "passages"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double, passages array<struct<first_word: long, last_word: long, score: double>>")
