"""Text quality by importance resampling with hashed n-gram models.

Two generative models of byte n-grams, hashed to a fixed number of buckets, are counted:
one from texts labelled good (the target) and one from all texts (the raw corpus).  The
log ratio of their likelihoods is a text's importance weight.  Adding Gumbel noise to it
and keeping the largest values draws a sample without replacement that follows the target.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hhreach.llm import words
from hhreach.operators.ranking import rank_descending
from hhreach.sources.sinks import cut_lineage

#: Labelled texts read to learn the target model and the cut, at most.
TRAINING_DOCUMENTS = 20_000
GRAM_BYTES = 4
BUCKET_BITS = 16
#: n-grams of average text added to every text, so very short ones stay near the middle.
STEADYING_GRAMS = 50
#: Share of good labelled texts that the cut may turn away.
LOST_SHARE = 0.0005
#: Added distance below the worst good text that the cut still accepts.
MARGIN = 0.03
#: Share of the corpus that the sample holds.
SAMPLE_SHARE = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Log ratio of target and raw likelihood of each bucket, and the mean ratio a good text reaches."""

    ratios: np.ndarray
    cut: float = -np.inf


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every byte n-gram of a column, and where each row's n-grams start."""
    data, rows = words.text_bytes(texts)
    if len(data) < GRAM_BYTES:
        return np.zeros(0, np.int64), np.zeros(len(rows), np.int64)
    last = len(data) - GRAM_BYTES + 1
    code = data[:last].astype(np.uint32)
    for k in range(1, GRAM_BYTES):
        code |= data[k:last + k].astype(np.uint32) << np.uint32(8 * k)
    buckets = (code * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)
    counts = np.maximum(np.diff(rows) - GRAM_BYTES + 1, 0)
    inside = np.ones(last, bool)
    for k in range(1, GRAM_BYTES):
        crossing = rows[1:-1] - k
        inside[crossing[(crossing >= 0) & (crossing < last)]] = False
    return buckets[inside], np.concatenate([[0], np.cumsum(counts)])


def _count(texts: DataFrame) -> np.ndarray:
    """n-grams in each bucket over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2**BUCKET_BITS, np.int64)
        for whole in batches:
            for batch in words.slices(whole, "text"):
                total += np.bincount(_grams(batch.column("text"))[0], minlength=len(total))
        yield pa.RecordBatch.from_pydict({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    out = np.zeros(2**BUCKET_BITS)
    counted = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in counted.toPandas().itertuples():
        out[row.bucket] = row.n
    return out


def _weigh(documents: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``documents`` without their texts, with the summed log ratio and the number of n-grams."""
    fields = [f for f in documents.schema if f.name != "text"]
    schema = documents.select([f.name for f in fields]).schema.add("log_weight", "double").add("n_grams", "long")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in words.slices(whole, "text"):
                grams, starts = _grams(batch.column("text"))
                sums = np.concatenate([[0.0], np.cumsum(ratios[grams])])
                rest = [batch.column(f.name) for f in fields]
                yield pa.RecordBatch.from_arrays([*rest, pa.array(sums[starts[1:]] - sums[starts[:-1]]), pa.array(np.diff(starts))],
                                                 names=[*(f.name for f in fields), "log_weight", "n_grams"])

    return documents.mapInArrow(weigh, schema)


def _mean_ratio() -> F.Column:
    return F.col("log_weight") / (F.col("n_grams") + F.lit(STEADYING_GRAMS))


def fit_quality(documents: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Count the raw model over all of ``documents`` (doc_id, text) and the target model over good labelled ones.

    At most ``max_documents`` ids that ``labels`` (doc_id, quality) marks 1 are used, chosen
    by a hash of the id.  The cut lies just below nearly all of them, so good texts stay.
    Without good labelled texts both models agree and nothing is turned away.
    """
    chosen = (labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    good = cut_lineage(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi"))
    target = _count(good)
    if not target.sum():
        return QualityModel(np.zeros(len(target)))
    raw = _count(documents)
    ratios = np.log((target + 1) / (target.sum() + len(target))) - np.log((raw + 1) / (raw.sum() + len(raw)))
    reached = _weigh(good, ratios).select(_mean_ratio().alias("r")).toPandas()["r"]
    return QualityModel(ratios, float(np.quantile(reached, LOST_SHARE, method="lower")) - MARGIN)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Importance of each row of ``documents`` (doc_id, text).

    Returns ``doc_id``, ``log_weight`` (log-likelihood ratio of the whole text), ``score``
    (that ratio for each n-gram) and ``kept`` (the score reaches what good texts reach).
    Null and empty texts have weight 0 and are kept, as nothing speaks against them.
    """
    return (_weigh(documents.select("doc_id", "text"), model.ratios)
            .select("doc_id", "log_weight", _mean_ratio().alias("score"), (_mean_ratio() >= model.cut).alias("kept")))


def keep_good(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Rows of ``documents`` whose text reaches the cut, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in words.slices(whole, "text"):
                grams, starts = _grams(batch.column("text"))
                sums = np.concatenate([[0.0], np.cumsum(model.ratios[grams])])
                mean = (sums[starts[1:]] - sums[starts[:-1]]) / (np.diff(starts) + STEADYING_GRAMS)
                yield batch.filter(pa.array(mean >= model.cut))

    return documents.mapInArrow(keep, documents.schema)


def resample(scored: DataFrame, share: float = SAMPLE_SHARE, seed: int = 11) -> DataFrame:
    """Mark a sample of kept rows, drawn without replacement in proportion to their importance.

    Adds ``sampled``: the row is kept and among the ``share`` of all rows with the largest
    ``log_weight`` plus Gumbel noise.  Noise follows from ``seed`` and the doc_id, so a rerun
    draws the same sample and repeated ids are drawn together.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / F.lit(float(2**53))
    keyed = cut_lineage(scored.withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))))
    wanted = int(keyed.count() * share)
    drawn = rank_descending(keyed.where("kept"), ["key"]).withColumn("sampled", F.col("rank") <= wanted).drop("key", "rank")
    return drawn.unionByName(keyed.where(~F.col("kept")).drop("key").withColumn("sampled", F.lit(False)))
