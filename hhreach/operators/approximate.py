"""Approximate and sampled reach estimates for fast answers at scale.

Distinct counts use HyperLogLog sketches of a fixed size, which merge map-side
and across stored days, so memory per group stays bounded however many
households a group holds.  Quantiles
use Spark's mergeable percentile sketch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hhreach.functions.expressions import real_luid
from hhreach.schemas import SEGMENT_COLUMNS
from hhreach.sources.sinks import cut_lineage

GROUP_COLUMNS = ("ranked", *SEGMENT_COLUMNS)

# Size of the distinct-count sketches: 2**14 registers err by 0.8 % and start out as short lists.
SKETCH_BITS = 14
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Sample rate of the hashed household sample: one household in SAMPLE_MODULUS.
SAMPLE_MODULUS = 10


def reach_sketches(rows: DataFrame, profile: DataFrame) -> DataFrame:
    """One distinct-count sketch of profiled households per day and segment of feed rows (luid, event_date).

    A household seen again changes no sketch, so sketches of overlapping rows can be merged.
    """
    seen = rows.select("luid", "event_date").distinct().join(profile, "luid")
    return seen.groupBy("event_date", *GROUP_COLUMNS).agg(F.hll_sketch_agg("luid", F.lit(SKETCH_BITS)).alias("sketch"))


def merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    """One sketch for each value of ``keys``."""
    return sketches.groupBy(*keys).agg(F.hll_union_agg("sketch").alias("sketch"))


def approx_segment_reach(sketches: DataFrame) -> DataFrame:
    """Approximate distinct households per segment over the days of ``sketches``."""
    return merge_sketches(sketches, *GROUP_COLUMNS).select(
        *GROUP_COLUMNS, F.hll_sketch_estimate("sketch").cast("long").alias("unique_hhs_approx"))


def approx_daily_reach(rows: DataFrame) -> DataFrame:
    """Approximate distinct households per (campaign_id, event_date) of feed rows."""
    valid = rows.where(real_luid("luid") & F.col("campaign_id").isNotNull()
                       & F.col("event_date").isNotNull())
    return valid.groupBy("campaign_id", "event_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("luid", F.lit(SKETCH_BITS))).alias("unique_hhs_approx"))


def approx_spend_quantiles(sales: DataFrame) -> DataFrame:
    """Households and approximate spend quartiles and 99th percentile per campaign."""
    spend = (sales.where(real_luid("luid")).groupBy("campaign_id", "luid")
             .agg(F.sum("attributed_amount").alias("spend"))
             .where(F.col("spend").isNotNull()))
    q = F.percentile_approx(F.col("spend").cast("double"), [0.25, 0.5, 0.75, 0.99],
                            QUANTILE_ACCURACY)
    per = spend.groupBy("campaign_id").agg(F.count(F.lit(1)).cast("long").alias("households"),
                                           q.alias("_q"))
    return per.select("campaign_id", "households",
                      *[F.col("_q")[i].cast("double").alias(name)
                        for i, name in enumerate(("p25", "p50", "p75", "p99"))])


def _shorten(summary: pa.Table, counters: int) -> tuple[pa.Table, int]:
    """The heaviest ``counters`` households, each less the weight of the next one, and that weight."""
    weights = summary.column("weight").to_numpy()
    if len(weights) <= counters:
        return summary, 0
    cut = int(np.partition(weights, -counters - 1)[-counters - 1])
    summary = summary.set_column(1, "weight", pc.subtract(summary.column("weight"), cut))
    return summary.filter(pc.greater(summary.column("weight"), 0)), cut


def heavy_households(rows: DataFrame, share: float = 0.0001, counters: int | None = None) -> DataFrame:
    """Households that may hold ``share`` or more of all impressions, in one pass with bounded memory.

    Each task keeps a summary of at most ``counters`` households (by default 2.5 / ``share``).
    When more turn up, the weight of the heaviest one that has no place is taken from all.
    What is taken that way is at most a part of 1 / ``counters`` of the task's weight, so
    summaries add up by household, and their sum falls short by no more than that part of all
    weight.  The estimate adds the possible shortfall: it is never below the true weight, and
    above it by at most 0.4 ``share`` of all weight.
    """
    counters = counters or math.ceil(2.5 / share)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.table({"luid": pa.array([], pa.string()), "weight": pa.array([], pa.int64())})
        total = missed = 0
        for batch in batches:
            total += pc.sum(batch.column("weight")).as_py() or 0
            held = pa.concat_tables([held, pa.table({"luid": batch.column("luid").cast(pa.string()), "weight": batch.column("weight")})])
            held = held.group_by("luid").aggregate([("weight", "sum")]).rename_columns(["luid", "weight"])
            held, cut = _shorten(held, counters)
            missed += cut
        # The row without a household carries the task's weight and what its estimates may lack.
        held = held.append_column("missed", pa.array(np.zeros(len(held), np.int64)))
        yield from held.to_batches()
        yield pa.RecordBatch.from_pydict({"luid": pa.array([None], pa.string()), "weight": [total], "missed": [missed]})

    weighted = rows.where(real_luid("luid")).select(
        "luid", F.greatest(F.coalesce("impression_count", F.lit(0)), F.lit(0)).cast("long").alias("weight"))
    summaries = cut_lineage(weighted.mapInArrow(summarise, "luid string, weight long, missed long"))
    total, missed = summaries.where("luid is null").agg(F.sum("weight"), F.sum("missed")).first()
    return (summaries.where("luid is not null").groupBy("luid").agg((F.sum("weight") + F.lit(missed or 0)).alias("est_impressions"))
            .where(F.col("est_impressions") >= F.lit(share * (total or 0))))


def in_household_sample(luid_col: str = "luid", modulus: int = SAMPLE_MODULUS):
    """Deterministic one-in-``modulus`` household sample by hashing the luid text."""
    return F.pmod(F.xxhash64(F.col(luid_col)), F.lit(modulus)) == 0


def sampled_segment_estimate(audience: DataFrame, modulus: int = SAMPLE_MODULUS) -> DataFrame:
    """Segment counts over a hashed household sample, scaled up by the sample rate."""
    sampled = audience.where(in_household_sample("luid", modulus))
    per = sampled.groupBy(*GROUP_COLUMNS).agg(F.count(F.lit(1)).cast("long").alias("sampled_hhs"))
    return per.select(*GROUP_COLUMNS, "sampled_hhs",
                      (F.col("sampled_hhs") * modulus).cast("long").alias("est_hhs"))
